"""Entry point for ``python -m trackpulse``; this file can also be passed to spark-submit."""

from trackpulse.cli import main

if __name__ == "__main__":
    main()
