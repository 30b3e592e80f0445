"""Entry points that run each job against a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it. Each ``*_sql``
module holds the DuckDB reference SQL used to test the corresponding query module.
"""

from datetime import datetime, timezone

# Snapshot time of the data directories, used as the default ``now`` in queries.
SNAPSHOT_TIME = datetime(2025, 5, 1, tzinfo=timezone.utc)
