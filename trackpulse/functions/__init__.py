"""Column expressions for timestamps, JSON documents and popularity levels."""
