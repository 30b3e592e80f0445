"""Spark jobs that take music catalog events from raw messages to a monitored popularity model."""
