"""Helpers that supply test input to streaming queries."""

import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.support import NOW, add_parquet_file
from trackpulse.sources.tables import AppendTable, DatePartitionedTable
from trackpulse.sources.upserts import UpsertTable


def run_stream_with_restarts(data_dir, table_names, start_query):
    """Stream the given edge-case tables in three shuffled chunks, restarting the query for each.

    The second run crashes just after writing to a table, before its batch is committed.
    """
    rows_by_table = odd_tables.generate_tables()
    for name in table_names:
        random.Random(1).shuffle(rows_by_table[name])
    for run_index in range(3):
        for name in table_names:
            add_parquet_file(data_dir, name, rows_by_table[name][run_index::3])
        if run_index != 1:
            start_query().awaitTermination()
            continue
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(AppendTable, "append", _crash_after_write(AppendTable.append))
            patch.setattr(
                DatePartitionedTable,
                "append",
                _crash_after_write(DatePartitionedTable.append),
            )
            patch.setattr(UpsertTable, "upsert", _crash_after_write(UpsertTable.upsert))
            with pytest.raises(StreamingQueryException, match="crashed"):
                start_query().awaitTermination()


def _crash_after_write(write_fn):
    def wrapper(*args, **kwargs):
        write_fn(*args, **kwargs)
        raise RuntimeError("crashed")

    return wrapper


def publish_messages(data_dir, first_offset, payloads):
    rows = [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "msg_value": json.dumps(payload).encode(),
            "logged_at": NOW,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]
    add_parquet_file(data_dir, "topic_messages", rows)
