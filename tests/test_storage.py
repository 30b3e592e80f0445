"""Tests for tables, archives, topics and the idempotency of the jobs that maintain them."""

import json
import random
import re
from datetime import timedelta
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    date_from_unix_date,
    lit,
    nullif,
    sha2,
    when,
)

from tests.support import NOW, make_messages_df, collect_dicts
from trackpulse.model.extract import TRAINING_LOOKBACK, build_training_extract
from trackpulse.plans import archive, dashboards, maintenance, messages
from trackpulse.plans.events import get_event_table, read_recent_partitions
from trackpulse.plans.warehouse import FLAT_PREDICTIONS, TYPED_EVENTS, Warehouse
from trackpulse.session import default_settings, get_shared_dir, new_work_dir
from trackpulse.sources import filesystem, schemas
from trackpulse.sources.archives import (
    DailyArchive,
    RawArchive,
    read_lines,
    read_numbered_lines,
)
from trackpulse.sources.inputs import read_table, create_small_dataframe
from trackpulse.sources.tables import (
    AppendTable,
    BestEffortSink,
    DatePartitionedTable,
    DocumentConnector,
)
from trackpulse.sources.topics import ConsumerGroup, FileTopic, open_topic
from trackpulse.sources.upserts import UpsertTable, key_bucket


def get_data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", "id bigint")
    assert table.read().collect() == []
    failing_df = spark.range(0, 4, numPartitions=4).filter(
        assert_true(col("id") < 3, "lost").isNull()
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, "a/b c")
    assert table.read().collect() == []

    for _ in range(2):
        table.append(spark.range(4), "a/b c")
    table.append(spark.range(1), "second")
    assert (table.read().count(), table.read("a/b c").count()) == (5, 4)


def test_upserts_match_reference_dict_across_snapshots(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(
        spark, f"{tmp_path}/table", schema, ["key"], key_bucket("key", 2), 2
    )
    rng, expected = random.Random(2), {}
    for load_index in range(7):
        deleted_key, *upserted_keys = rng.sample([*"abcde", None], 4)
        expected.pop(deleted_key, None)
        expected.update(dict.fromkeys(upserted_keys, load_index))
        updates_df = create_small_dataframe(
            spark, [(key, load_index) for key in upserted_keys], schema
        )
        table.upsert(
            updates_df,
            f"load-{load_index}",
            retract=create_small_dataframe(spark, [(deleted_key,)], "key string"),
        )
        table.upsert(updates_df.withColumn("value", lit(-1)), "load-0")
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2 * 3


def test_interrupted_partitioned_load_completes_with_original_data(spark, tmp_path):
    day = date_from_unix_date(nullif("id", lit(0)).cast("int"))
    table = DatePartitionedTable(spark, f"{tmp_path}/table", "id bigint", day)
    original_move = filesystem.move

    def fail_on_second_day(spark, source, path):
        if "1970-01-03" in path:
            raise OSError("lost")
        original_move(spark, source, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(filesystem, "move", fail_on_second_day)
        table.append(spark.range(4), "a/*")
    for load_id, row_count in [("a/*", 9), ("a/*", 9), ("other", 2), ("empty", 0)]:
        table.append(spark.range(row_count), load_id)
    assert [
        table.read(load_id).count() for load_id in (None, "a/*", "empty", "never")
    ] == [6, 4, 0, 0]
    assert len(table.read_days("1970-01-02".__eq__).inputFiles()) == 2


def test_training_extract_prunes_old_partitions(spark, odd_dir, tmp_path, capsys):
    events_df = read_table(spark, odd_dir, "track_events")
    table = get_event_table(spark, str(tmp_path))
    maintenance.import_events(events_df, table)
    build_training_extract(table.read(), NOW).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 2025-01-31", capsys.readouterr().out
    )

    recent_df = read_recent_partitions(table, NOW - TRAINING_LOOKBACK)
    assert len(recent_df.inputFiles()) < len(table.read().inputFiles())
    assert (
        build_training_extract(recent_df, NOW).count()
        == build_training_extract(events_df, NOW).count()
    )


def test_document_connector_writes_ids_and_parsed_fields(spark, tmp_path):
    payloads = [{"track_id": "a", "popularity": 7, "novel": [1]}, {"popularity": [1]}]
    documents_df = messages.to_timestamped_documents(
        messages.ingest(make_messages_df(spark, payloads))
    )
    connector = DocumentConnector(
        "json",
        ["msg_partition", "msg_offset"],
        schemas.INGESTED_FIELDS,
        {"path": str(tmp_path)},
    )
    for _ in range(2):
        connector.append(documents_df, "load")
    first, second = spark.read.json(str(tmp_path)).distinct().orderBy("_id").collect()
    assert (first._id, first.track_id, first.popularity, second._id) == (
        "0:0",
        "a",
        7,
        "0:1",
    )
    assert (
        json.loads(first.document)["novel"]
        == json.loads(second.document)["popularity"]
        == [1]
    )


def test_best_effort_sink_propagates_job_cancellation():
    sink = MagicMock(
        **{"append.side_effect": RuntimeError("[SPARK_JOB_CANCELLED] Job 1 cancelled")}
    )
    with pytest.raises(RuntimeError):
        BestEffortSink(sink, "store").append(None, "load")


def test_shared_dir_holds_work_dirs_and_is_required_on_clusters(spark):
    assert new_work_dir(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_published_messages_get_unique_increasing_offsets(spark, tmp_path):
    topic = FileTopic(spark, f"{tmp_path}/topic")
    for payload in (b"first", b"second"):
        topic.publish(
            spark.range(0, 9, numPartitions=3).select(lit(payload).alias("msg_value"))
        )
    rows = topic.read().orderBy("msg_offset").collect()
    assert len({(row.msg_partition, row.msg_offset) for row in rows}) == 18
    assert [row.msg_value for row in rows] == [b"first"] * 9 + [b"second"] * 9
    assert {row.msg_key for row in rows} == {None}


def test_event_ids_are_unique_and_negative_regardless_of_task_count(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path), partitions=2)
    topic.publish(
        spark.range(0, 40, numPartitions=20).select(lit(b"{}").alias("msg_value"))
    )
    assert topic.read().select("msg_partition").distinct().count() == 2

    partitions = (2, 16_383, 16_384, 32_768, 65_538, -1)
    offsets = (7, 2**48 - 1, 2**48 + 7, -1)
    edge_cases_df = create_small_dataframe(
        spark, product(partitions, offsets), schemas.MESSAGE_POSITION
    )
    event_ids = (
        topic.read()
        .select(edge_cases_df.columns)
        .union(edge_cases_df)
        .select(messages.event_id())
        .collect()
    )
    assert len(set(event_ids)) == 64 and max(event_ids) < (0,)


def test_kafka_reads_from_earliest_offset_and_tails_from_latest(spark):
    mock_spark = MagicMock()
    batch_options, stream_options = (
        reader.format.return_value.options
        for reader in (mock_spark.read, mock_spark.readStream)
    )
    batch_options.return_value.load.return_value = create_small_dataframe(
        spark,
        [],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    topic = open_topic(mock_spark, "kafka://broker:9092/events")
    assert (
        topic.read().dtypes
        == create_small_dataframe(spark, [], schemas.MESSAGES).dtypes
    )
    topic.tail(ConsumerGroup("live", "unused"))

    connection_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "events",
    }
    assert (
        batch_options.call_args.kwargs.items()
        >= {**connection_options, "startingOffsets": "earliest"}.items()
    )
    assert "kafka.group.id" not in batch_options.call_args.kwargs
    assert (
        stream_options.call_args.kwargs.items()
        >= {"startingOffsets": "latest", "kafka.group.id": "live"}.items()
    )


def test_raw_archive_respects_files_per_window_limit(spark, tmp_path):
    documents_df = messages.to_timestamped_documents(
        messages.ingest(make_messages_df(spark, [{}] * 99, NOW))
    )
    raw_archive = RawArchive(spark, str(tmp_path), files_per_window=2)
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        raw_archive.append(documents_df.repartition(6), "flush")
    files = get_data_file_mtimes(tmp_path)
    assert len(files) <= 2 and {path.parent.name for path in files} == {
        "day=2025-05-01"
    }
    assert raw_archive.read().count() == 99


def test_raw_archive_layout_is_independent_of_flush_count(spark, tmp_path):
    arrival_time = lit(NOW) + (col("msg_offset") - 50) * timedelta(minutes=1)
    messages_df = make_messages_df(spark, [{}] * 100).withColumn(
        "logged_at", arrival_time
    )
    documents_df = messages.to_timestamped_documents(messages.ingest(messages_df))
    layouts = []
    for flush_count in (1, 4):
        raw_archive = RawArchive(spark, f"{tmp_path}/{flush_count}")
        for flush_index in range(flush_count):
            raw_archive.append(
                documents_df.filter(col("msg_offset") % flush_count == flush_index),
                f"flush-{flush_index}",
            )
        lines = raw_archive.read().collect()
        layouts.append(
            sorted(
                (Path(file_name.split(raw_archive.path)[1]).parent, line)
                for file_name, line in lines
            )
        )
    assert layouts[0] == layouts[1] and len(layouts[0]) == 100
    for partition_dir, line in layouts[0]:
        assert (
            str(partition_dir) == f"/day={json.loads(line)['ingestion_timestamp'][:10]}"
        )


def test_restore_quarantines_truncated_line_and_adds_no_duplicates(spark, tmp_path):
    # Synthetic archive files; the first ends with a truncated line.
    line = json.dumps({"track_id": "a", "ingestion_timestamp": "2025-03-01T00:00:00"})
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/one.json").write_text(f"{line}\n{{}}\n{line[:20]}")
    (tmp_path / "raw/two.json").write_text(f"{line}\n")
    event_table = AppendTable(
        spark, f"{tmp_path}/events", archive.RESTORED_EVENTS_SCHEMA
    )
    quarantine_table = AppendTable(
        spark, f"{tmp_path}/quarantine", archive.REJECTED_LINES_SCHEMA
    )
    for load_id in ("first", "again"):
        archive.restore_events(
            read_numbered_lines(spark, f"{tmp_path}/raw"),
            event_table,
            quarantine_table,
            load_id,
        )

    assert sorted(row.ingestion_timestamp for row in event_table.read().collect()) == [
        "2025-03-01T00:00:00",
        "None",
    ]
    (rejected,) = quarantine_table.read().collect()
    assert (Path(rejected.file_name).name, rejected.line_number, rejected.reason) == (
        "one.json",
        3,
        "bad_json",
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    (tmp_path / "long.json").write_text(
        "".join(f"{number}\n" for number in range(1, 501))
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = read_numbered_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 500 and all(
        str(row.line_number) == row.line_text for row in lines
    )


def test_compaction_preserves_lines_and_overwrites_only_affected_partitions(
    spark, odd_dir, tmp_path
):
    lines_df = read_table(spark, odd_dir, "archive_lines")
    daily_archive = DailyArchive(spark, str(tmp_path))
    archive.compact(lines_df, daily_archive)
    initial_dirs = daily_archive.current_folders()
    assert len(get_data_file_mtimes(tmp_path)) == len(initial_dirs)

    single_day_df = (
        daily_archive.read()
        .filter("ingestion_date = '2025-04-30'")
        .withColumn("file_name", lit("again"))
    )
    assert archive.compact(single_day_df, daily_archive).count() == 1
    assert len(set(daily_archive.current_folders()) - set(initial_dirs)) == 1
    expected_lines = sorted(lines_df.select("line_text").collect())
    plain_text_dfs = [
        reader(spark, daily_archive.path)
        for reader in (read_lines, read_numbered_lines)
    ]
    for actual_df in (daily_archive.read(), *plain_text_dfs):
        assert sorted(actual_df.select("line_text").collect()) == expected_lines


def test_compaction_splits_large_partition_into_multiple_files(spark, tmp_path):
    day = when(col("id") > 0, lit(NOW.date()))
    lines_df = spark.range(0, 20_000, numPartitions=8).select(
        day.alias("ingestion_date"),
        sha2(col("id").cast("string"), 256).alias("line_text"),
    )
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k"}
    ):
        DailyArchive(spark, str(tmp_path)).replace_days(lines_df)
    partition_dirs = [path.parent.name for path in get_data_file_mtimes(tmp_path)]
    assert (
        partition_dirs.count("day=undated") == 1
        and partition_dirs.count("day=2025-05-01") > 2
    )


def test_backfill_is_idempotent(spark, odd_dir, tmp_path):
    table = get_event_table(spark, f"{tmp_path}/events")
    events_df, messages_df = (
        read_table(spark, odd_dir, name) for name in ("track_events", "topic_messages")
    )
    maintenance.import_events(events_df, table)
    inserted_count = maintenance.backfill(messages_df, table, "first").count()
    assert (
        inserted_count > 0
        and maintenance.backfill(messages_df, table, "second").count() == 0
    )
    assert (
        maintenance.backfill(
            messages_df, table, "third", NOW.replace(year=2020)
        ).count()
        == 0
    )
    assert table.read().count() == events_df.count() + inserted_count
    assert (
        maintenance.backfill(
            messages_df, table, "blind", NOW.replace(year=2030)
        ).count()
        >= inserted_count
    )


def test_track_catalog_loads_are_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    events_df = read_table(spark, odd_dir, "track_events")
    full_catalog, incremental_catalog = (
        maintenance.TrackCatalog(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    full_catalog.apply(events_df, "all")
    is_recent = col("event_epoch") > NOW.timestamp() - 3600
    for load_id, predicate in [
        ("new", is_recent),
        ("late", ~is_recent),
        ("new", is_recent),
    ]:
        incremental_catalog.apply(events_df.filter(predicate), load_id)
    assert collect_dicts(
        incremental_catalog.read().orderBy("track_id")
    ) == collect_dicts(full_catalog.read().orderBy("track_id"))


def test_daily_rollup_writes_only_affected_partitions(spark, odd_dir, tmp_path):
    events_df = read_table(spark, odd_dir, "track_events")
    rollup = maintenance.DailyRollup(spark, str(tmp_path))
    rollup.apply(events_df, "first")
    initial_mtimes = get_data_file_mtimes(tmp_path)
    initial_count = rollup.read("first").agg(F.sum("event_count")).first()[0]

    late_df = events_df.filter(col("event_epoch") == NOW.timestamp())
    for _ in range(2):
        rollup.apply(late_df, "late")
    new_files = [
        str(path)
        for path in get_data_file_mtimes(tmp_path)
        if path not in initial_mtimes
    ]
    assert get_data_file_mtimes(tmp_path).items() >= initial_mtimes.items()
    assert {row.event_date for row in spark.read.parquet(*new_files).collect()} == {
        NOW.date()
    }
    assert (
        rollup.read("late").agg(F.sum("event_count")).first()[0]
        == initial_count + late_df.count()
    )


def test_warehouse_tables_can_be_queried_by_name(spark, odd_dir, tmp_path):
    predictions_df = read_table(spark, odd_dir, "prediction_log")
    warehouse = Warehouse(spark, "music", str(tmp_path))
    for load_id in ("first", "second", "second"):
        warehouse.create()
        warehouse.append(FLAT_PREDICTIONS, predictions_df, load_id)
        assert not warehouse.table(FLAT_PREDICTIONS).isEmpty()
    warehouse.expose()
    high_popularity_df = spark.sql(
        "SELECT * FROM flat_predictions WHERE popularity_level = 'Alta'"
    )
    assert (
        high_popularity_df.count()
        == 2 * predictions_df.filter("prediction = 'high'").count()
    )

    reopened_warehouse = Warehouse(spark, "music_again", str(tmp_path))
    reopened_warehouse.create()
    assert (
        reopened_warehouse.table(FLAT_PREDICTIONS).count() == 2 * predictions_df.count()
    )


def test_last_hour_panel_prunes_old_partitions(spark, odd_dir, tmp_path, capsys):
    events_df = read_table(spark, odd_dir, "track_events")
    warehouse = Warehouse(spark, "panels", str(tmp_path))
    warehouse.create()
    warehouse.append(TYPED_EVENTS, events_df, "history")
    panel_df = dashboards.compute_live_minute_volumes(
        warehouse.table(TYPED_EVENTS), NOW
    )
    panel_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 2025-04-30", capsys.readouterr().out
    )
    rounded_events_df = events_df.withColumn("event_epoch", F.round("event_epoch", 6))
    assert sorted(panel_df.collect()) == sorted(
        dashboards.minute_volumes(rounded_events_df, NOW).collect()
    )
