"""Run the library's jobs from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import itertools
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from trackpulse import queries
from trackpulse.functions.times import format_run_id
from trackpulse.model import experiments, training
from trackpulse.model.batch_scoring import SCORED_ROWS_SCHEMA, BatchScorer
from trackpulse.model.dataset import Dataset
from trackpulse.model.encoding import REQUEST_CATEGORIES
from trackpulse.model.extract import TRAINING_LOOKBACK, build_training_extract
from trackpulse.model.forest import MAX_DEPTH, TREE_COUNT
from trackpulse.model.registry import Registry
from trackpulse.plans import archive, dashboards, feeds, maintenance, replay, retention
from trackpulse.plans.events import get_event_table, read_recent_partitions
from trackpulse.plans.warehouse import (
    FLAT_PREDICTIONS,
    RUN_METRICS,
    TYPED_EVENTS,
    Warehouse,
)
from trackpulse.session import build_session
from trackpulse.sources import filesystem, schemas
from trackpulse.sources.archives import (
    FILES_PER_WINDOW,
    DailyArchive,
    JsonExport,
    RawArchive,
    read_lines,
    read_numbered_lines,
)
from trackpulse.sources.document_store import (
    MESSAGE_KEY,
    PREDICTION_KEY,
    DocumentCollection,
)
from trackpulse.sources.inputs import read_files, stream_files, stream_table
from trackpulse.sources.tables import AppendTable, DocumentConnector, Sink
from trackpulse.sources.topics import ConsumerGroup, open_topic
from trackpulse.streaming.breakouts import Breakouts
from trackpulse.streaming.ingest import (
    IngestOutputs,
    start_ingestion,
    start_live_ingestion,
)
from trackpulse.streaming.loop import ServingLoop
from trackpulse.streaming.outcomes import PredictionOutcomes
from trackpulse.streaming.panels import MinuteVolumes, PredictionMix
from trackpulse.streaming.runner import Schedule
from trackpulse.streaming.scoring import RequestScorer
from trackpulse.streaming.sessions import ListenerSessions

Args = argparse.Namespace

_LOCATION_HELP = {
    "archive": "folder of the raw archive",
    "calls": "Parquet folder in which calls to the retraining check land",
    "data": "folder of the input tables",
    "events": "folder of the event table",
    "files": "folder for the exported JSON files",
    "history": "folder of the table of retired events, on the event table's file system",
    "lookups": "Parquet table of album lookups",
    "output": "folder for the job's results",
    "progress": "folder in which the stream records its progress",
    "quarantine": "folder for rejected input",
    "registry": "folder of the model registry",
    "requests": "Parquet folder in which scoring requests land",
    "responses": "Parquet table of feed responses",
    "tables": "folder of the warehouse's tables",
    "topic": "kafka://HOST:PORT/NAME, or a folder of Parquet messages",
    "documents": "folder of the document store, or connector:FORMAT for a database",
}
_LIVE_TABLES = {
    "minute-volumes": (MinuteVolumes, ["topic_messages"]),
    "prediction-mix": (PredictionMix, ["prediction_log"]),
    "sessions": (ListenerSessions, ["topic_messages"]),
    "outcomes": (PredictionOutcomes, ["prediction_log", "track_events"]),
    "breakouts": (Breakouts, ["track_events"]),
}
_SUMMARIES = {"tracks": maintenance.TrackCatalog, "days": maintenance.DailyRollup}
_OPTIONS = {
    **{
        name: {"required": True, "help": help_text}
        for name, help_text in _LOCATION_HELP.items()
    },
    "cycles": {"type": int, "help": "stop after this many cycles"},
    "database": {"default": "trackpulse", "help": "name of the warehouse's database"},
    "depth": {"type": int, "default": MAX_DEPTH, "help": "greatest depth of a tree"},
    "document-option": {
        "action": "append",
        "default": [],
        "help": "KEY=VALUE for the connector",
    },
    "files-per-window": {
        "type": int,
        "default": FILES_PER_WINDOW,
        "help": "how many tasks may write one minute of the raw archive",
    },
    "force": {"help": "'true' trains whatever the accuracy"},
    "group": {
        "help": "join at the latest offsets under this name, and stamp by the wall clock"
    },
    "ingested-since": {
        "type": datetime.fromisoformat,
        "help": "do not look at older partitions",
    },
    "input": {
        "required": True,
        "help": "Parquet table of events, or of requests to score",
    },
    "keep-days": {
        "type": int,
        "default": TRAINING_LOOKBACK.days,
        "help": "days of ingestion that stay",
    },
    "kind": {
        "choices": ["events", "requests"],
        "default": "events",
        "help": "kind of input",
    },
    "live-table": {"required": True, "choices": list(_LIVE_TABLES)},
    "load": {
        "help": "name under which a cut-short run can be repeated; default: the time"
    },
    "max-records": {"type": int, "help": "stop after this many messages"},
    "max-rows": {"type": int, "help": "learn only from this many of the newest rows"},
    "model": {
        "help": "folder of a model saved elsewhere, to take in under this version first"
    },
    "name": {"required": True, "help": "one of the names that 'list' prints"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "ISO time in UTC; default: the wall clock",
    },
    "once": {"action": "store_true", "help": "stop when caught up"},
    "other-type": {
        "help": "event type of requests that are no search; lets any model answer"
    },
    "panel": {
        "choices": dashboards.PANELS + dashboards.LISTS,
        "help": "default: the four panels",
    },
    "pause": {"type": float, "default": 60, "help": "seconds between cycles"},
    "prediction-documents": {
        "help": "like --documents of 'ingest'; default: JSON in the output"
    },
    "request-features": {
        "action": "store_true",
        "help": "fix the features to those of requests",
    },
    "run-id": {"help": "default: the time"},
    "save": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "state-partitions": {"type": int, "help": "fixed by a stream's first start"},
    "summary": {"required": True, "choices": list(_SUMMARIES)},
    "threshold": {
        "type": float,
        "default": training.RETRAIN_ACCURACY_THRESHOLD,
        "help": "least accuracy",
    },
    "trees": {"type": int, "default": TREE_COUNT, "help": "size of the forest"},
    "version": {"required": True, "help": "id of the run whose model is meant"},
    "wall-clock": {
        "action": "store_true",
        "help": "stamp on ingestion, not with the logged time",
    },
    "warehouse": {"help": "also load the dashboards' tables, which lie in this folder"},
}
_TRAINING_OPTIONS = ("trees", "depth", "max-rows", "request-features")
_STREAM_OPTIONS = ("progress", "once", "state-partitions")
_DOCUMENT_OPTIONS = ("documents", "document-option")
_ARCHIVE_OPTIONS = ("archive", "files-per-window")
_WAREHOUSE_OPTIONS = ("warehouse", "database")
_SCORING_OPTIONS = (
    "requests",
    "output",
    "prediction-documents",
    "document-option",
    *_WAREHOUSE_OPTIONS,
)
_OPTION_ALIASES = {"prediction-documents": ["--documents"]}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="trackpulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    subparsers.add_parser("list", help="Print the ready-made queries.")
    for name, (handler, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            job_parser.add_argument(
                f"--{option}", *_OPTION_ALIASES.get(option, ()), **_OPTIONS[option]
            )
    args = parser.parse_args(argv)

    if args.job == "list":
        for name, query in sorted(available_queries().items()):
            print(f"{name:34}{query.__doc__.splitlines()[0]}")
    elif args.job == "query" and args.name not in available_queries():
        parser.error(f"there is no query named {args.name}")
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        _JOBS[args.job][0](SparkSession.getActiveSession() or build_session(), args)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``trackpulse.queries``, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    modules = [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith("_sql")
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _query(spark: SparkSession, args: Args) -> None:
    """Run a ready-made query on a data folder."""
    result = available_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        (result.orderBy("place") if "place" in result.columns else result).show(50)


def _publish(spark: SparkSession, args: Args) -> None:
    """Publish the tracks in landed catalog responses to the topic."""
    responses = _read_input(spark, args.responses, "feed_responses")
    lookups = _read_input(spark, args.lookups, "album_responses")
    feeds.publish_catalog(responses, lookups, open_topic(spark, args.topic))


def _ingest(spark: SparkSession, args: Args) -> None:
    """Stream the topic into the event table, the document store and the raw archive."""
    topic = open_topic(spark, args.topic)
    outputs = IngestOutputs(
        events=get_event_table(spark, args.events),
        documents=_get_message_sink(spark, args, schemas.INGESTED_FIELDS),
        archive=RawArchive(spark, args.archive, args.files_per_window),
        quarantine=AppendTable(spark, args.quarantine, schemas.REJECTED_MESSAGES),
        warehouse=_get_warehouse_sink(spark, args, TYPED_EVENTS),
    )
    if args.group:
        query = start_live_ingestion(
            topic, ConsumerGroup(args.group, args.progress), outputs, args.once
        )
    else:
        ingestion_time = current_timestamp() if args.wall_clock else None
        query = start_ingestion(
            topic.stream(), outputs, _build_schedule(args), ingestion_time
        )
    query.awaitTermination()


def _replay(spark: SparkSession, args: Args) -> None:
    """Replay the whole topic into the document store and JSON files."""
    messages = open_topic(spark, args.topic).read()
    json_export = JsonExport(spark, args.files)
    document_sink = _get_message_sink(spark, args, schemas.REPLAYED_FIELDS)
    replay.replay(messages, document_sink, json_export, _load(args), args.max_records)


def _backfill(spark: SparkSession, args: Args) -> None:
    """Add the topic's events that the event table lacks."""
    messages = open_topic(spark, args.topic).read()
    load_id = _load(args)
    event_table = get_event_table(spark, args.events)
    added_events = maintenance.backfill(
        messages, event_table, load_id, args.ingested_since
    )
    if warehouse_sink := _get_warehouse_sink(spark, args, TYPED_EVENTS):
        warehouse_sink.append(added_events, load_id)
    print(f"{added_events.count()} events added")


def _import(spark: SparkSession, args: Args) -> None:
    """Store a Parquet table of earlier events in the event table, by day of ingestion."""
    events = _read_input(spark, args.input, "track_events")
    maintenance.import_events(events, get_event_table(spark, args.events), _load(args))


def _retire(spark: SparkSession, args: Args) -> None:
    """Move the event table's old days to the history table."""
    event_table = get_event_table(spark, args.events)
    history_table = get_event_table(spark, args.history)
    retired_days = retention.retire(
        event_table, history_table, _resolve_now(args), timedelta(days=args.keep_days)
    )
    print(f"{len(retired_days)} days retired")


def _restore(spark: SparkSession, args: Args) -> None:
    """Rebuild typed events from the raw archive."""
    event_table = AppendTable(spark, args.output, archive.RESTORED_EVENTS_SCHEMA)
    quarantine_table = AppendTable(
        spark, args.quarantine, archive.REJECTED_LINES_SCHEMA
    )
    archive.restore_events(
        read_numbered_lines(spark, args.archive),
        event_table,
        quarantine_table,
        _load(args),
    )


def _compact(spark: SparkSession, args: Args) -> None:
    """Rewrite the raw archive into few large files per day."""
    daily_summary = archive.compact(
        read_lines(spark, args.archive), DailyArchive(spark, args.output)
    )
    daily_summary.orderBy("ingestion_date", ascending=False).show(50)


def _create_tables(spark: SparkSession, args: Args) -> None:
    """Create the warehouse's event, prediction and metrics tables if they are absent."""
    Warehouse(spark, args.database, args.output).create()


def _dashboard(spark: SparkSession, args: Args) -> None:
    """Show the panels, or the newest events or predictions, of the warehouse in a folder."""
    warehouse = Warehouse(spark, args.database, args.tables)
    warehouse.create()
    dashboard = dashboards.Dashboard(warehouse, _resolve_now(args))
    for panel_name in [args.panel] if args.panel else dashboards.PANELS:
        print(panel_name)
        getattr(dashboard, panel_name)().orderBy("place").show(100, truncate=False)


def _merge(spark: SparkSession, args: Args) -> None:
    """Merge a load of new events into the track catalog or the daily rollup."""
    summary = _SUMMARIES[args.summary](spark, args.output)
    summary.apply(_read_input(spark, args.events, "track_events"), _load(args))


def _follow(spark: SparkSession, args: Args) -> None:
    """Keep a live table current from the files that land in a data folder."""
    table_cls, input_tables = _LIVE_TABLES[args.live_table]
    streams = [stream_table(spark, args.data, name) for name in input_tables]
    table_cls(spark, args.output).follow(
        *streams, _build_schedule(args)
    ).awaitTermination()


def _train(spark: SparkSession, args: Args) -> None:
    """Train and evaluate a model, and promote it if it passes the gate."""
    events = _read_training_events(spark, args)
    now = _resolve_now(args)
    run_id = args.run_id or format_run_id(now)
    print(
        training.run_training(
            events, _get_registry(spark, args), run_id, now, _build_recipe(args)
        )
    )


def _retrain(spark: SparkSession, args: Args) -> None:
    """Start a training run if the newest accuracy is too low, or if forced."""
    events = _read_training_events(spark, args)
    registry = _get_registry(spark, args)
    print(
        training.check_and_retrain(
            events,
            registry,
            _resolve_now(args),
            args.threshold,
            args.force,
            _build_recipe(args),
        )
    )


def _tune(spark: SparkSession, args: Args) -> None:
    """Cross-validate sizes of the forest, and register the best as a version to deploy."""
    registry = Registry(spark, args.registry)
    extract = build_training_extract(
        _read_training_events(spark, args), _resolve_now(args)
    )
    dataset = Dataset.prepare(extract, registry.fixed_flags())
    with filesystem.staged(spark, registry.model_folder(args.version)) as staging_path:
        experiments.cross_validate(dataset, staging_path).show()


def _deploy(spark: SparkSession, args: Args) -> None:
    """Give a saved model all traffic, whatever the gate said."""
    registry = Registry(spark, args.registry)
    if args.model:
        registry.take_in(args.model, args.version)
    registry.deploy(args.version, _resolve_now(args))


def _score(spark: SparkSession, args: Args) -> None:
    """Answer a stream of requests with the serving model."""
    scorer = RequestScorer(
        Registry(spark, args.registry),
        args.output,
        _get_prediction_sink(spark, args),
        _get_warehouse_sink(spark, args, FLAT_PREDICTIONS),
        args.other_type,
    )
    requests = stream_files(
        spark, args.requests, schemas.INPUT_TABLES["scoring_requests"]
    )
    scorer.follow(requests, _build_schedule(args)).awaitTermination()


def _score_table(spark: SparkSession, args: Args) -> None:
    """Score a whole table of events or requests with the serving model."""
    scorer = BatchScorer(Registry(spark, args.registry))
    if args.kind == "events":
        scored_df = scorer.score_events(_read_input(spark, args.input, "track_events"))
    else:
        requests = _read_input(spark, args.input, "scoring_requests")
        scored_df = scorer.score_requests(requests, args.other_type)
    AppendTable(spark, args.output, SCORED_ROWS_SCHEMA).append(scored_df, _load(args))


def _serve(spark: SparkSession, args: Args) -> None:
    """Ingest, check, retrain, promote and score in a loop."""
    loop = ServingLoop(
        spark,
        args.output,
        _build_recipe(args),
        _get_prediction_sink(spark, args),
        _get_warehouse(spark, args),
        args.state_partitions,
        args.files_per_window,
    )
    for cycle in itertools.islice(itertools.count(), args.cycles):
        if cycle:
            time.sleep(args.pause)
        loop.run_cycle(
            open_topic(spark, args.topic).stream(),
            stream_files(spark, args.calls, schemas.INPUT_TABLES["retrain_calls"]),
            stream_files(
                spark, args.requests, schemas.INPUT_TABLES["scoring_requests"]
            ),
        )
    loop.status().show(vertical=True)


def _read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return read_files(spark, path, schemas.INPUT_TABLES[table_name])


def _read_training_events(spark: SparkSession, args: Args) -> DataFrame:
    """Read recent partitions of a table written by 'ingest', or any other Parquet events in full."""
    if any(
        name.startswith("day=") for name in filesystem.subfolders(spark, args.events)
    ):
        return read_recent_partitions(
            get_event_table(spark, args.events), _resolve_now(args) - TRAINING_LOOKBACK
        )
    return _read_input(spark, args.events, "track_events")


def _get_registry(spark: SparkSession, args: Args) -> Registry:
    return Registry(
        spark, args.registry, warehouse=_get_warehouse_sink(spark, args, RUN_METRICS)
    )


def _get_warehouse(spark: SparkSession, args: Args) -> Warehouse | None:
    if not args.warehouse:
        return None
    warehouse = Warehouse(spark, args.database, args.warehouse)
    warehouse.create()
    return warehouse


def _get_warehouse_sink(
    spark: SparkSession, args: Args, table_name: str
) -> Sink | None:
    warehouse = _get_warehouse(spark, args)
    return warehouse and warehouse.sink(table_name)


def _get_message_sink(spark: SparkSession, args: Args, schema: str) -> Sink:
    return _get_document_sink(spark, args.documents, args, MESSAGE_KEY, schema)


def _get_prediction_sink(spark: SparkSession, args: Args) -> Sink | None:
    if not (location := args.prediction_documents):
        return None
    return _get_document_sink(
        spark, location, args, PREDICTION_KEY, schemas.PREDICTIONS
    )


def _get_document_sink(
    spark: SparkSession,
    location: str,
    args: Args,
    key_columns: Sequence[str],
    schema: str,
) -> Sink:
    if not location.startswith("connector:"):
        return DocumentCollection(spark, location, key_columns)
    options = dict(option.split("=", 1) for option in args.document_option)
    return DocumentConnector(
        location.removeprefix("connector:"), key_columns, schema, options
    )


def _build_recipe(args: Args) -> training.Recipe:
    flags = REQUEST_CATEGORIES if args.request_features else None
    return training.Recipe(
        flags=flags, max_rows=args.max_rows, tree_count=args.trees, max_depth=args.depth
    )


def _build_schedule(args: Args) -> Schedule:
    return Schedule(
        args.progress, until_caught_up=args.once, state_partitions=args.state_partitions
    )


def _resolve_now(args: Args) -> datetime:
    return args.now or datetime.now(timezone.utc)


def _load(args: Args) -> str:
    return args.load or f"{args.job}-{format_run_id(datetime.now(timezone.utc))}"


_JOBS = {
    "query": (_query, ("name", "data", "save")),
    "publish": (_publish, ("responses", "lookups", "topic")),
    "ingest": (
        _ingest,
        ("topic", "group", "wall-clock", *_STREAM_OPTIONS)
        + (
            "events",
            *_DOCUMENT_OPTIONS,
            *_ARCHIVE_OPTIONS,
            "quarantine",
            *_WAREHOUSE_OPTIONS,
        ),
    ),
    "replay": (_replay, ("topic", *_DOCUMENT_OPTIONS, "files", "max-records", "load")),
    "backfill": (
        _backfill,
        ("topic", "events", "ingested-since", "load", *_WAREHOUSE_OPTIONS),
    ),
    "import": (_import, ("input", "events", "load")),
    "retire": (_retire, ("events", "history", "now", "keep-days")),
    "restore": (_restore, ("archive", "output", "quarantine", "load")),
    "compact": (_compact, ("archive", "output")),
    "create-tables": (_create_tables, ("database", "output")),
    "dashboard": (_dashboard, ("tables", "database", "panel", "now")),
    "merge": (_merge, ("summary", "events", "output", "load")),
    "follow": (_follow, ("live-table", "data", "output", *_STREAM_OPTIONS)),
    "train": (
        _train,
        (
            "events",
            "registry",
            "run-id",
            "now",
            *_TRAINING_OPTIONS,
            *_WAREHOUSE_OPTIONS,
        ),
    ),
    "retrain": (
        _retrain,
        (
            "events",
            "registry",
            "threshold",
            "force",
            "now",
            *_TRAINING_OPTIONS,
            *_WAREHOUSE_OPTIONS,
        ),
    ),
    "tune": (_tune, ("events", "registry", "version", "now")),
    "deploy": (_deploy, ("registry", "version", "model", "now")),
    "score": (_score, ("registry", "other-type", *_SCORING_OPTIONS, *_STREAM_OPTIONS)),
    "score-table": (
        _score_table,
        ("input", "kind", "other-type", "registry", "output", "load"),
    ),
    "serve": (
        _serve,
        ("topic", "calls", *_SCORING_OPTIONS, *_TRAINING_OPTIONS)
        + ("cycles", "pause", "state-partitions", "files-per-window"),
    ),
}
