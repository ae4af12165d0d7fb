"""The command line: list the jobs, run one on recorded tables, or run the live application."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from emberline.credentials import Credentials
from emberline.plans.catalog import discover_jobs
from emberline.session import build_session
from emberline.sinks.destinations import DEFAULT_DATABASE, open_destination
from emberline.sinks.line_batches import LineBatchSink
from emberline.sinks.maintenance import compact_days
from emberline.sinks.point_store import PointSink, PointStore, Quarantine
from emberline.sources.pressure import (
    JdbcPressureSource,
    ParquetPressureSource,
    PressureSource,
)
from emberline.sources.registry import RegistryService, RegistryTable, SchemaRegistry
from emberline.sources.topics import FolderTopic, KafkaTopic, StartingOffsets, Topic
from emberline.streaming.account import PartitionMetrics
from emberline.streaming.ingest import (
    BATCH_BYTES_PER_CORE,
    BATCH_MESSAGES_PER_CORE,
    IngestPipeline,
    ReadingFeed,
)
from emberline.streaming.monitor import ProgressMonitor
from emberline.workspace import write_parquet

# Passwords come from the environment, which keeps them out of process lists and shell history.
STORE_PASSWORD_ENV_VAR = "EMBERLINE_STORE_PASSWORD"
PRESSURE_PASSWORD_ENV_VAR = "EMBERLINE_PRESSURE_PASSWORD"
REGISTRY_PASSWORD_ENV_VAR = "EMBERLINE_REGISTRY_PASSWORD"


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="emberline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="show every job").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser("run", help="run a job on a folder of recorded tables")
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="new Parquet folder for the result; else it is shown"
    )
    run.set_defaults(command=_run_job)

    ingest = subparsers.add_parser(
        "ingest", help="land both topics in the time-series store"
    )
    _add_source_arguments(ingest)
    sink_group = ingest.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--store", help="folder of a Parquet point store")
    sink_group.add_argument(
        "--send-to", help="http(s) URL or folder that takes line protocol"
    )
    ingest.add_argument("--database", default=DEFAULT_DATABASE)
    ingest.add_argument("--store-user", help=f"password: ${STORE_PASSWORD_ENV_VAR}")
    ingest.add_argument(
        "--state", required=True, help="folder for checkpoint, quarantine and logs"
    )
    ingest.add_argument(
        "--redrive", action="store_true", help="first try the quarantine again"
    )
    ingest.add_argument(
        "--drain", action="store_true", help="stop when the topics are used up"
    )
    ingest.set_defaults(command=_ingest)

    compact = subparsers.add_parser(
        "compact", help="compact a point store, even while it is written"
    )
    compact.add_argument("store")
    compact.add_argument(
        "--before", required=True, type=date.fromisoformat, help="first day left"
    )
    compact.set_defaults(command=_compact)
    return parser


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    topic_help = (
        "kafka://host:port,.../topic, or a folder in which Parquet files appear"
    )
    offsets_help = 'for the first start: earliest, latest, or the last offsets taken, as in {"0": 41}'
    parser.add_argument("--readings", required=True, help=topic_help)
    parser.add_argument("--readings-from", type=_parse_start_offsets, help=offsets_help)
    parser.add_argument("--alerts", required=True, help=topic_help)
    parser.add_argument(
        "--alerts-from",
        default="earliest",
        type=_parse_start_offsets,
        help=offsets_help,
    )
    parser.add_argument(
        "--kafka-settings", type=Path, help="file of key=value lines, for logins"
    )
    parser.add_argument(
        "--registry", required=True, help="http(s) URL or Parquet table of schemas"
    )
    parser.add_argument(
        "--registry-user", help=f"password: ${REGISTRY_PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--pressure", required=True, help="JDBC URL or Parquet table of pressures"
    )
    parser.add_argument(
        "--pressure-user", default="", help=f"password: ${PRESSURE_PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--pressure-order", help="column that orders a sensor's rows, if any"
    )


def _list_jobs(args: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    print(
        "\n".join(f"{name:34}{summary}" for name, summary in sorted(summaries.items()))
    )


def _run_job(args: argparse.Namespace) -> None:
    result = discover_jobs()[args.job](_session(), args.data_dir)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(truncate=60)


def _ingest(args: argparse.Namespace) -> None:
    spark = _session()
    feed = ReadingFeed(
        _open_topic(spark, args.readings, args.readings_from, args.kafka_settings),
        _create_schema_registry(spark, args),
        Quarantine(spark, f"{args.state}/quarantine"),
        _create_pressure_source(args),
    )
    pipeline = IngestPipeline(
        _create_sink(spark, args),
        feed,
        _open_topic(spark, args.alerts, args.alerts_from, args.kafka_settings),
        PartitionMetrics(spark, f"{args.state}/account"),
    )
    if args.redrive:
        feed.redrive(pipeline.store)
    monitor = ProgressMonitor(spark, f"{args.state}/progress", pipeline.topics)
    job = replace(pipeline.job(spark, f"{args.state}/checkpoint"), observer=monitor)
    if args.drain:
        job.drain()
    else:
        job.run()


def _compact(args: argparse.Namespace) -> None:
    """Compact the store and print the obsolete directories; deleting them is up to the caller."""
    store = PointStore(_session(), args.store)
    compact_days(store, args.before)
    print("\n".join(store.retired_folders()))


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _parse_start_offsets(text: str) -> StartingOffsets:
    if text in ("earliest", "latest"):
        return text
    return {int(partition): offset for partition, offset in json.loads(text).items()}


def _load_credentials(user: str | None, password_env_var: str) -> Credentials | None:
    return Credentials(user, os.environ.get(password_env_var, "")) if user else None


def _open_topic(
    spark: SparkSession,
    uri: str,
    start_offsets: StartingOffsets | None,
    settings_path: Path | None,
) -> Topic:
    """Create a topic source. Offsets default to earliest for a directory and latest for Kafka."""
    cores = spark.sparkContext.defaultParallelism
    if not uri.startswith("kafka://"):
        batch_limit = cores * BATCH_BYTES_PER_CORE
        return FolderTopic(
            uri, max_bytes_per_batch=batch_limit, start=start_offsets or "earliest"
        )
    servers, _, topic_name = uri.removeprefix("kafka://").partition("/")
    lines = (
        settings_path.read_text(encoding="utf-8").splitlines() if settings_path else []
    )
    pairs = (
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    client_settings = {key.strip(): value.strip() for key, value in pairs}
    batch_limit = cores * BATCH_MESSAGES_PER_CORE
    return KafkaTopic(
        servers,
        topic_name,
        start_offsets or "latest",
        batch_limit,
        client_settings=client_settings,
    )


def _create_schema_registry(
    spark: SparkSession, args: argparse.Namespace
) -> SchemaRegistry:
    if args.registry.startswith(("http://", "https://")):
        return RegistryService(
            args.registry,
            _load_credentials(args.registry_user, REGISTRY_PASSWORD_ENV_VAR),
        )
    return RegistryTable(spark, args.registry)


def _create_pressure_source(args: argparse.Namespace) -> PressureSource:
    if not args.pressure.startswith("jdbc:"):
        return ParquetPressureSource(args.pressure)
    password = os.environ.get(PRESSURE_PASSWORD_ENV_VAR, "")
    return JdbcPressureSource(
        args.pressure, args.pressure_user, password, order_column=args.pressure_order
    )


def _create_sink(spark: SparkSession, args: argparse.Namespace) -> PointSink:
    if args.store:
        return PointStore(spark, args.store)
    credentials = _load_credentials(args.store_user, STORE_PASSWORD_ENV_VAR)
    rejected_dir = f"{args.state}/refused"
    return LineBatchSink(
        open_destination(spark, args.send_to, args.database, credentials, rejected_dir)
    )
