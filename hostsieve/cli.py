"""Validate, publish, merge and analyse domain blocklists with Spark."""

import argparse
import logging
import sys
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsieve import schemas
from hostsieve.errors import HostsieveError
from hostsieve.operators import versions
from hostsieve.plans import archive, refresh, rulesets, serving
from hostsieve.queries.catalog import discover_queries
from hostsieve.session import get_session
from hostsieve.settings import Publisher
from hostsieve.sources.config import read_presets, read_registry
from hostsieve.sources.list_files import write_list_files
from hostsieve.sources.store import ListStore, get_alert_table
from hostsieve.streaming.feeds import stream_feeds_to_store
from hostsieve.streaming.runner import FileStreamSource


def main(argv: list[str] | None = None) -> int:
    """Run a command and return its exit code. Rejected feeds are reported but do not fail it."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("hostsieve").setLevel(logging.INFO)
    try:
        args.run(get_session(), args)
    except HostsieveError as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download and validate all feeds, and publish a file for each good one."""
    local_feeds = (
        refresh.Downloads.from_folder(spark, args.feeds) if args.feeds else None
    )
    _print_json_lines(
        refresh.refresh_folder(
            spark, args.registry, args.lists, args.at, local_feeds, args.report
        )
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download all feeds, publish a file for each good one, and open and close alerts."""
    alert_table = get_alert_table(spark, f"{args.state}/alerts")
    download_dir = f"{args.state}/downloads"
    recorded = args.recorded and spark.read.schema(schemas.HTTP_RESPONSES).parquet(
        args.recorded
    )
    run_args = (
        args.registry,
        args.lists,
        alert_table,
        args.run_id,
        args.at,
        download_dir,
    )
    report = refresh.fetch_and_publish(*run_args, notify=args.notify, recorded=recorded)
    _print_json_lines(report.filter(F.col("problem").isNotNull()))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a selection of list files into one JSON ruleset."""
    rulesets.build_ruleset(
        spark,
        args.selection,
        args.lists,
        args.registry,
        args.output,
        _build_publisher(args),
        args.parts,
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a list store from a folder of list files."""
    refresh.import_folder(ListStore(spark, args.store), args.lists)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write every list of a store as a list file."""
    store = ListStore(spark, args.store)
    manifest = store.manifest.read()
    _print_json_lines(write_list_files(manifest, store.entries(manifest), args.lists))


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh a store, open and close its alerts, and log the run."""
    registry = read_registry(spark, args.registry)
    if args.feeds:
        downloads = refresh.Downloads.from_folder(spark, args.feeds)
    else:
        downloads = refresh.Downloads.fetch(
            registry, f"{args.store}/downloads/run-{args.run_id}"
        )
    run = refresh.RefreshRun(registry, downloads, args.at, args.run_id, args.notify)
    _print_json_lines(refresh.run_daily_refresh(ListStore(spark, args.store), run))


def _presets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a ruleset for every usable preset from a store."""
    presets = read_presets(spark, args.presets)
    registry = read_registry(spark, args.registry)
    store = ListStore(spark, args.store)
    publisher = _build_publisher(args)
    _print_json_lines(
        rulesets.publish_presets(
            store, presets, registry, args.output, publisher, args.parts
        )
    )


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the unanswered requests of a log from a store."""
    store = ListStore(spark, args.store)
    registry = read_registry(spark, args.registry)
    output_tables = serving.serve_request_log(
        args.requests, store, registry, args.output, _build_publisher(args)
    )
    _print_json_lines(
        output_tables.responses.read()
        .groupBy("status", "error")
        .agg(F.count("*").alias("n"))
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a store current from arriving feed versions."""
    stream_source = FileStreamSource(args.versions, args.checkpoint, every=args.every)
    stream_feeds_to_store(
        stream_source, ListStore(spark, args.store), args.registry, args.notify
    )


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore a store to an earlier moment from archived feed versions."""
    feed_versions = spark.read.schema(schemas.FEED_VERSIONS).parquet(args.versions)
    archive.roll_back(
        ListStore(spark, args.store),
        versions.get_accepted_versions(feed_versions),
        args.moment,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result = discover_queries()[args.name](spark, args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _print_json_lines(df: DataFrame) -> None:
    for (line,) in df.select(F.to_json(F.struct("*"))).toLocalIterator():
        print(line)


def _build_publisher(args: argparse.Namespace) -> Publisher:
    return Publisher(args.author, args.copyright, args.source)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC).replace(microsecond=0)
    argument_specs = {
        "registry": {"help": "JSON file with the sources"},
        "presets": {"help": "JSON file with the presets"},
        "lists": {"help": "folder of published list files"},
        "store": {"help": "folder of the list store"},
        "state": {"help": "folder for the alert table and the downloads of each run"},
        "selection": {"help": "list names, separated by commas"},
        "requests": {"help": "Parquet log of merge requests"},
        "versions": {"help": "Parquet folder of feed versions"},
        "checkpoint": {"help": "folder for the stream's progress"},
        "output": {"help": "where to write the result"},
        "tables": {"help": "folder of Parquet tables"},
        "run_id": {
            "type": int,
            "help": "number of the run; use it again to finish a stopped run",
        },
        "moment": {
            "type": _parse_timestamp,
            "help": "ISO time, UTC unless it says otherwise",
        },
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "--at": {
            "type": _parse_timestamp,
            "default": now,
            "help": "time of the run (default: now)",
        },
        "--feeds": {"help": "take NAME.txt from this folder instead of downloading"},
        "--registry": {"help": "JSON file with the sources and their licences"},
        "--report": {"help": "also keep the rejected feeds in this Parquet table"},
        "--notify": {"help": "whom new alerts mention, such as @maintainer"},
        "--every": {
            "help": "keep running and look for new files this often, such as '1 minute'"
        },
        "--parts": {
            "action": "store_true",
            "help": "write ordered parts into a new folder",
        },
        "--recorded": {
            "help": "Parquet table of responses that stands in for the network"
        },
        "--save": {"help": "write the whole result to this new Parquet folder"},
        "--author": {"default": Publisher.author, "help": "who provides the ruleset"},
        "--copyright": {
            "default": Publisher.copyright,
            "help": "the ruleset's copyright note",
        },
        "--source": {
            "default": Publisher.source,
            "help": "where to read more about the ruleset",
        },
    }
    publisher_options = "--author --copyright --source"
    commands = {
        "refresh": (_refresh, "registry lists --feeds --at --report"),
        "publish": (_publish, "registry lists state run_id --at --notify --recorded"),
        "merge": (
            _merge,
            f"selection lists registry output --parts {publisher_options}",
        ),
        "import": (_import, "lists store"),
        "export": (_export, "store lists"),
        "daily": (_daily, "registry store run_id --feeds --at --notify"),
        "presets": (
            _presets,
            f"presets store registry output --parts {publisher_options}",
        ),
        "serve": (_serve, f"requests store registry output {publisher_options}"),
        "follow": (_follow, "versions store checkpoint --registry --notify --every"),
        "rollback": (_rollback, "versions store moment"),
        "query": (_query, "name tables --save"),
    }
    parser = argparse.ArgumentParser(prog="hostsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names.split():
            subparser.add_argument(name, **argument_specs[name])
    return parser
