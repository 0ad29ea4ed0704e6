"""Command-line interface. Run ``python -m airledger <command>`` or pass the same arguments through spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from airledger import schemas
from airledger.operators.star import build_city_dimension
from airledger.plans.refresh import STAGES, Refresh, Site
from airledger.queries import catalog, snapshot
from airledger.session import get_session, local_config
from airledger.settings import Settings, utc_now
from airledger.sources.files import Location, create_file_stream_reader
from airledger.streaming.landing import IngestStream, RawFolderStream
from airledger.streaming.monitors import (
    GuidelineAlertStream,
    RunQualityStream,
    SilenceAlertStream,
)
from airledger.streaming.warehouse import DailyMartStream, FactStream, LatestCityStream

log = logging.getLogger("airledger")

READING_STREAM_JOBS = {
    "facts": FactStream,
    "daily": DailyMartStream,
    "latest": LatestCityStream,
    "run-quality": RunQualityStream,
    "silence-alerts": SilenceAlertStream,
    "guideline-alerts": GuidelineAlertStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 for any failure, including a failed quality gate."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.handler(
            get_session(local_config(args.local) if args.local else None), args
        )
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    Refresh(
        Site(Location(spark, args.site)),
        _settings(args),
        payloads=args.payloads and _read(spark, args.payloads, schemas.FEED_PAYLOADS),
        registry=args.registry and _read(spark, args.registry, schemas.CITY_REGISTRY),
        rules=args.rules and _read(spark, args.rules, schemas.CHECK_RULES),
        models={path.stem: path.read_text(encoding="utf-8") for path in args.model},
        strict=args.strict,
    ).run(args.command)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    site = Site(Location(spark, args.site))
    settings = _settings(args)
    root = site.streams / args.job
    clock = None if args.as_of else utc_now

    def get_required_option(option: str) -> str:
        if not getattr(args, option):
            raise ValueError(f"stream {args.job!r} needs --{option}")
        return getattr(args, option)

    def read_inbox_stream(schema: str) -> DataFrame:
        return (
            create_file_stream_reader(spark, args.files)
            .schema(schema)
            .parquet(get_required_option("inbox"))
        )

    if args.job == "raw-folder":
        job = RawFolderStream(root, settings, clock)
        stream_df = site.raw.watch(args.files)
    elif args.job == "ingest":
        job = IngestStream(root, settings, clock)
        stream_df = read_inbox_stream(schemas.FEED_PAYLOADS)
    else:
        cities_df = build_city_dimension(
            _read(spark, get_required_option("registry"), schemas.CITY_REGISTRY)
        )
        job = READING_STREAM_JOBS[args.job](root, cities_df, settings, clock)
        stream_df = read_inbox_stream(schemas.RAW_READINGS)

    if args.every:
        job.start(stream_df, processingTime=f"{args.every} seconds").awaitTermination()
    else:
        job.catch_up(stream_df)
    _write_or_show(job.result(), args)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    Site(Location(spark, args.site)).warehouse.open()
    _write_or_show(spark.sql(args.statement), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.as_of:
        spark.conf.set(snapshot.AS_OF, args.as_of.isoformat())
    spark.conf.set(snapshot.SETTINGS, _settings_text(args))
    _write_or_show(catalog.named_queries()[args.name](spark, args.data), args)


def _print_published(spark: SparkSession, args: argparse.Namespace) -> None:
    print(Site(Location(spark, args.site)).publication.address.path)


def _print_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for location in Site(Location(spark, args.site)).superseded():
        print(location.path)


def _settings_text(args: argparse.Namespace) -> str:
    return args.settings.read_text(encoding="utf-8") if args.settings else ""


def _settings(args: argparse.Namespace) -> Settings:
    settings = Settings.from_toml(_settings_text(args))
    return replace(settings, as_of=args.as_of or settings.as_of)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or a manually maintained JSON array or JSON Lines file, based on the extension."""
    reader = spark.read.schema(schema)
    if path.endswith((".json", ".jsonl")):
        return reader.json(path, multiLine=path.endswith(".json"), mode="FAILFAST")
    return reader.parquet(path)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


def _parser() -> argparse.ArgumentParser:
    site_opts, run_opts, registry_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    site_opts.add_argument(
        "--site", required=True, help="the folder that holds the installation"
    )
    run_opts.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the time of the run, in UTC"
    )
    run_opts.add_argument(
        "--settings",
        type=Path,
        help="a TOML file with the zone, limits and other settings to change",
    )
    registry_opts.add_argument(
        "--registry", help="the city registry, as Parquet or JSON"
    )
    output_opts.add_argument(
        "--out", help="write all rows as Parquet to this new folder"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="how many rows to print without --out"
    )

    parser = argparse.ArgumentParser(
        prog="airledger", description="A warehouse for hourly air-quality readings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, handler: Callable, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine instead of a cluster",
        )
        subparser.set_defaults(handler=handler)
        return subparser

    for name, steps in STAGES.items():
        stage = add_command(
            name, ", ".join(steps), _run_stage, site_opts, run_opts, registry_opts
        )
        stage.add_argument(
            "--payloads", help="the feed responses to land, as Parquet or JSON"
        )
        stage.add_argument(
            "--rules", help="declared checks that join the gate, as Parquet or JSON"
        )
        stage.add_argument(
            "--model",
            type=Path,
            action="append",
            default=[],
            help="a .sql file to build as a table",
        )
        stage.add_argument(
            "--strict", action="store_true", help="stop on a malformed raw line"
        )

    stream = add_command(
        "stream",
        "keep a table current as files arrive",
        _run_stream,
        site_opts,
        run_opts,
        registry_opts,
        output_opts,
    )
    stream.add_argument("job", choices=["ingest", "raw-folder", *READING_STREAM_JOBS])
    stream.add_argument(
        "--inbox",
        help="the folder in which Parquet files of responses or readings arrive",
    )
    stream.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running instead of catching up once",
    )
    stream.add_argument(
        "--files", type=int, default=1000, help="the most files in one batch"
    )

    query = add_command(
        "query",
        "run a ready-made query on a folder of input tables",
        _run_query,
        run_opts,
        output_opts,
    )
    query.add_argument("name", choices=sorted(catalog.named_queries()), metavar="name")
    query.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )

    add_command(
        "sql", "query the last finished build", _run_sql, site_opts, output_opts
    ).add_argument("statement")
    add_command(
        "published",
        "print the fixed address of the current exports",
        _print_published,
        site_opts,
    )
    add_command(
        "superseded",
        "list stored paths that nothing reads any more",
        _print_superseded,
        site_opts,
    )
    return parser
