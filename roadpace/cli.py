"""Load, repair, stream and query speed-radar data."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, time
from pathlib import Path
from typing import get_args

from roadpace.catalog import QUERIES, STREAM_JOBS
from roadpace.loading import archive, late_arrivals, maintenance, retention
from roadpace.loading.between_databases import load_between_databases
from roadpace.loading.incremental import LoadOptions, load_missing_days
from roadpace.plans.batches import CLOSED_DAYS, Batching, days_between
from roadpace.session import build_session
from roadpace.sources.database import Database
from roadpace.sources.partitioned import find_obsolete_folders
from roadpace.sources.snapshot_lines import read_lines
from roadpace.sources.snapshots import SnapshotFolder
from roadpace.sources.tables import read_parquet_tables, read_table
from roadpace.sources.target import ParquetTarget
from roadpace.streaming.jobs import read_stream

log = logging.getLogger(__name__)

_ARGUMENTS = {
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "one of the names that `list` shows",
    },
    "job": {"choices": STREAM_JOBS},
    "table": {
        "help": "folder of a target, of snapshots, of an archive or of one of a stream's tables"
    },
    "--data": {
        "required": True,
        "help": "folder of the input tables, each named <table>.parquet",
    },
    "--target": {"required": True, "help": "folder of the day-partitioned target"},
    "--snapshots": {"required": True, "help": "folder of the CSV snapshots"},
    "--quarantine": {
        "required": True,
        "help": "table that damaged lines are appended to",
    },
    "--renumbered": {
        "required": True,
        "help": "table of the old and new ids of renumbered rows",
    },
    "--archive": {"required": True, "help": "folder of the archive of snapshot lines"},
    "--before": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first day whose plates stay",
    },
    "--secret-file": {
        "required": True,
        "help": "local file with the secret that keys the pseudonyms",
    },
    "--history": {"required": True, "help": "Parquet folder of the load history"},
    "--folder": {"required": True, "help": "folder of the job's tables and checkpoint"},
    "--connections": {
        "required": True,
        "help": 'JSON file with the "source" and "warehouse" database settings',
    },
    "--first-day": {"required": True, "type": date.fromisoformat},
    "--last-day": {"required": True, "type": date.fromisoformat, "help": "inclusive"},
    "--batch-hours": {
        "type": int,
        "help": "use half-open batches of this length, not days that end at 23:59:59",
    },
    "--days-per-pass": {"type": int, "help": "commit after every so many days"},
    "--strict": {"action": "store_true", "help": "stop on non-numeric coordinates"},
    "--ignore-history": {"action": "store_true", "help": "plan from the target alone"},
    "--days": {"nargs": "+", "type": date.fromisoformat, "help": "only these days"},
    "--load-time": {
        "type": time.fromisoformat,
        "default": late_arrivals.LOAD_TIME,
        "help": "of the nightly load",
    },
    "--every": {
        "help": 'keep running at this interval, such as "5 minutes"; without it, stop once caught up'
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "--set": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "parameters of the query",
    },
}


def list_queries(_: Namespace) -> None:
    """List the available queries and their parameters."""
    for name, query in QUERIES.items():
        defaults = ", ".join(
            f"{parameter.name}={parameter.default}"
            for parameter in _get_query_parameters(query).values()
        )
        print(f"{name}({defaults})\n    {inspect.getdoc(query).splitlines()[0]}")


def run_query(args: Namespace) -> None:
    """Run a query and show the result or write it to Parquet."""
    query = QUERIES[args.query]
    query_params = dict(_parse_setting(query, setting) for setting in args.set)
    result = query(build_session(), args.data, **query_params)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def load(args: Namespace) -> None:
    """Load the missing days in a date range into a Parquet target."""
    spark = build_session()
    tables = read_parquet_tables(spark, args.data)
    history = None if args.ignore_history else tables["load_history"]
    snapshots = SnapshotFolder(spark, args.snapshots)
    load_missing_days(
        lambda _: tables,
        ParquetTarget(spark, args.target),
        snapshots,
        _build_load_options(args),
        history,
    )


def load_database(args: Namespace) -> None:
    """Load the missing days in a date range from the source database into the warehouse."""
    spark = build_session()
    settings = json.loads(Path(args.connections).read_text(encoding="utf-8"))
    source = Database(**settings["source"])
    warehouse = Database(**settings["warehouse"])
    snapshots = SnapshotFolder(spark, args.snapshots)
    load_between_databases(
        spark,
        source,
        warehouse,
        snapshots,
        _build_load_options(args),
        args.ignore_history,
    )


def adopt(args: Namespace) -> None:
    """Initialize a Parquet target from the loaded_speeds table in the data folder."""
    spark = build_session()
    ParquetTarget(spark, args.target).adopt(
        read_table(spark, args.data, "loaded_speeds")
    )


def reload(args: Namespace) -> None:
    """Recompute and overwrite previously loaded days and their snapshots."""
    spark = build_session()
    target = ParquetTarget(spark, args.target)
    snapshots = SnapshotFolder(spark, args.snapshots)
    reloaded_days = maintenance.reload_days(
        read_parquet_tables(spark, args.data), target, snapshots, args.days
    )
    log.info("%d days replaced", len(reloaded_days))


def deduplicate(args: Namespace) -> None:
    """Remove duplicate rows caused by repeated appends to the target."""
    maintenance.remove_duplicates(ParquetTarget(build_session(), args.target))


def recover(args: Namespace) -> None:
    """Append CSV snapshot rows that are missing from the target."""
    spark = build_session()
    lines = read_lines(spark, SnapshotFolder(spark, args.snapshots).folders())
    archive.recover_rows(lines, ParquetTarget(spark, args.target), args.quarantine)


def repair_ids(args: Namespace) -> None:
    """Reassign duplicate IDs in the target and record the old-to-new mapping."""
    spark = build_session()
    maintenance.repair_ids(
        ParquetTarget(spark, args.target),
        maintenance.open_id_mapping_table(spark, args.renumbered),
    )


def archive_lines(args: Namespace) -> None:
    """Initialize an archive from the snapshot_lines table in the data folder."""
    spark = build_session()
    line_archive = retention.LineArchive(spark, args.archive)
    if not line_archive.table.exists():
        line_archive.add(read_table(spark, args.data, "snapshot_lines"))


def expire_plates(args: Namespace) -> None:
    """Pseudonymize plates before a cutoff date and print the obsolete folders that still need to be deleted."""
    spark = build_session()
    target = ParquetTarget(spark, args.target)
    line_archive = retention.LineArchive(spark, args.archive)
    secret = Path(args.secret_file).read_text(encoding="utf-8").strip()
    for folder in retention.pseudonymize_expired_plates(
        target, line_archive, args.before, secret
    ):
        print(folder)


def obsolete(args: Namespace) -> None:
    """Print folders from earlier runs that the table's current version no longer references."""
    for folder in find_obsolete_folders(build_session(), args.table):
        print(folder)


def sync_history(args: Namespace) -> None:
    """Sync the load history with the target."""
    maintenance.sync_history(
        args.history, ParquetTarget(build_session(), args.target).read()
    )


def merge_late(args: Namespace) -> None:
    """Merge late-arriving passages that missed their nightly load into the target for a date range."""
    spark = build_session()
    target = ParquetTarget(spark, args.target)
    snapshots = SnapshotFolder(spark, args.snapshots)
    days = target.days(days_between(args.first_day, args.last_day))
    is_late = late_arrivals.missed_its_load(args.load_time)
    changes = late_arrivals.merge_late_into_target(
        target, snapshots, read_parquet_tables(spark, args.data), days, is_late
    )
    log.info("%d rows changed", changes.count())


def stream(args: Namespace) -> None:
    """Run a streaming job over the files that land in the data folder."""
    spark = build_session()
    job = STREAM_JOBS[args.job](
        spark, args.folder, read_parquet_tables(spark, args.data)
    )
    job.start(read_stream(spark, args.data, job.source), args.every).awaitTermination()


_LOAD_ARGUMENTS = (
    "--snapshots",
    "--first-day",
    "--last-day",
    "--batch-hours",
    "--days-per-pass",
    "--strict",
)
_COMMANDS = {
    "list": (list_queries, ()),
    "query": (run_query, ("query", "--data", "--output", "--set")),
    "load": (load, ("--data", "--target", *_LOAD_ARGUMENTS, "--ignore-history")),
    "load-database": (
        load_database,
        ("--connections", *_LOAD_ARGUMENTS, "--ignore-history"),
    ),
    "adopt": (adopt, ("--data", "--target")),
    "reload": (reload, ("--data", "--target", "--snapshots", "--days")),
    "deduplicate": (deduplicate, ("--target",)),
    "recover": (recover, ("--snapshots", "--target", "--quarantine")),
    "sync-history": (sync_history, ("--history", "--target")),
    "merge-late": (
        merge_late,
        (
            "--data",
            "--target",
            "--snapshots",
            "--first-day",
            "--last-day",
            "--load-time",
        ),
    ),
    "repair-ids": (repair_ids, ("--target", "--renumbered")),
    "archive-lines": (archive_lines, ("--data", "--archive")),
    "expire-plates": (
        expire_plates,
        ("--target", "--archive", "--before", "--secret-file"),
    ),
    "obsolete": (obsolete, ("table",)),
    "stream": (stream, ("job", "--data", "--folder", "--every")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = ArgumentParser(prog="roadpace", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadpace").setLevel(logging.INFO)
    try:
        args.run(args)
    except ValueError as error:
        raise SystemExit(f"{parser.prog}: {error}") from error


def _build_load_options(args: Namespace) -> LoadOptions:
    batching = Batching(args.batch_hours) if args.batch_hours else CLOSED_DAYS
    return LoadOptions(
        args.first_day, args.last_day, batching, args.strict, args.days_per_pass
    )


def _get_query_parameters(query: Callable) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(query).parameters.items())[2:])


def _parse_setting(query: Callable, setting: str) -> tuple[str, object]:
    """Parse `name=value`, converting the value to the query parameter's annotated type."""
    name, _, raw_value = setting.partition("=")
    if name not in _get_query_parameters(query):
        raise ValueError(f"{query.__name__} has no parameter {name!r}")
    annotation = _get_query_parameters(query)[name].annotation
    param_type = next(iter(get_args(annotation)), annotation)
    return name, (
        param_type.fromisoformat(raw_value)
        if param_type in (date, time)
        else param_type(raw_value)
    )
