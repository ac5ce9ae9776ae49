"""The command line: one subcommand per job. Settings are checked before Spark starts."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
import threading
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from watchdesk import registry
from watchdesk.jobs import erasure, incremental, maintenance, relational, reload
from watchdesk.jobs.load import load_warehouse
from watchdesk.jobs.publish import publish_dashboards
from watchdesk.plans.facts import FIRST_YEAR
from watchdesk.plans.star import StoredStarSchema
from watchdesk.privacy import keys
from watchdesk.privacy.masking import MaskingFunction, with_standard_masks
from watchdesk.privacy.strict import with_strict_masks
from watchdesk.session import start_session
from watchdesk.sources.files import ParquetSource
from watchdesk.sources.jdbc import Connection, JdbcSource
from watchdesk.sources.schemas import Source
from watchdesk.warehouse.database import Warehouse
from watchdesk.warehouse.quarantine import Quarantine
from watchdesk.warehouse.specs import DIM_OBJECTS, RAW_EVENTS, STAR_TABLES

STRICT_MASKS_PROPERTY = "strict_masks"


def connection_file(path: str) -> Connection:
    """Read a connection from JSON, which keeps its password off the command line."""
    return Connection(**json.loads(secret_file(path)))


def secret_file(path: str) -> str:
    """The text of a file, without its line end."""
    try:
        return Path(path).read_text(encoding="utf-8").strip()
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def parse_parameters(
    function: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Read ``name=value`` texts, each as the type of that parameter's default."""
    _, *parameters = inspect.signature(function).parameters.values()
    kinds = {parameter.name: type(parameter.default) for parameter in parameters}
    readers = {
        bool: json.loads,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
    }
    values = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in kinds:
            raise ValueError(
                f"no parameter {name!r}; this report has {sorted(kinds) or 'none'}"
            )
        values[name] = readers.get(kinds[name], kinds[name])(text)
    return values


OPTIONS = {
    "--source": {
        "required": True,
        "help": "folder with one <table>.parquet per source table",
    },
    "--source-db": {
        "required": True,
        "type": connection_file,
        "help": "JSON file with the source's JDBC connection",
    },
    "--target-db": {
        "required": True,
        "type": connection_file,
        "help": "JSON file with the target's JDBC connection",
    },
    "--database": {
        "required": True,
        "help": "name of the warehouse in Spark's catalog",
    },
    "--location": {"required": True, "help": "folder of the warehouse"},
    "--first-year": {
        "type": int,
        "default": FIRST_YEAR,
        "help": "earlier rows are skipped (default %(default)s)",
    },
    "--loaded-at": {
        "type": datetime.fromisoformat,
        "help": "when the source was read (default: now)",
    },
    "--strict-masks": {
        "action": "store_true",
        "help": "hide more of names and addresses, from now on",
    },
    "--extracted-from": {
        "type": datetime.fromisoformat,
        "default": datetime.min,
        "help": "skip earlier extracts",
    },
    "--append-only": {
        "action": "store_true",
        "help": "store versions, and leave merging to readers and compaction",
    },
    "--events-from": {
        "choices": ["event_feed", "event_data"],
        "default": "event_feed",
        "help": "default: the feed",
    },
    "--client": {"required": True, "type": int, "help": "the client's number"},
    "--quarantine": {"required": True, "help": "folder for the rejected rows"},
    "--months": {"type": int, "nargs": "+", "help": "only these months, as YYYYMM"},
    "--before": {
        "required": True,
        "type": int,
        "help": "first month to keep, as YYYYMM",
    },
    "--every": {
        "type": float,
        "help": "keep running, and look for new files after this many seconds",
    },
    "--copies": {"required": True, "help": "new folder for the copied tables"},
    "--salt-file": {
        "dest": "salt",
        "type": secret_file,
        "help": "file with a secret, for longer, salted ids",
    },
    "--set": {
        "dest": "parameters",
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "as in quiet_days=7",
    },
    "--model": {"required": True, "help": "folder of the saved model"},
    "--score-from": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "creation time of the first to score",
    },
}
WAREHOUSE_OPTIONS = ("--database", "--location")
ANY_SOURCE_OPTION = "--source | --source-db"


class Run(argparse.Namespace):
    """The settings of one invocation, and what they lead to."""

    spark: SparkSession

    @cached_property
    def tables(self) -> Source:
        """The source, in files or in a database."""
        return (
            ParquetSource(self.spark, self.source)
            if self.source
            else JdbcSource(self.spark, self.source_db)
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse."""
        return Warehouse(self.spark, self.database, self.location)

    @cached_property
    def masks(self) -> MaskingFunction:
        """The masks for cards. A warehouse remembers strict ones, so a forgotten flag cannot expose anyone."""
        strict = self.strict_masks
        if "database" in self:
            objects = self.warehouse.create_table(DIM_OBJECTS)
            if strict:
                objects.set_property(STRICT_MASKS_PROPERTY, True)
            strict = objects.get_property(STRICT_MASKS_PROPERTY) is not None
        return with_strict_masks if strict else with_standard_masks

    @cached_property
    def load_time(self) -> datetime:
        """The version of the rows that this run loads."""
        return self.loaded_at or datetime.now().replace(microsecond=0)


def create(run: Run) -> DataFrame:
    """Create the warehouse's missing tables and views, and describe the six tables."""
    run.warehouse.create()
    run.warehouse.declare_views()
    return run.warehouse.describe()


def load(run: Run) -> DataFrame:
    """Load all six tables; safe to repeat."""
    summary = load_warehouse(
        run.tables, run.warehouse, run.first_year, run.load_time, run.masks
    )
    run.warehouse.declare_views()
    return summary


def sync(run: Run) -> DataFrame:
    """Bring all six tables up to date from the live source tables."""
    return incremental.sync(
        run.tables, run.warehouse, run.first_year, run.load_time, run.masks
    )


def load_new_events(run: Run) -> DataFrame:
    """Append the events above the greatest stored id."""
    return incremental.load_new_events(
        run.tables, run.warehouse, run.first_year, run.load_time, run.events_from
    )


def load_new_alarms(run: Run) -> DataFrame:
    """Append the alarms above the greatest stored id, with their links."""
    return incremental.load_new_alarms(
        run.tables, run.warehouse, run.first_year, run.load_time
    )


def upsert_events(run: Run) -> None:
    """Merge new, late and corrected events from the nightly extracts."""
    job = reload.append_event_feed if run.append_only else reload.upsert_event_feed
    print(
        "months changed:",
        *sorted(job(run.tables, run.warehouse, run.first_year, run.extracted_from)),
    )


def upsert_cards(run: Run) -> DataFrame:
    """Merge the card dumps into the objects, keep their history, and repair orphan flags."""
    reload.upsert_card_dumps(run.tables, run.warehouse, run.masks)
    reload.write_status_history(run.tables, run.warehouse)
    return maintenance.resolve_orphans(
        run.warehouse, reload.read_valid_dump_cards(run.tables)
    )


def status(run: Run) -> DataFrame:
    """Show each table's rows, repeated keys, and oldest and newest load."""
    return maintenance.build_version_report(run.warehouse)


def summarize(run: Run) -> DataFrame:
    """Bring the daily event summary up to date."""
    return maintenance.refresh_daily_summary(run.warehouse, run.months)


def compact(run: Run) -> None:
    """Rewrite the months that hold superseded row versions."""
    for spec in STAR_TABLES:
        print(
            f"{spec.name}: {len(run.warehouse.table(spec).compact())} months rewritten"
        )


def purge_moved(run: Run) -> None:
    """Remove the stale copies of events whose corrected time moved them to another month."""
    print(
        "months changed:",
        *sorted(maintenance.purge_moved_rows(run.warehouse.table(RAW_EVENTS))),
    )


def erase(run: Run) -> DataFrame:
    """Remove one client's cards, events, alarms and links from the tables, the quarantine and the kept dumps."""
    return erasure.erase_client(run.warehouse, run.client)


def expire(run: Run) -> DataFrame:
    """Remove old months from events and alarms."""
    return maintenance.drop_months_before(run.warehouse, run.before)


def publish(run: Run) -> DataFrame:
    """Replace the dashboard tables."""
    return publish_dashboards(run.warehouse)


def follow(run: Run) -> DataFrame:
    """Bring a live table up to date with the files that have arrived."""
    job = registry.LIVE_TABLES[run.name](
        ParquetSource(run.spark, run.source), run.warehouse, run.first_year
    )
    return (
        job.catch_up()
        if run.every is None
        else job.follow(run.every, threading.Event())
    )


def copy(run: Run) -> DataFrame:
    """Load all six tables into a relational database."""
    rejects = Quarantine(run.spark, run.quarantine)
    return relational.load_database(
        run.tables,
        run.target_db,
        rejects,
        run.first_year,
        run.load_time,
        masks=run.masks,
    )


def pseudonymize(run: Run) -> DataFrame:
    """Copy cards, events and alarms with hashed object ids."""
    if run.salt is None:
        return keys.pseudonymize(run.tables, run.copies)
    return keys.rekey(run.tables, run.copies, run.salt)


def report(run: Run) -> DataFrame:
    """Make a report, check or analysis from the stored warehouse."""
    function = registry.STAR_REPORTS[run.name]
    return function(
        StoredStarSchema(run.warehouse), **parse_parameters(function, run.parameters)
    )


def train(run: Run) -> DataFrame:
    """Learn a model from the alarms before a time, save it, and score the later alarms."""
    return registry.ALARM_MODELS[run.name].fit_and_score(
        StoredStarSchema(run.warehouse), run.model, run.score_from
    )


def score(run: Run) -> DataFrame:
    """Score recent alarms with a saved model."""
    return registry.ALARM_MODELS[run.name].score(
        StoredStarSchema(run.warehouse), run.model, run.score_from
    )


def query(run: Run) -> DataFrame:
    """Run any query straight on a folder of extracts, writing only to scratch space."""
    return registry.discover_queries()[run.name](run.spark, run.source)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(
        prog="watchdesk", description="Warehouse and analytics for an alarm desk."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        job: Callable[[Run], DataFrame | None], *options: str, names: Sequence[str] = ()
    ) -> None:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        if names:
            command.add_argument(
                "name", choices=names, metavar="name", help="one of: %(choices)s"
            )
        for option in options:
            if option == ANY_SOURCE_OPTION:
                either = command.add_mutually_exclusive_group(required=True)
                for flag in option.split(" | "):
                    either.add_argument(flag, **{**OPTIONS[flag], "required": False})
            else:
                command.add_argument(option, **OPTIONS[option])
        command.add_argument(
            "--output",
            help="new folder for the whole result as Parquet (default: print a preview)",
        )

    add(create, *WAREHOUSE_OPTIONS)
    add(
        load,
        ANY_SOURCE_OPTION,
        *WAREHOUSE_OPTIONS,
        "--first-year",
        "--loaded-at",
        "--strict-masks",
    )
    add(
        sync,
        ANY_SOURCE_OPTION,
        *WAREHOUSE_OPTIONS,
        "--first-year",
        "--loaded-at",
        "--strict-masks",
    )
    add(
        load_new_events,
        ANY_SOURCE_OPTION,
        *WAREHOUSE_OPTIONS,
        "--first-year",
        "--loaded-at",
        "--events-from",
    )
    add(
        load_new_alarms,
        ANY_SOURCE_OPTION,
        *WAREHOUSE_OPTIONS,
        "--first-year",
        "--loaded-at",
    )
    add(
        upsert_events,
        ANY_SOURCE_OPTION,
        *WAREHOUSE_OPTIONS,
        "--first-year",
        "--extracted-from",
        "--append-only",
    )
    add(upsert_cards, ANY_SOURCE_OPTION, *WAREHOUSE_OPTIONS, "--strict-masks")
    add(status, *WAREHOUSE_OPTIONS)
    add(summarize, *WAREHOUSE_OPTIONS, "--months")
    add(compact, *WAREHOUSE_OPTIONS)
    add(purge_moved, *WAREHOUSE_OPTIONS)
    add(erase, *WAREHOUSE_OPTIONS, "--client")
    add(expire, *WAREHOUSE_OPTIONS, "--before")
    add(publish, *WAREHOUSE_OPTIONS)
    add(
        follow,
        "--source",
        *WAREHOUSE_OPTIONS,
        "--first-year",
        "--every",
        names=list(registry.LIVE_TABLES),
    )
    add(
        copy,
        ANY_SOURCE_OPTION,
        "--target-db",
        "--quarantine",
        "--first-year",
        "--loaded-at",
        "--strict-masks",
    )
    add(pseudonymize, ANY_SOURCE_OPTION, "--copies", "--salt-file")
    add(report, *WAREHOUSE_OPTIONS, "--set", names=list(registry.STAR_REPORTS))
    add(
        train,
        *WAREHOUSE_OPTIONS,
        "--model",
        "--score-from",
        names=list(registry.ALARM_MODELS),
    )
    add(
        score,
        *WAREHOUSE_OPTIONS,
        "--model",
        "--score-from",
        names=list(registry.ALARM_MODELS),
    )
    add(query, "--source", names=list(registry.discover_queries()))
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one subcommand. Any failure is raised, so the process ends with a non-zero status."""
    run = build_parser().parse_args(arguments, namespace=Run())
    uses_warehouse = "database" in run
    # A warehouse needs a catalog that lasts: the cluster's metastore, or else one in the working folder.
    builder = (
        SparkSession.builder.enableHiveSupport()
        if uses_warehouse
        else SparkSession.builder
    )
    run.spark = spark or start_session(builder)
    result = run.job(run)
    if result is not None and run.output:
        result.write.parquet(run.output)
    elif result is not None:
        result.show(50, truncate=60)
    if uses_warehouse:
        for folder in run.warehouse.folders.detached:
            print(f"no longer used, safe to delete: {folder}", file=sys.stderr)
