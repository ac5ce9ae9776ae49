"""Incremental upserts from the source system's nightly event extracts and monthly card dumps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from watchdesk.functions.keys import OBJECT_ID
from watchdesk.functions.times import local_time_literal
from watchdesk.operators.validation import ValidationResult
from watchdesk.operators.versions import latest
from watchdesk.plans import dimensions, facts
from watchdesk.privacy.masking import MaskingFunction, with_standard_masks
from watchdesk.runtime import run_concurrently
from watchdesk.sources import dumps
from watchdesk.sources.schemas import Source
from watchdesk.warehouse.database import Warehouse
from watchdesk.warehouse.specs import DIM_OBJECTS, LOADED_AT, RAW_EVENTS, TableSpec
from watchdesk.warehouse.table import Table

TRACKED_COLUMNS = ("guard_code", "hardware_code", "client_id")

# Maps each history table to its key columns and the timestamp column used for monthly partitioning, if any.
_HISTORY_TABLE_CONFIG = {
    "dumped_states": ([OBJECT_ID, "dumped_at"], "dumped_at"),
    "object_status_history": ([OBJECT_ID, "version_no"], None),
}


def upsert_event_feed(
    source: Source,
    warehouse: Warehouse,
    first_year: int,
    extracted_from: datetime = datetime.min,
) -> set[int]:
    """Upsert events extracted at or after ``extracted_from`` into ``raw_events`` and return the rewritten months.

    Events are deduplicated within each month, keeping the latest extract. Nothing is deleted, so an event whose
    timestamp was corrected to a different month remains in both partitions.
    """
    events = (
        _read_extracted_events(source, first_year, extracted_from)
        .then(latest, RAW_EVENTS.row_identity, [LOADED_AT])
        .then(facts.with_object_ref, dimensions.card_ids(source))
    )
    return warehouse.deliver(
        "event_feed", events, warehouse.create_table(RAW_EVENTS).upsert
    ).months


def append_event_feed(
    source: Source,
    warehouse: Warehouse,
    first_year: int,
    extracted_from: datetime = datetime.min,
) -> set[int]:
    """Append extracted events as new row versions without rewriting data, and return the affected months.

    Readers get the same result as with ``upsert_event_feed``, but incur a merge-on-read cost until the next compaction.
    """
    events = _read_extracted_events(source, first_year, extracted_from)
    enriched_events = events.then(facts.with_object_ref, dimensions.card_ids(source))
    return warehouse.deliver(
        "event_feed", enriched_events, warehouse.create_table(RAW_EVENTS).append
    ).months


def _read_extracted_events(
    source: Source, first_year: int, extracted_from: datetime
) -> ValidationResult:
    version = col("extracted_at")
    return facts.events(
        source.table("event_feed").filter(
            version >= local_time_literal(extracted_from)
        ),
        first_year,
        version,
    )


def ingest_dumps(source: Source, warehouse: Warehouse) -> ValidationResult:
    """Parse card dumps into a staging table, quarantine malformed lines, and return both sets of stored rows."""
    dump_df = source.table("defobj_dump")
    writes = [
        lambda: warehouse.staging.add(
            "defobj_dump", dumps.parse_well_formed_lines(dump_df)
        ),
        lambda: warehouse.quarantine.add(
            "defobj_dump", dumps.get_malformed_lines(dump_df)
        ),
    ]
    return ValidationResult(*run_concurrently(warehouse.spark, writes))


def upsert_card_dumps(
    source: Source,
    warehouse: Warehouse,
    masking_fn: MaskingFunction = with_standard_masks,
) -> None:
    """Upsert dumped cards into ``dim_objects``. An object's last line in its latest dump replaces the whole row."""
    table = warehouse.create_table(DIM_OBJECTS)
    cards = (
        dimensions.build_typed_dump_cards(ingest_dumps(source, warehouse).accepted)
        .then(latest, [OBJECT_ID], [LOADED_AT, "line_id"])
        .then(dimensions.published_cards, source, masking_fn)
    )
    warehouse.deliver("defobj_dump", cards, table.upsert)


def read_valid_dump_cards(source: Source) -> DataFrame:
    """Return every dumped card version that ``upsert_card_dumps`` accepts, typed but not masked."""
    return dimensions.build_typed_dump_cards(
        dumps.parse_well_formed_lines(source.table("defobj_dump"))
    ).accepted


def write_status_history(source: Source, warehouse: Warehouse) -> DataFrame:
    """Write the SCD Type 2 history of each object's status, hardware and client, which upserts overwrite.

    A validity period is closed only when a later dump shows a change, not when the object is missing from a dump.
    Each dump's snapshot is persisted in the warehouse, so the source only needs to contain new dumps.
    """
    cards_df = read_valid_dump_cards(source).select(
        OBJECT_ID, "dumped_at", "line_id", *TRACKED_COLUMNS
    )
    # Deduplicate to one row per object and dump, which bounds the size of the window partitions below.
    snapshots_df = latest(cards_df, [OBJECT_ID, "dumped_at"], ["line_id"]).drop(
        "line_id"
    )
    states_table = warehouse.create_table(
        _build_history_spec("dumped_states", snapshots_df)
    )
    states_table.upsert(snapshots_df)

    window = Window.partitionBy(OBJECT_ID).orderBy("dumped_at")
    state = struct(*TRACKED_COLUMNS)
    changes_df = (
        states_table.read()
        .withColumn("changed", ~state.eqNullSafe(lag(state).over(window)))
        .filter("changed")
    )
    history_df = changes_df.select(
        OBJECT_ID,
        row_number().over(window).alias("version_no"),
        col("dumped_at").alias("valid_from"),
        lead("dumped_at").over(window).alias("valid_to"),
        *TRACKED_COLUMNS,
    )
    history_table = warehouse.create_table(
        _build_history_spec("object_status_history", history_df)
    )
    history_table.replace(history_df)
    return history_table.read()


def list_history_tables(warehouse: Warehouse) -> list[Table]:
    """Return the tables that ``write_status_history`` has created in this warehouse."""
    spark = warehouse.spark
    existing_names = filter(warehouse.has_table, _HISTORY_TABLE_CONFIG)
    return [
        warehouse.table(
            _build_history_spec(name, spark.table(f"`{warehouse.database}`.{name}"))
        )
        for name in existing_names
    ]


def _build_history_spec(name: str, df: DataFrame) -> TableSpec:
    return TableSpec.like(name, df, *_HISTORY_TABLE_CONFIG[name])
