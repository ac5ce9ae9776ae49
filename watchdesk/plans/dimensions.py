"""The three dimensions: objects, event types and alarm outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from watchdesk.functions import coercion, keys
from watchdesk.functions.coercion import MAX_BIGINT, MAX_CODE
from watchdesk.functions.keys import OBJECT_ID
from watchdesk.functions.times import local_time_literal
from watchdesk.operators.validation import Rule, ValidationResult, validate_rows
from watchdesk.operators.versions import latest
from watchdesk.privacy.masking import MaskingFunction
from watchdesk.sources import dumps
from watchdesk.sources.schemas import Source
from watchdesk.warehouse.specs import DIM_EVENT_TYPES, DIM_OBJECTS, LOADED_AT

CARD_RULES = (
    Rule("kodorg", MAX_BIGINT),
    Rule("kateg", MAX_CODE),
    Rule("guard", MAX_CODE),
    Rule("blkhardware", MAX_CODE, required=False, parse=coercion.to_code),
    Rule("created"),
)
EVENT_TYPE_RULES = (Rule("messlow", MAX_CODE), Rule("category", MAX_CODE))


def objects(
    source: Source, loaded_at: datetime, masks: MaskingFunction
) -> ValidationResult:
    """Build ``dim_objects`` from the card table, with hashed keys, lookup names, and masked names and addresses."""
    return build_typed_cards(source, loaded_at).then(published_cards, source, masks)


def build_typed_cards(source: Source, loaded_at: datetime) -> ValidationResult:
    """Validate cards, cast to warehouse types and deduplicate by id, keeping the highest ``(grp, mdm)``."""
    validation = validate_rows(source.table("defobj"), CARD_RULES)
    typed_df = validation.accepted.withColumns(
        {
            OBJECT_ID: keys.row_object_id(),
            "client_id": col("kodorg"),
            "kateg_code": col("kateg").try_cast("smallint"),
            "guard_code": col("guard").try_cast("smallint"),
            "hardware_code": coercion.to_code(col("blkhardware")).try_cast("smallint"),
            "created_date": col("created").cast("timestamp_ntz"),
            "contract_date": col("datazakl"),
            LOADED_AT: local_time_literal(loaded_at),
        }
    )
    return ValidationResult(
        latest(typed_df, [OBJECT_ID], ["grp", "mdm"]), validation.rejected
    )


def build_typed_dump_cards(lines: DataFrame) -> ValidationResult:
    """Validate dump lines and shape them like ``build_typed_cards``, keeping all versions with dump time as load time."""
    version_columns = {OBJECT_ID: keys.line_object_id(), LOADED_AT: col("dumped_at")}
    return dumps.validate_lines(lines).then(
        lambda cards: cards.withColumns(version_columns)
    )


def published_cards(
    typed: DataFrame, source: Source, masks: MaskingFunction
) -> DataFrame:
    """Build ``dim_objects`` rows from typed cards. The hardware join key is the raw text, not the parsed code."""
    statuses_df = source.table("sp_status").toDF("guard_code", "status_name")
    hardware_df = source.table("sp_blkhard").toDF("blkhardware", "hardware_name")
    return (
        with_category_name(typed, source, "kateg_code")
        .join(statuses_df, "guard_code", "left")
        .join(hardware_df, "blkhardware", "left")
        .transform(masks)
        .withColumnsRenamed({"tipobj": "tipoobj", "ndog": "contract_number"})
        .select(*DIM_OBJECTS.columns)
    )


def with_category_name(
    cards: DataFrame, source: Source, code_col: str = "kateg"
) -> DataFrame:
    """Add ``kateg_name``, which masking depends on; it is null for an unknown code."""
    return cards.join(
        source.table("sp_property").toDF(code_col, "kateg_name"), code_col, "left"
    )


def card_ids(source: Source) -> DataFrame:
    """Return the id of every card, valid or not, so that events of rejected cards do not count as orphans."""
    return source.table("defobj").select(keys.row_object_id())


def event_types(source: Source, loaded_at: datetime) -> ValidationResult:
    """Build ``dim_event_types``: event types with their category name and a boolean alarm flag."""
    validation = validate_rows(source.table("mess"), EVENT_TYPE_RULES)
    types_df = with_event_category_name(
        build_event_types(validation.accepted), source
    ).withColumns(
        {
            "category_id": col("category_id").try_cast("smallint"),
            LOADED_AT: local_time_literal(loaded_at),
        }
    )
    return ValidationResult(
        types_df.select(*DIM_EVENT_TYPES.columns), validation.rejected
    )


def signal_types(source: Source, loaded_at: datetime) -> DataFrame:
    """Build ``signal_types``: like ``dim_event_types``, but including types rejected for an invalid category."""
    types_df = with_event_category_name(build_event_types(source.table("mess")), source)
    return types_df.withColumn(LOADED_AT, local_time_literal(loaded_at))


def build_event_types(raw_types: DataFrame) -> DataFrame:
    """Select event types with a valid event code, using warehouse column names. Returns at most 256 rows."""
    return raw_types.filter(col("messlow").between(0, MAX_CODE)).select(
        col("messlow").try_cast("smallint").alias("mess_low"),
        col("alarmmess").alias("alarm_mess"),
        col("category").alias("category_id"),
        coercion.parse_star_flag(col("isalarm")).alias("is_alarm"),
    )


def with_event_category_name(types: DataFrame, source: Source) -> DataFrame:
    """Add ``category_name`` to typed event types; it is null for an unknown category."""
    return types.join(
        source.table("mess_cat").toDF("category_id", "category_name"),
        "category_id",
        "left",
    )


def build_dim_outcomes(source: Source, loaded_at: datetime) -> DataFrame:
    """Build ``dim_outcomes``. No rows are rejected; a non-integer code fails the load."""
    return source.table("otvet").select(
        coercion.to_bigint_strict(col("kod"), "outcome code").alias("result_code"),
        col("otvet").alias("result_description"),
        local_time_literal(loaded_at).alias(LOADED_AT),
    )
