"""Table specifications that drive each table's DDL, validation, file layout and merge behaviour."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, raise_error, when

from watchdesk.functions.coercion import MAX_BIGINT, MAX_CODE
from watchdesk.functions.times import MONTH_KEY, month_key

LOADED_AT = "loaded_at"

BUCKET, BUCKETS = "bucket", 16


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is the SQL expression used if omitted; ``highest`` is the maximum value."""

    name: str
    type: str
    required: bool = False
    highest: int | None = None
    default: str | None = None

    def ddl(self) -> str:
        """Return the column definition for ``CREATE TABLE``."""
        return f"`{self.name}` {self.type}" + (
            f" DEFAULT {self.default}" if self.default else ""
        )

    def checked(self, value: Column) -> Column:
        """Cast ``value`` to this column's type. A range or not-null violation fails the write."""
        if self.highest is not None:
            range_error = raise_error(f"{self.name} is outside 0..{self.highest}")
            value = when(~value.between(0, self.highest), range_error).otherwise(value)
        value = value.cast(self.type)
        if self.required:
            value = coalesce(value, raise_error(f"{self.name} is null"))
        return value.alias(self.name)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``month_of`` partitions it by that column's month, with keys scoped to each month.

    A table without a timestamp can be partitioned by a hash of the ``bucket_of`` column instead.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    month_of: str | None = None
    bucket_of: str | None = None

    @classmethod
    def like(
        cls,
        name: str,
        df: DataFrame,
        key: Sequence[str] = (),
        month_of: str | None = None,
    ) -> TableSpec:
        """Build the spec of a derived table from the schema of ``df``."""
        fields = tuple(
            Field(*column)
            for column in df.dtypes
            if not (month_of and column[0] == MONTH_KEY)
        )
        return cls(name, fields, tuple(key), month_of)

    @property
    def partition(self) -> list[str]:
        """The partition column, if there is one."""
        return [MONTH_KEY] if self.month_of else [BUCKET] if self.bucket_of else []

    @property
    def columns(self) -> list[str]:
        """All column names, in stored order."""
        return [field.name for field in self.fields] + self.partition

    @property
    def row_identity(self) -> list[str]:
        """The columns that identify a row across versions; also the sort order within files."""
        return [*self.partition, *self.key]

    @property
    def version(self) -> list[str]:
        """The column that orders the versions of a row, if there is one."""
        return [LOADED_AT] if LOADED_AT in self.columns else []

    def conform(self, df: DataFrame) -> DataFrame:
        """Match input columns to the schema by name, fill missing ones, validate values and add the partition."""
        input_columns = set(df.columns)
        if unknown_columns := sorted(input_columns - set(self.columns)):
            raise ValueError(f"{self.name} has no columns {unknown_columns}")
        required_columns = {
            field.name for field in self.fields if field.required and not field.default
        }
        if missing_columns := sorted(required_columns - input_columns):
            raise ValueError(f"{self.name} needs the columns {missing_columns}")

        def get_column_or_default(field: Field) -> Column:
            return (
                col(field.name)
                if field.name in input_columns
                else expr(field.default or "NULL")
            )

        typed_df = df.select(
            *(field.checked(get_column_or_default(field)) for field in self.fields)
        )
        if self.bucket_of:
            return typed_df.withColumn(
                BUCKET, pmod(F.hash(self.bucket_of), lit(BUCKETS))
            )
        return (
            typed_df.select("*", month_key(col(self.month_of)))
            if self.month_of
            else typed_df
        )


_LOADED_AT_FIELD = Field(
    LOADED_AT, "timestamp_ntz", required=True, default="localtimestamp()"
)

DIM_OBJECTS = TableSpec(
    "dim_objects",
    (
        Field("object_id_anon", "string", required=True),
        Field("object_name", "string"),
        Field("address", "string"),
        Field("client_id", "bigint", required=True, highest=MAX_BIGINT),
        Field("kateg_code", "smallint", required=True, highest=MAX_CODE),
        Field("kateg_name", "string"),
        Field("tipoobj", "string"),
        Field("guard_code", "smallint", required=True, highest=MAX_CODE),
        Field("status_name", "string"),
        Field("hardware_code", "smallint", highest=MAX_CODE),
        Field("hardware_name", "string"),
        Field("created_date", "timestamp_ntz", required=True),
        Field("contract_date", "date"),
        Field("contract_number", "string"),
        _LOADED_AT_FIELD,
    ),
    key=("object_id_anon",),
)

DIM_EVENT_TYPES = TableSpec(
    "dim_event_types",
    (
        Field("mess_low", "smallint", required=True, highest=MAX_CODE),
        Field("alarm_mess", "string"),
        Field("category_id", "smallint", required=True, highest=MAX_CODE),
        Field("category_name", "string"),
        Field("is_alarm", "boolean", required=True),
        _LOADED_AT_FIELD,
    ),
    key=("mess_low",),
)

# All event types, including those that the dimension rejects for an invalid category.
SIGNAL_TYPES = TableSpec(
    "signal_types",
    tuple(
        Field("category_id", "bigint") if field.name == "category_id" else field
        for field in DIM_EVENT_TYPES.fields
    ),
    key=("mess_low",),
)

DIM_OUTCOMES = TableSpec(
    "dim_outcomes",
    (
        Field("result_code", "bigint", required=True),
        Field("result_description", "string"),
        _LOADED_AT_FIELD,
    ),
    key=("result_code",),
)

RAW_EVENTS = TableSpec(
    "raw_events",
    (
        Field("event_id", "bigint", required=True),
        Field("object_id_anon", "string", required=True),
        Field("dttm", "timestamp_ntz", required=True),
        Field("mess_low", "smallint", required=True, highest=MAX_CODE),
        Field("has_object_ref", "boolean", required=True, default="true"),
        _LOADED_AT_FIELD,
    ),
    key=("event_id",),
    month_of="dttm",
)

RAW_ALARMS = TableSpec(
    "raw_alarms",
    (
        Field("alarm_id", "bigint", required=True),
        Field("object_id_anon", "string", required=True),
        Field("created", "timestamp_ntz", required=True),
        Field("closed_at", "timestamp_ntz", required=True),
        Field("dispatched_at", "timestamp_ntz"),
        Field("arrived_at", "timestamp_ntz"),
        Field("result_code", "bigint"),
        _LOADED_AT_FIELD,
    ),
    key=("alarm_id",),
    month_of="created",
)

FACT_ALARM_EVENTS = TableSpec(
    "fact_alarm_events",
    (
        Field("event_id", "bigint", required=True),
        Field("alarm_id", "bigint", required=True),
        _LOADED_AT_FIELD,
    ),
    key=("alarm_id", "event_id"),
)

STAR_TABLES = (
    DIM_OBJECTS,
    DIM_EVENT_TYPES,
    DIM_OUTCOMES,
    RAW_EVENTS,
    RAW_ALARMS,
    FACT_ALARM_EVENTS,
)
