"""Test helpers for building small source tables and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from watchdesk.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

PING = 0
ARM = 1
DISARM = 2
LINK_LOSS = 3
LINK_BACK = 4
MAINS_LOSS = 5
MAINS_BACK = 6
BREAK_IN = 10

LOOKUPS = {
    "sp_property": [(0, "Нежилое"), (1, "Квартира"), (2, "\xa0МХИГ "), (4, None)],
    "sp_status": [(0, "закрыт"), (1, "охраняется")],
    "sp_blkhard": [
        ("7", "панель"),
        ("8", "панель"),
        ("9", None),
        ("нет", "без прибора"),
    ],
    "mess_cat": [(1, "Режим"), (2, "Шлейфы"), (5, "Связь"), (6, "Связь"), (7, None)],
    "mess": [
        (PING, "Проверка", 7, " "),
        (ARM, "Объект взят", 1, " "),
        (DISARM, "Объект снят", 1, None),
        (LINK_LOSS, "Канал потерян", 5, ""),
        (LINK_BACK, "Канал восстановлен", 5, "1"),
        (MAINS_LOSS, "Сеть пропала", 6, "* "),
        (MAINS_BACK, "Сеть восстановлена", 6, " "),
        (BREAK_IN, "Сработка", 2, "*"),
    ],
    "otvet": [(-3, "по таймеру"), (1, "ложная"), (2, "ложная"), (3, None)],
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def card(grp, mdm, **overrides) -> tuple:
    """Build a valid synthetic card record with optional field overrides."""
    defaults = {
        "naimobj": "Склад Зюйд",
        "adrobj": "г. Энск, ул. Мира 1",
        "kodorg": 1,
        "kateg": 0,
        "tipobj": None,
        "guard": 1,
        "blkhardware": "7",
        "created": date(2015, 1, 1),
        "datazakl": None,
        "ndog": None,
    }
    return (grp, mdm, *(defaults | overrides).values())


def make_event(
    event_id: int,
    timestamp: str | datetime | None,
    key: tuple = (1, 1),
    code: int | None = PING,
) -> tuple:
    return (
        event_id,
        at(timestamp) if isinstance(timestamp, str) else timestamp,
        *key,
        code,
    )


def alarm(
    alarm_id: int,
    created: str | datetime,
    key: tuple = (1, 1),
    seconds=60,
    sent=None,
    result=1,
) -> tuple:
    opened_at = at(created) if isinstance(created, str) else created
    closed_at = None if seconds is None else opened_at + timedelta(seconds=seconds)
    return (alarm_id, *key, opened_at, closed_at, sent, None, result)


def make_dump_line(
    line_id: int, dumped_at: str, fields: tuple, charset: str | None = None
) -> tuple:
    text = "|".join("" if field is None else str(field) for field in fields)
    return (
        line_id,
        at(dumped_at),
        charset,
        text.encode("cp1251" if charset == "WIN1251" else "utf-8"),
    )


def write_source(source_dir: Path, **tables: list[tuple]) -> str:
    """Write all source tables. Omitted tables default to their LOOKUPS rows, or are empty if they have none."""
    for name in SCHEMAS:
        append_source_file(source_dir, name, tables.get(name, LOOKUPS.get(name, [])))
    return str(source_dir)


def append_source_file(
    source_dir: Path | str, table: str, records: list[tuple]
) -> Path:
    """Append the records to a source table as a new Parquet file."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path = Path(source_dir, f"{table}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in records], schema
        ),
        path,
    )
    return path


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only the given columns."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_input_files(df: DataFrame) -> set[Path]:
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(sql: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql: str, source_dir: str) -> list[tuple]:
    return _to_tuples(run_sql(sql, source_dir))


def assert_matches_sql(
    df: DataFrame, sql: str, source_dir: str, ignored_columns: Iterable[str] = ()
) -> int:
    """Assert that the schema and rows match the DuckDB query result, ignoring row order. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, source_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(
        _to_tuples(actual.drop_columns(list(ignored_columns))),
        _to_tuples(expected.drop_columns(list(ignored_columns))),
    )
    return actual.num_rows


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def to_multiset(records: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(
                f"{value:.9g}" if isinstance(value, float) else value for value in row
            )
            for row in records
        )

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        unexpected or missing
    ), f"unexpected: {unexpected[:5]}, missing: {missing[:5]}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
