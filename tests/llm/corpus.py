"""Small test corpora. All words, names, numbers and keys are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from watchdesk.runtime import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

SYLLABLES = "ka lo mi ne su ra te vo pé ñi ßa dor lin".split()
COMMON_WORDS = "the of and a to in is".split()

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "row size key x group spans clean score copies rate ids length lot piece id fingerprint origin pos".split()


def prose(seed: object, words: int = 120) -> str:
    rng = Random(str(seed))

    def random_word() -> str:
        is_common = rng.random() < 0.3
        stem = (
            rng.choice(COMMON_WORDS)
            if is_common
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        return (stem.capitalize() if rng.random() < 0.08 else stem) + rng.choice(
            [" "] * 20 + [", ", ". ", ".\n"]
        )

    return "".join(random_word() for _ in range(words)).strip()


def junk(seed: int, words: int = 120) -> str:
    """Generate one of four kinds of low-quality text: symbol-heavy, all caps, menu-like or repetitive."""
    base_words = prose(f"junk {seed}", words).split()
    repeated_words = [word for word in base_words[:4] for _ in range(words // 4)]
    return [
        "### ".join(base_words),
        "!! ".join(base_words).upper(),
        " | ".join(base_words),
        " ".join(repeated_words),
    ][seed % 4]


def make_record(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_records(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [make_record(doc_id, text) for doc_id, text in enumerate(texts, first_id)]


EDGE_CASE_RECORDS = [
    make_record(-7, None, None, None),
    make_record(9001, ""),
    make_record(9002, " \t\r\n\x0b\x0c", None),
    make_record(9003, "One", source=None),
    make_record(9004, "Two\xa0joined  WORDS", source=""),
    make_record(9005, "😀 é İ ǅ \x00 \ufeff \x85 \u2028 語 <|endoftext|> it's 12345"),
    make_record(9006, prose("long", 25_000)),
    *[make_record(9007, prose("repeated"))] * 3,
    make_record(9007, prose("same id, other text")),
    make_record(None, prose("no id")),
    make_record(2**63 - 1, prose("repeated")),
]


def corpus(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, records, SCHEMA).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's intermediate columns or need quoting."""
    return docs.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, "a.b c")}
    )
