"""Fixture for writing input tables of normal, low-quality and edge-case documents."""

from __future__ import annotations

import pytest

from tests.llm.corpus import with_conflicting_columns, corpus
from watchdesk.runtime import create_local_dataframe


@pytest.fixture
def folder_of(spark, tmp_path_factory):
    """Return a function that writes documents (with conflicting columns) and quality labels to a new directory."""

    def write_corpus(records: list[tuple], labels: list[tuple] = ()) -> str:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        with_conflicting_columns(corpus(spark, records)).write.parquet(
            f"{corpus_dir}/documents.parquet"
        )
        create_local_dataframe(
            spark, labels, "doc_id bigint, quality int"
        ).write.parquet(f"{corpus_dir}/labels.parquet")
        return str(corpus_dir)

    return write_corpus
