"""Tests for chaining CLI commands through their outputs. The password and email address are synthetic."""

from __future__ import annotations

import pytest

from tests.llm.corpus import junk, prose, make_record
from tests.support import rows
from watchdesk.llm import queries
from watchdesk.llm.cli import main
from watchdesk.llm.tokens import resolve_tokenizer_path


def test_commands_can_be_chained(spark, folder_of, tmp_path):
    clean = [make_record(i, prose(i), source="ab"[i % 2]) for i in range(60)]
    sensitive_record = make_record(
        60,
        f"{prose(60)} password=correct-horse-battery kim@example.org MIT License",
        source="a",
    )
    low_quality = [make_record(i, junk(i), source="a") for i in range(100, 108)]
    records = [
        *clean,
        sensitive_record,
        make_record(61, prose(0), source="a"),
        *low_quality,
    ]
    input_dir = folder_of(
        records, [(doc_id, int(doc_id < 100)) for doc_id, *_ in records]
    )

    def run_command(command: str, upstream: str | None, *options: str):
        input_path = (
            f"{tmp_path}/{upstream}" if upstream else f"{input_dir}/documents.parquet"
        )
        main([command, input_path, f"{tmp_path}/{command}", *options])
        return spark.read.parquet(f"{tmp_path}/{command}")

    assert rows(
        run_command("drop-low-quality", None, f"--labels={input_dir}/labels.parquet"),
        "doc_id",
    ) == list(zip(range(62)))
    assert rows(run_command("drop-unusual", None), "doc_id") == list(zip(range(62)))
    assert rows(run_command("drop-duplicates", "drop-unusual"), "doc_id") == list(
        zip(range(61))
    )
    run_command("redact-secrets", "drop-duplicates", "--marker=?")
    redacted = run_command("redact-pii", "redact-secrets")
    assert rows(redacted.filter("doc_id = 60"), "text") == [
        (f"{prose(60)} ? [PERSONAL] MIT License",)
    ]
    assert rows(
        run_command("find-licenses", "redact-pii").filter("size(notices) > 0"), "doc_id"
    ) == [(60,)]
    assert (
        run_command("sign", "redact-pii", "--samples=4")
        .filter("size(signature) = 4")
        .count()
        == 61
    )

    mixed = run_command(
        "mix", "redact-pii", "--weight=b=1", "--budget=3", "--max-copies=2"
    )
    assert rows(mixed, "doc_id") == sorted(2 * list(zip(range(1, 60, 2))))
    tokenizer_args = (
        f"--tokenizer={resolve_tokenizer_path(queries.PACKING_TOKENIZER)}",
        "--end-id=2",
    )
    sequences = run_command("pack", "mix", *tokenizer_args)
    tokenized = run_command("tokenize", "mix", *tokenizer_args, "--encoding=delta")
    assert sum(len(row.ids) for row in sequences.collect()) == 4 * sum(
        row.n_tokens for row in tokenized.collect()
    )


@pytest.mark.usefixtures("spark")
def test_fails_fast_if_output_dir_exists(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["drop-duplicates", f"{tmp_path}/absent", str(tmp_path)])
    assert "exists already" in capsys.readouterr().err
