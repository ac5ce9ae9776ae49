"""One command per operator. Each reads Parquet documents and writes Parquet into a folder that must not exist yet."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from watchdesk.llm import (
    fingerprints,
    licenses,
    mixing,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    token_files,
)
from watchdesk.llm.pii_examples import generate_synthetic_examples
from watchdesk.runtime import create_local_dataframe
from watchdesk.session import start_session
from watchdesk.warehouse.folders import Folders

# A command returns the rows to write, or nothing if it has written files of its own.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def drop_unusual(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Drop texts that are short, repetitive, or far from the bulk of their language and source."""
    limits = quality_rules.Limits(
        min_words=settings.min_words, max_distance=settings.max_distance
    )
    return quality_rules.drop_unusual(docs, limits)


def drop_low_quality(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Learn quality from a table of labels, and drop the texts that score too low."""
    model = quality_classifier.fit_quality_model(
        docs, docs.sparkSession.read.parquet(settings.labels)
    )
    return quality_classifier.drop_low_quality(docs, model, settings.min_score)


def drop_duplicates(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, settings.shingle_words, settings.radius)


def redact_secrets(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Put a marker in place of credentials and random tokens."""
    return secret_scan.redact_secrets(docs, settings.marker)


def redact_pii(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Put a marker in place of personal data."""
    return pii.redact_pii(
        docs, pii.PiiModel.fit(generate_synthetic_examples()), settings.marker
    )


def find_licenses(docs: DataFrame, settings: Namespace) -> DataFrame:
    """List each document's license phrases and notices."""
    return licenses.find_licenses(
        docs, characters_per_edit=settings.characters_per_edit
    )


def sign(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Replace each text by a signature of its weighted words."""
    return fingerprints.with_signatures(docs, settings.samples)


def mix(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words; unnamed sources get none."""
    weights = create_local_dataframe(
        docs.sparkSession, settings.weight, "source string, weight double"
    )
    return mixing.mix_sources(
        docs, weights, settings.budget, settings.max_copies, settings.seed
    )


def pack(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    pieces = packing.tokenize_into_pieces(
        docs, settings.tokenizer, settings.end_id, settings.length
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, settings.length))


def tokenize(docs: DataFrame, settings: Namespace) -> None:
    """Write each document's token ids, in the order of the documents' ids."""
    layout = token_files.Layout(id_encoding=settings.encoding)
    token_files.write_tokens(
        docs, settings.output, settings.tokenizer, settings.end_id, layout
    )


def source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="watchdesk.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, **defaults: object) -> ArgumentParser:
        own = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.add_argument(
            "documents", help="Parquet file or folder with doc_id and text"
        )
        own.add_argument("output", help="new folder for the result")
        for name, value in defaults.items():
            own.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(value),
                default=value,
                help=f"default: {value}",
            )
        own.set_defaults(command=command)
        return own

    add(
        drop_unusual,
        min_words=quality_rules.Limits.min_words,
        max_distance=quality_rules.Limits.max_distance,
    )
    learning = add(drop_low_quality, min_score=quality_classifier.MIN_QUALITY_SCORE)
    learning.add_argument(
        "--labels", required=True, help="Parquet table of doc_id and quality, 0 or 1"
    )
    add(drop_duplicates, shingle_words=3, radius=3)
    add(redact_secrets, marker="[SECRET]")
    add(redact_pii, marker="[PERSONAL]")
    add(find_licenses, characters_per_edit=11)
    add(sign, samples=64)
    weighing = add(mix, budget=1.0, max_copies=3, seed=0)
    weighing.add_argument(
        "--weight",
        type=source_weight,
        action="append",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    packed = add(pack, length=1024)
    stored = add(tokenize)
    stored.add_argument(
        "--encoding",
        choices=["dictionary", "delta"],
        default=token_files.Layout.id_encoding,
    )
    for encoding in (packed, stored):
        encoding.add_argument(
            "--tokenizer", required=True, help="a file of the tokenizers library"
        )
        encoding.add_argument(
            "--end-id",
            type=int,
            required=True,
            help="the id that follows each document",
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    settings = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or start_session(SparkSession.builder)
    # Most operators pass over the corpus before they write, so Spark itself would refuse the folder only hours later.
    if Folders(spark).exists(settings.output):
        parser.error(f"{settings.output} exists already")
    result = settings.command(spark.read.parquet(settings.documents), settings)
    if result is not None:
        result.write.parquet(settings.output)
