"""Entry points for running privacy jobs and audits on a directory of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchdesk.plans.dimensions import with_category_name
from watchdesk.plans.star import build_archive_star
from watchdesk.privacy import audits, keys, masking, strict
from watchdesk.runtime import scratch_folder
from watchdesk.sources.files import ParquetSource

# For demo runs only. In production, pass a secret salt to ``keys.rekey``.
DEMO_SALT = "demo-salt"


def flag_personal_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each card's name contains a surname with initials, and whether it contains a business keyword."""
    return masking.with_name_flags(_read_cards(spark, source_dir)).select(
        "grp", "mdm", "has_person", "has_business"
    )


def mask_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each card's published name: a generic label for individuals and sole traders, otherwise the original."""
    return masking.with_masked_name(
        _read_cards_with_category(spark, source_dir)
    ).select("grp", "mdm", "object_name")


def normalize_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize homoglyphs, whitespace and the settlement prefix in each card's address."""
    return masking.with_normalized_address(_read_cards(spark, source_dir)).select(
        "grp", "mdm", "normalized_address"
    )


def split_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each card's address into settlement and street, dropping the house number."""
    return masking.with_address_parts(_read_cards(spark, source_dir)).select(
        "grp", "mdm", "settlement", "street"
    )


def mask_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each card's published address: the settlement, plus the street for non-residential premises."""
    return masking.with_masked_address(
        _read_cards_with_category(spark, source_dir)
    ).select("grp", "mdm", "address")


def mask_objects_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply strict masking to each card's name and address, covering PII that the standard masks miss."""
    masked_df = strict.with_strict_masks(_read_cards_with_category(spark, source_dir))
    return masked_df.select("grp", "mdm", "object_name", "address")


def pseudonymize_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy cards, events and alarms with hashed ids, and count rows and raw keys per table and id."""
    return keys.pseudonymize(
        ParquetSource(spark, source_dir), scratch_folder(spark, "pseudonymized")
    )


def rekey_with_salt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy cards, events and alarms with longer, salted ids, and return the new-to-old id mapping."""
    return keys.rekey(
        ParquetSource(spark, source_dir), scratch_folder(spark, "rekeyed"), DEMO_SALT
    )


def audit_mask_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return published objects that may still contain PII after masking."""
    return audits.mask_leaks(build_archive_star(spark, source_dir))


def audit_anonymity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the masked individuals who share each combination of published name, address and category."""
    return audits.anonymity_groups(build_archive_star(spark, source_dir))


def audit_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return distinct objects whose hashed ids collide."""
    return audits.find_key_collisions(ParquetSource(spark, source_dir))


def _read_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return ParquetSource(spark, source_dir).table("defobj")


def _read_cards_with_category(spark: SparkSession, source_dir: str) -> DataFrame:
    source = ParquetSource(spark, source_dir)
    return with_category_name(source.table("defobj"), source)
