"""Audits for PII leaks, re-identification risk and hashed id collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_distinct

from watchdesk.functions import names
from watchdesk.functions.keys import OBJECT_ID, has_object_key, row_object_id
from watchdesk.functions.text import SPACE, contains_pattern
from watchdesk.plans.star import StarSchema
from watchdesk.privacy.keys import count_rows_per_key
from watchdesk.sources.schemas import Source

MIN_SAFE_GROUP_SIZE = 5

_TWO_INITIALS = rf"[А-ЯЁ]\.{SPACE}*[А-ЯЁ]\."


def mask_leaks(star: StarSchema) -> DataFrame:
    """Return published objects with initials in the name, digits in the address, or an unknown category."""
    flagged_df = star.objects().select(
        OBJECT_ID,
        "object_name",
        "address",
        contains_pattern(col("object_name"), _TWO_INITIALS).alias("initials_left"),
        contains_pattern(col("address"), "[0-9]").alias("number_left"),
        col("kateg_name").isNull().alias("category_unknown"),
    )
    return flagged_df.filter(
        col("initials_left") | col("number_left") | col("category_unknown")
    )


def anonymity_groups(star: StarSchema, k: int = MIN_SAFE_GROUP_SIZE) -> DataFrame:
    """Check k-anonymity: group masked individuals by published quasi-identifiers and flag groups smaller than ``k``."""
    individuals_df = star.objects().filter(col("object_name").isin(*names.MASK_LABELS))
    groups_df = individuals_df.groupBy("object_name", "address", "kateg_name").agg(
        count("*").alias("objects"), count_distinct("client_id").alias("client_count")
    )
    return groups_df.withColumn("at_risk", col("objects") < k)


def find_key_collisions(source: Source) -> DataFrame:
    """Return distinct object keys whose truncated hashes collide, with row counts for each key."""
    hashed_df = (
        count_rows_per_key(source).filter(has_object_key()).select("*", row_object_id())
    )
    return hashed_df.select(
        "grp",
        "mdm",
        OBJECT_ID,
        count("*").over(Window.partitionBy(OBJECT_ID)).alias("keys_sharing"),
        (col("card_rows") > 0).alias("has_card"),
        "event_rows",
        "alarm_rows",
    ).filter(col("keys_sharing") > 1)
