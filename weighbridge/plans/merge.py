"""Merge a feed of re-fetched records into the current table, and build its version history.

A feed row is a raw record with a `delivery_id` and a `fetched_at`. Rows with the same delivery_id
are duplicates of one delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from weighbridge.functions.text import fingerprint
from weighbridge.operators.history import detect_versions
from weighbridge.operators.joins import first_per_group, shuffle_join, prefilter
from weighbridge.operators.rules import Limits, filter_valid_rows, get_rejected_rows
from weighbridge.plans.load import QUARANTINE_SCHEMA
from weighbridge.schema import (
    CURATED_COLUMNS,
    CURATED_SCHEMA,
    DETAIL_COLUMNS,
    KEY_COLUMNS,
    prepend_fields,
)
from weighbridge.sinks.target import Target
from weighbridge.sources.stage import Stage
from weighbridge.specs import (
    WEIGHT_LIMITS,
    curate_with_year_text,
    get_records_with_complete_keys,
    newest_deliveries,
    spec_rules,
)
from weighbridge.storage import materialize

MERGE_COLUMNS = {"outcome": StringType(), "delivery_id": LongType()}
FEED_QUARANTINE_SCHEMA = prepend_fields(
    QUARANTINE_SCHEMA, delivery_id=LongType(), fetched_at=TimestampType()
)
HISTORY_SCHEMA = prepend_fields(
    CURATED_SCHEMA,
    version_no=IntegerType(),
    delivery_id=LongType(),
    valid_from=TimestampType(),
    valid_to=TimestampType(),
    n_fetches=LongType(),
)


def merge_feed(
    feed: DataFrame, target: Target, quarantine: Stage, limits: Limits = WEIGHT_LIMITS
) -> None:
    """Upsert each key's latest valid delivery into the target, and quarantine the invalid ones.

    Each upsert replaces all rows with its make, model and year. Validation runs first, so an
    invalid delivery never supersedes an older valid one. A target with the `MERGE_COLUMNS` also
    records whether each row was updated or inserted, and its delivery ID. Only the part of the
    target that holds the upserted keys is read and rewritten.
    """
    keys = list(KEY_COLUMNS)
    rules = spec_rules(limits)
    deliveries = curate_with_year_text(feed)
    quarantine.write(get_rejected_rows(deliveries, rules).distinct())
    latest_valid = materialize(
        newest_deliveries(filter_valid_rows(deliveries, rules)).select(
            "delivery_id", *CURATED_COLUMNS
        )
    )

    target.ensure()
    affected_part = target.part_with(latest_valid)
    existing = affected_part.read()
    changed_keys = latest_valid.select(*keys)
    existing_keys = prefilter(existing.select(*keys), changed_keys).distinct()
    update_flags = existing_keys.withColumn("outcome", lit("updated"))
    upserts = shuffle_join(latest_valid, update_flags, keys, "left").fillna(
        {"outcome": "inserted"}
    )
    affected_part.replace_groups(upserts.select(*existing.columns), changed_keys)


def build_version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one `HISTORY_SCHEMA` row per version of a make, model and year.

    A fetch starts a new version if any non-key raw value differs from the previous fetch. Fetches
    with the same timestamp are deduplicated to the highest delivery_id. Changes are detected on
    hashes, and only the first row of each version is then joined to the full records.
    """
    deliveries = get_records_with_complete_keys(feed)
    digests = deliveries.select(
        *KEY_COLUMNS,
        "fetched_at",
        "delivery_id",
        fingerprint(DETAIL_COLUMNS).alias("details"),
    )
    fetches = first_per_group(
        digests, [*KEY_COLUMNS, "fetched_at"], [desc("delivery_id")]
    )
    versions = detect_versions(
        materialize(fetches), KEY_COLUMNS, "fetched_at", "details"
    ).select(
        "delivery_id",
        "version_no",
        col("fetched_at").alias("valid_from"),
        "valid_to",
        col("n_observations").alias("n_fetches"),
    )
    records = first_per_group(deliveries, ["delivery_id"], ["fetched_at"])
    return shuffle_join(records, versions, ["delivery_id"]).select(
        *HISTORY_SCHEMA.names
    )
