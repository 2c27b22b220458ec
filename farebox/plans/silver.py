"""Silver layer: conform and validate each feed, quarantine rejects, and deduplicate.

Every function is a DataFrame-to-DataFrame step, so the same code serves batch replays
and micro-batches of the incremental refresh.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.operators import (
    all_rules_pass,
    conform,
    discarded_by_key,
    first_failed_rule,
    keep_first_by_key,
    some_rule_fails,
)
from farebox.plans.taxi import FEEDS, INGESTION, SURVIVOR_ORDER, TRIP, TRIP_KEY, Feed


def load_time_literal(load_time: datetime | str | None) -> Column:
    """The load stamp: the current time of the query, or a fixed time when given."""
    if load_time is None:
        return F.current_timestamp()
    return F.lit(load_time).cast("timestamp")


def stamp_ingestion(raw: DataFrame, load_time: datetime | str | None = None) -> DataFrame:
    """All source columns unchanged plus ``ingestion_timestamp``, one value per load."""
    return raw.select("*", load_time_literal(load_time).alias(INGESTION))


def conform_feed(bronze: DataFrame, feed: Feed, lenient: bool = False, schema: StructType = TRIP) -> DataFrame:
    """Landed rows of ``feed`` in the common trip schema, before validation. ``schema`` may add
    columns that the landed rows have.

    Casts are strict: a value that does not fit its type (a NaN passenger count, a zone
    id beyond the int range) fails the job. ``lenient=True`` turns such values into
    NULLs instead.
    """
    return conform(bronze, schema, feed.renames, {"trip_type": feed.tag}, lenient=lenient)


def clean_trips(
    bronze: DataFrame, feed: Feed, lenient: bool = False, schema: StructType = TRIP, changed_rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Conformed rows of ``feed`` that pass all its rules (repeats kept)."""
    return conform_feed(bronze, feed, lenient, schema).where(all_rules_pass(feed.rules(changed_rules)))


def rejected_trips(
    bronze: DataFrame, feed: Feed, lenient: bool = False, schema: StructType = TRIP, changed_rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Conformed rows of ``feed`` that fail a rule, with ``reason``: the first rule failed."""
    rules = feed.rules(changed_rules)
    return (
        conform_feed(bronze, feed, lenient, schema)
        .where(some_rule_fails(rules))
        .select(*schema.fieldNames(), first_failed_rule(rules).alias("reason"))
    )


def union_feeds(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of feeds, matching columns by name."""
    return reduce(DataFrame.unionByName, frames)


def unify_trips(cleans: Sequence[DataFrame]) -> DataFrame:
    """One row per trip key across all clean feeds (NULL equals NULL); the survivor is
    the first row by the survivor order, a whole input row."""
    return keep_first_by_key(union_feeds(cleans), TRIP_KEY, SURVIVOR_ORDER)


def duplicate_trips(cleans: Sequence[DataFrame]) -> DataFrame:
    """Clean rows discarded by deduplication: per key, all rows but the survivor."""
    return discarded_by_key(union_feeds(cleans), TRIP_KEY, SURVIVOR_ORDER)


def feed_quality(bronzes: dict[str, DataFrame], unified: DataFrame) -> DataFrame:
    """Per feed: rows landed, rejected by each rule (first failing), clean, and unified.

    Each feed is read once: its rows are counted by outcome in one aggregation.
    """
    per_feed = []
    for feed in FEEDS:
        rules = feed.rules()
        outcome = first_failed_rule(rules)
        counts = conform_feed(bronzes[feed.tag], feed).agg(
            F.count(F.lit(1)).alias("landed"),
            F.count_if(outcome == "fare").alias("rejected_fare"),
            F.count_if(outcome == "distance").alias("rejected_distance"),
            F.count_if(outcome == "time").alias("rejected_time"),
            F.count_if(outcome.isNull()).alias("clean"),
        )
        per_feed.append(counts.select(F.lit(feed.tag).alias("feed"), "*"))
    unified_counts = unified.groupBy(F.col("trip_type").alias("feed")).agg(F.count(F.lit(1)).alias("unified"))
    return (
        union_feeds(per_feed)
        .join(unified_counts, "feed", "left")
        .select(
            "feed",
            "landed",
            "rejected_fare",
            "rejected_distance",
            "rejected_time",
            "clean",
            F.coalesce("unified", F.lit(0).cast("long")).alias("unified"),
        )
    )
