"""Generic change-apply at scale: user status and tier from an event change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators import scd_type1, scd_type2

USER_ATTRIBUTES = ["status", "tier"]
# What orders the events of one user at one time.
EVENT_ORDER = ["event_id", "event_type", "value"]


def user_change_feed(events: DataFrame) -> DataFrame:
    """Events as changes keyed by ``user_id`` in (``ts``, ``event_id``) order:
    ``status`` is the event type (NULL for 'error'), ``tier`` is ``floor(value / 100)``.
    Events with one user, time and id are ordered by type, then value.

    An event without a user or a time names no change that could be placed; those are in
    ``unplaced_events``.
    """
    return events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id",
        F.col("ts").cast("timestamp").alias("ts"),
        *EVENT_ORDER,
        F.when(F.col("event_type") != "error", F.col("event_type")).alias("status"),
        F.floor(F.col("value") / 100).cast("int").alias("tier"),
    )


def unplaced_events(events: DataFrame) -> DataFrame:
    """Events that name no user or no time, with what is missing."""
    missing = F.concat_ws(", ", F.when(F.col("user_id").isNull(), "user_id"), F.when(F.col("ts").isNull(), "ts"))
    return events.where(F.col("user_id").isNull() | F.col("ts").isNull()).select("event_id", "user_id", F.col("ts").cast("timestamp").alias("ts"), "event_type", "value", missing.alias("missing"))


def user_status_scd1(feed: DataFrame) -> DataFrame:
    """Latest known status and tier per user, ignoring NULL updates, with the last ts."""
    out = scd_type1(feed, ["user_id"], "ts", USER_ATTRIBUTES, tie_breakers=EVENT_ORDER, last_sequence_as="last_ts")
    return out.select("user_id", "status", "tier", "last_ts")


def user_status_scd2(feed: DataFrame) -> DataFrame:
    """Versions of each user's (status, tier).

    The walk over each user's events runs per hour of the sequence and is stitched
    across hours, so a user with a large share of all events is spread over many tasks
    (hourly chunks cost about the same as daily ones on the test tables).
    """
    return scd_type2(
        feed, ["user_id"], "ts", USER_ATTRIBUTES, tie_breakers=EVENT_ORDER, chunk_by=lambda ts: F.date_trunc("hour", ts)
    )
