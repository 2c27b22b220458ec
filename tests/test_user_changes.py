"""A user history applied batch by batch equals one built from all events at once. All events
are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from farebox.plans.users import user_change_feed, user_status_scd2
from farebox.streaming.users import apply_changes, read_user_history, run_user_changes

EVENTS = "event_id long, user_id long, ts timestamp, event_type string, value double"


def made_up_events(seed: int, count: int = 200):
    dice = random.Random(seed)
    start = datetime(2025, 1, 1)
    rows = []
    for k in range(count):
        ts = start + timedelta(minutes=30 * dice.randrange(60))
        rows.append((dice.choice([k, 7]), dice.choice([1, 2, 3, 4, None]), dice.choice([ts, ts, ts, None]), dice.choice(["click", "view", "error", None]), dice.choice([None, 50.0, 150.0, 250.0])))
    return rows + rows[:20]


def versions(history):
    return sorted((tuple(r) for r in history.collect()), key=repr)


def test_batches_in_any_order_and_repeated_give_one_history(spark, scratch_dir):
    rows = made_up_events(1)
    whole = spark.createDataFrame(rows, EVENTS)
    expected = versions(user_status_scd2(user_change_feed(whole)))
    parts = [rows[k::3] for k in (2, 0, 1)]
    for number, part in enumerate([*parts, parts[0]]):
        for _ in range(1 + (number == 1)):  # the second batch is run again after a stop
            apply_changes(spark, scratch_dir, spark.createDataFrame(part, EVENTS), number)
    assert versions(read_user_history(spark, scratch_dir)) == expected
    unplaced = [r for r in rows + parts[0] if r[1] is None or r[2] is None]
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == len(unplaced)


def test_only_named_users_are_written_and_new_files_read(spark, scratch_dir):
    when = datetime(2025, 1, 1)
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/history"
    for rows in ([(1, 1, when, "click", 10.0), (2, 2, when, "view", 10.0)], [(3, 2, when - timedelta(hours=1), "click", 120.0)], []):
        if rows:
            spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(landing)
        run_user_changes(spark, landing, spark.createDataFrame([], EVENTS).schema, root)
    stored = spark.read.parquet(f"{root}/history")
    assert sorted((r.batch_id, r.user_id) for r in stored.collect()) == [(0, 1), (0, 2), (1, 2), (1, 2)]
    found = [(r.user_id, r.status, r.tier) for r in read_user_history(spark, root).orderBy("user_id", "__START_AT").collect()]
    assert found == [(1, "click", 0), (2, "click", 1), (2, "view", 0)]
