"""Results that must not depend on the session, on missing vectors or on small inputs."""

import pytest
from pyspark.sql import functions as F

from engagement.functions.timeparse import seconds_between
from engagement.operators import interactions


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_gaps_ignore_clock_changes(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.sql(
            "SELECT * FROM VALUES (timestamp_ntz'2024-03-10 01:30:00', timestamp_ntz'2024-03-10 02:30:00.9'),"
            "(timestamp_ntz'2024-03-10 03:00:00', timestamp_ntz'2024-03-10 01:00:00') AS t(a, b)"
        )
        assert {r[0] for r in times.select(seconds_between(F.col("a"), F.col("b"))).collect()} == {3600, -7200}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_pairs_of_a_user_with_many_items(spark):
    rows = [("all", f"g{k:02d}") for k in range(30)] + [("few", "g01"), ("few", "g07"), ("few", "g07"), ("one", "g01")]
    found = interactions.item_cooccurrence(spark.createDataFrame(rows, "user_id string, item_id string"), block=7).collect()
    want = {(f"g{a:02d}", f"g{b:02d}"): 1 + ((a, b) == (1, 7)) for a in range(30) for b in range(a + 1, 30)}
    assert len(found) == len(want) and {(r.item_a, r.item_b): r.users for r in found} == want


def test_pairs_counted_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(interactions, "PAIRS_PER_TASK", 40)
    taken = [(f"u{u}", f"g{g:02d}") for u in range(25) for g in range(20) if (u * g + u) % 3 == 0]
    found = interactions.item_cooccurrence(spark.createDataFrame(taken + taken[:9], "user_id string, item_id string"), block=6).collect()
    users = {}
    for user, item in taken:
        users.setdefault(item, set()).add(user)
    want = {(a, b): len(users[a] & users[b]) for a in users for b in users if a < b and users[a] & users[b]}
    assert len(found) == len(want) and {(r.item_a, r.item_b): r.users for r in found} == want
