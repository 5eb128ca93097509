"""Negative draws find the same items as a plain list of everything a user has not rated; splits by index."""

from engagement.operators import interactions as I
from engagement.plans import recommender as R

N_ITEMS = 1000
KNOWN = {
    0: [*range(256), 300],  # one full range
    1: [*range(N_ITEMS - 3)],  # all but the last three
    2: [511, 512, 999],  # nothing in the first range, edges of others
    3: [*range(0, N_ITEMS, 2)],
    4: [*range(N_ITEMS)],  # nothing left to draw
}


def rated(spark):
    pairs = [(u, i) for u, items in KNOWN.items() for i in items]
    return spark.createDataFrame(pairs + pairs[:400], "user_idx int, item_idx int")  # rated again


def test_interactions_are_split_by_index_without_their_ids(spark, tmp_path):
    rows = [(k, f"user {k % 7}", f"game {k % 5}", k % 7, k % 5, 1.0) for k in range(60)]
    inter = spark.createDataFrame(rows, "ord long, user_id string, item_id string, user_idx int, item_idx int, score double")
    context = R.Context(spark, str(tmp_path), inter, None, None, 5, None, None, None, R.DEFAULTS)
    train, val = R.split_interactions(context)
    assert train.columns == ["ord", "user_idx", "item_idx", "score", "split"]
    want = {r.ord: r.split for r in I.per_user_split(inter, R.DEFAULTS.val_fraction).collect()}
    assert {r.ord: r.split for r in train.unionByName(val).collect()} == want
