"""A Merkle manifest of a dataset: one digest that vouches for every row, and for each row the
proof that it belongs.

Rows are leaves, in order within their group. Runs of ``fanout`` neighbours become one node, so
often until one node is left; the groups' last nodes are joined into the root the same way. A
run is one row whose children stand in ``fanout`` columns, spread there by conditional
aggregates: all columns together give the node's digest, all but a child's own give its
siblings. Only digests and keys are shuffled, never texts, and a group of any size is spread
over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagement.functions.storage import cut_lineage, new_run_dir

FANOUT = 16


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike;
    a null is marked as such."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(path, leaf, lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _placed(rows: DataFrame) -> DataFrame:
    """``group, place, size, digest, item``: each row's place among the rows of its group, by
    ``key`` and digest.

    Rows are dealt out by ranges of that order, so that one group can fill many parts. A row's
    place is its number in the part, after the group's rows in earlier parts.
    """
    order = ["group", "key", "digest"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut_lineage(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()))
    counts = dealt.groupBy("group", "part").agg(F.count(F.lit(1)).alias("count"))
    group = Window.partitionBy("group")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "group", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"), F.sum("count").over(group).alias("size")
    )
    number = F.row_number().over(Window.partitionBy("group", "part").orderBy("key", "digest"))
    place = (F.col("start") + F.col("number") - 1).alias("place")
    return dealt.withColumn("number", number).join(starts, ["group", "part"]).select("group", place, "size", "digest", "item")


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """``group, place, size, digest, item, slot0, slot1, ...``: the parents of ``nodes``."""
    slots = [f"slot{k}" for k in range(fanout)]
    child = F.struct("digest", "item")
    parents = nodes.groupBy("group", F.floor(F.col("place") / fanout).alias("place_above"), "size").agg(
        *[F.max(F.when(F.col("place") % fanout == k, child)).alias(slot) for k, slot in enumerate(slots)]
    )
    return parents.select(
        "group",
        F.col("place_above").alias("place"),
        F.ceil(F.col("size") / fanout).alias("size"),
        F.sha2(F.concat(*[F.coalesce(F.col(slot)["digest"], F.lit("")) for slot in slots]), 256).alias("digest"),
        F.lit(None).cast(nodes.schema["item"].dataType).alias("item"),
        *slots,
    )


def _children(runs: DataFrame, fanout: int) -> DataFrame:
    """``group, top, place, digest, item, path`` of the runs' children. A child's siblings are
    the run's columns without its own; its path goes on with that of the run."""
    digests = [F.coalesce(F.col(f"slot{k}")["digest"], F.lit("")) for k in range(fanout)]

    def child(k: int) -> Column:
        own = F.col(f"slot{k}")
        siblings = F.struct(
            F.concat(F.lit(""), *digests[:k]).alias("before"), F.concat(F.lit(""), *digests[k + 1 :]).alias("after")
        )
        return F.when(
            own.isNotNull(),
            F.struct(
                (F.col("place") * fanout + k).alias("place"),
                own["digest"].alias("digest"),
                own["item"].alias("item"),
                F.concat(F.array(siblings), F.col("path")).alias("path"),
            ),
        )

    children = F.array_compact(F.array(*[child(k) for k in range(fanout)]))
    return runs.select("group", "top", F.explode(children).alias("child")).select("group", "top", "child.*")


class Trees:
    """One tree over each group of ``rows`` (``group, key, digest, item``), stored by level.

    ``item`` is a struct that comes back with its leaf. Groups are compared as a struct, where
    nulls are equal.
    """

    def __init__(self, rows: DataFrame, folder: str, fanout: int = FANOUT):
        spark, self.fanout = rows.sparkSession, fanout
        _placed(rows).write.parquet(f"{folder}/0")
        self.levels = [spark.read.parquet(f"{folder}/0")]
        largest = self.levels[0].agg(F.max("size")).first()[0] or 0
        while largest > 1:
            path = f"{folder}/{len(self.levels)}"
            _runs(self.levels[-1].where("size > 1"), fanout).write.parquet(path)
            self.levels.append(spark.read.parquet(path))
            largest = -(-largest // fanout)

    def tops(self) -> DataFrame:
        """``group, digest`` of the last node of every tree."""
        return reduce(DataFrame.unionByName, [level.where("size = 1").select("group", "digest") for level in self.levels])

    def leaves(self, above: DataFrame) -> DataFrame:
        """``digest, item, top, path`` of every leaf. ``above`` has one row for each group:
        ``group, top`` (any value) and the ``path`` from its last node on."""
        columns = ["group", "top", "place", "digest", "item", "path"]
        below = None
        for level in reversed(self.levels):
            nodes = level.where("size = 1").join(above, "group").select(columns)
            nodes = nodes if below is None else nodes.unionByName(below.select(columns))
            if level is self.levels[0]:
                return nodes.select("digest", "item", "top", "path")
            places = nodes.select("group", "place", "top", "path")
            below = _children(level.join(places, ["group", "place"]), self.fanout)


def manifest(records: DataFrame, folder: str, fanout: int = FANOUT) -> DataFrame:
    """``digest, item, subroot, root, path`` of every row of ``records`` (``group, key, digest,
    item``). Groups stand in their own order below the root."""
    trees = Trees(records, f"{folder}/rows", fanout)
    groups = trees.tops().select(
        F.struct(F.lit(0).alias("all")).alias("group"), F.col("group").alias("key"), "digest", F.col("group").alias("item")
    )
    crown = Trees(groups, f"{folder}/groups", fanout)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    crowned = crown.leaves(crown.tops().select("group", F.col("digest").alias("top"), nothing.alias("path")))
    above = crowned.select(
        F.col("item").alias("group"), F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "path"
    )
    return trees.leaves(above).select("digest", "item", "top.*", "path")


def manifest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf, its source's node, the root and its proof; and whether the
    document still gives the root after the texts of a fifth of them have been lower-cased.

    Nulls have a digest of their own, documents without source are one group, and repeated rows
    are leaves of their own.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    values = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = record_digest(*values, F.translate("text", letters, letters.lower()))
    chosen = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    records = docs.select(
        F.struct("source").alias("group"),
        F.col("doc_id").alias("key"),
        record_digest(*values, F.col("text")).alias("digest"),
        F.struct("doc_id", F.when(chosen, changed).alias("changed")).alias("item"),
    )
    rows = manifest(records, new_run_dir(spark, "manifest"))
    rows = rows.withColumn("folded_root", folded(F.coalesce("item.changed", "digest"), F.col("path")))
    return rows.select(
        "item.doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
