"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept: texts that the quality classifier rejects go,
one document of each class of near copies stays, passages that documents share are cut out,
sources are repeated to their target weights, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagement.functions.storage import brief_shuffles, new_run_dir
from engagement.llm.compression_quality import fit_quality, good_documents, labelled_documents
from engagement.llm.mixing import cyclic_weights, mix_sources, sized_documents
from engagement.llm.ngram_join import near_duplicates
from engagement.llm.packing import CAPACITY, pack_pieces
from engagement.llm.substring_dedup import remove_repeated_passages
from engagement.llm.tokens import token_pieces, tokenizer_definition

#: How much more than its natural share a source is wanted, dealt in turn. The mix holds twice
#: as many words as the documents, so that even the least wanted source is taken once.
PREFERENCES = [1.5, 1.0, 2.0]
MIX_SHARE = 2.0
MAX_EPOCHS = 3.0


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier does not reject. Null and empty texts are
    scored like any other."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return good_documents(docs, fit_quality(labelled_documents(docs, labels)))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the least id in each class of near copies; of several such documents,
    one. Null and blank texts are no copies of each other and stay; of equal rows one stays.

    Ids are compared inside a struct, where nulls are equal. The caller's columns stand in one
    too, so that no name can clash.
    """
    key = F.struct("doc_id", "text_key")
    first = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = first.groupBy("class_id", F.when(F.col("class_id").isNull(), key).alias("alone")).agg(F.min(key).alias("key"))
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key"))
    return rows.join(kept.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that repeat. Untouched texts keep their layout, null and
    empty ones stay, and documents that were nothing but repeated passages go."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 OR kept_text != ''")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cut = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select([f"`{name}`" for name in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents, each as often as the mix of sources takes it. Null and blank texts have no
    words; they come as often as their source's whole epochs."""
    sized = sized_documents(docs)
    sizes = sized.groupBy(F.struct("source").alias("of")).agg(F.sum("size").alias("size"))
    wanted = sizes.join(cyclic_weights(docs, PREFERENCES).select(F.struct("source").alias("of"), "weight"), "of")
    weights = wanted.select("of.source", (F.col("weight") * F.col("size")).alias("weight"))
    key = F.struct("doc_id", "text_key").alias("key")
    repeats = mix_sources(sized, weights, MIX_SHARE, MAX_EPOCHS).groupBy(key).agg(F.max("repeats").alias("repeats"))
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key"))
    taken = rows.join(repeats.where("repeats > 0"), "key")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids and their places in sequences of one capacity. Null and empty texts
    are one piece with the end of the document."""
    return pack_pieces(token_pieces(docs, tokenizer_definition(), CAPACITY))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_class),
    ("substring dedup", cut_shared_passages),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result for the next one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    with brief_shuffles(spark):
        for place, (_, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
            docs = spark.read.parquet(f"{folder}/{place}")
    return docs
