"""Where jobs keep fitted state, checkpoints and intermediate tables.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir`` so
that a lost executor never takes a job's state with it. Only a local-mode session without
that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


#: Temporary folders of local-mode applications, so that all their sessions share one.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    application = spark.sparkContext.applicationId
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(application)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster before running this job"
            )
        root = _LOCAL_ROOTS[application] = tempfile.mkdtemp(prefix="engagement-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{shared_root(spark)}/engagement/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder, so reuse does not recompute the plan."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as a columnar table and read back. For rows that are
    many and read more than once: each reader opens only the columns it needs, and the table takes
    far less room than a checkpoint, but how the rows were dealt out is forgotten."""
    path = new_run_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside this block leave no shuffle files behind.

    Otherwise the files stay until the garbage collector of Spark's driver finds their plans,
    and a job of many steps holds the disk space of all of them. Meant for steps that end in a
    checkpoint or a written table; a DataFrame that is executed again is shuffled again."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
