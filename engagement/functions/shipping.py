"""Making this package importable by Python workers.

Arrow UDFs (``applyInPandas``, ``mapInPandas``) run functions of this package on the
executors. The package is zipped once per session on the machine of the Spark driver and
added with ``addPyFile``, the programmatic form of ``--py-files``: Spark itself serves the
file to the executors, so this works whatever storage the cluster uses.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_FLAG = "spark.engagement.shippedPyFile"
_PACKAGE_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def ship_package(spark: SparkSession) -> None:
    if spark.conf.get(_FLAG, None):
        return
    target = os.path.join(tempfile.mkdtemp(prefix="engagement-"), "engagement.zip")
    root = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(_PACKAGE_DIR):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_FLAG, target)
