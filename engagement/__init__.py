"""Churn and recommendation analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   – readers of the raw exports and the writers of results and fitted state.
* ``functions`` – column-level helpers (time parsing, hashing, ranks, histograms, skew splits).
* ``operators`` – DataFrame -> DataFrame steps: member histories, churn features, metrics,
  interaction preparation, sampling, embeddings, retrieval, profiling and synthetic tables.
* ``plans``     – end-to-end jobs that read the exports from a folder and chain the operators.
* ``streaming`` – Structured Streaming jobs for request scoring and live member status.
"""

__all__ = ["settings"]
