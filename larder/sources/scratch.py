"""Shared scratch space for frozen intermediate results.

Lineage is cut by writing to the cluster-wide folder named by
``spark.checkpoint.dir`` (or set with ``SparkContext.setCheckpointDir``); a
machine-local temporary folder would be lost with its executor.  Tests that
run without that setting set a folder of their own on the context first.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
