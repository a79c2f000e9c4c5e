"""Settings read from the Spark session.

The library never invents storage locations: tables it writes for itself
(streaming state, iteration checkpoints) live under the folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

HOST_CARRIER = "EY"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "folder shared by all executors"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/odflow/{name}-{uuid.uuid4().hex}"


def result_path(spark: SparkSession, name: str) -> str:
    """Where the job ``name`` keeps its table unless told otherwise; each run replaces it."""
    return f"{checkpoint_root(spark)}/odflow/results/{name}"


def int_setting(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(key, str(default)))
