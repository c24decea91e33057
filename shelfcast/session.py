"""Spark session settings and the shared checkpoint folder.

Every job in this package is a lazy DataFrame plan; these helpers only set the
session knobs that matter for it (AQE, UTC time, Arrow) and find the folder
where iterative fits cut their lineage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app_name: str = "shelfcast",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    On a cluster pass ``master=None`` and let spark-submit decide; the shuffle
    partition count then stays whatever the cluster configured, and AQE
    coalesces small partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # tables partitioned by series (iri_key, colupc) join on
        # (iri_key, colupc, week) without a new exchange on either side
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be given (a folder every executor can
    reach). Only in local mode, where the machine is the whole cluster, a
    fresh temporary folder is taken when the setting is absent.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; iterative fits checkpoint there"
            )
        path = tempfile.mkdtemp(prefix="shelfcast-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for a job's own written tables."""
    return os.path.join(checkpoint_dir(spark), name)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A sub-folder that no other run uses."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new scratch folder and read back.

    What reads it more than once computes it once, a lost executor costs no
    recomputation, and nothing stays cached in the session.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
