"""Spark session settings the jobs are tuned for, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution (runtime partition coalescing
# and skew-join splitting), UTC so naive timestamps never shift, Arrow for the
# few pandas-backed steps.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "backroom", extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, leave `master` unset and size `shuffle_partitions` to the data
    (about one partition per 128-256 MB of shuffled input); locally, one per core.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Jobs write lineage cuts, stream checkpoints and scratch tables under it.
    Only when a local-mode session names none (a local run or a test) is a
    private folder created and set; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage; "
                               "jobs write lineage cuts and stream checkpoints there")
        # A single-machine session (a local run or a test): a private folder will do.
        root = tempfile.mkdtemp(prefix="backroom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/backroom/{purpose}/{uuid.uuid4().hex}"


def materialize(df, purpose: str = "materialized"):
    """Compute `df` once into a Parquet table under the checkpoint folder and
    read it back.

    Later steps (id assignment, several joins, the writes) read the stored rows
    instead of recomputing the plan, the lineage is cut, and a lost executor
    recomputes nothing upstream of this point. One job computes and writes the
    rows (a reliable RDD checkpoint would run the plan twice).
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one job, deleted together once no later step reads them.

    Everything lies in one fresh folder under the checkpoint root. Tables that a
    returned DataFrame still reads belong into `materialize` instead.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._path = spark, scratch_path(spark, purpose)

    def store(self, df, name: str):
        """Like `materialize`, into this folder; each name is used once."""
        df.write.parquet(f"{self._path}/{name}")
        return self._spark.read.schema(df.schema).parquet(f"{self._path}/{name}")

    def clear(self) -> None:
        """Delete the tables stored here."""
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
