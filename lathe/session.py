"""Session construction and the shared work folder.

Jobs that write intermediate or output data (streaming checkpoints, sink tables, pinned
intermediates) put it under ``spark.checkpoint.dir``, which a cluster points at shared storage.
The setting is read from the session; it is set here only when the caller asks for a local session
and passes a folder explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SCALE_DEFAULTS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def sizing_conf(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings for an input of ``input_bytes``.

    Shuffles start with about one partition per ``partition_bytes`` of input (adaptive execution
    then coalesces small ones and splits skewed ones), and scans read splits of that size.
    """
    n = max(8, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def build_session(app: str = "lathe", master: str | None = None, checkpoint_dir: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution and RocksDB streaming state; extra ``conf`` wins."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**SCALE_DEFAULTS, **(conf or {})}.items():
        b = b.config(k, v)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    spark = b.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (also the RDD checkpoint folder).

    A cluster must name shared storage.  Only a local-mode session, where every task runs on
    this machine, falls back to a fresh scratch folder when the setting is absent.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        import tempfile

        root = tempfile.mkdtemp(prefix="lathe-work-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work root for one run of job ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder and read back.

    The read-back frame has no lineage to ``df``: every use sees the same rows, and a lost executor
    costs a re-read, not a rerun.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_table_name(name: str) -> str:
    """A catalog table name unique to one run of a job."""
    return f"{name}_{uuid.uuid4().hex[:12]}"
