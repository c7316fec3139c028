"""Session helpers: building a session and finding a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time, skew-join
    handling splits hot partitions, and times are zone-less (UTC session zone).
    Streaming state (the positions a deduplicating stream has seen) lives in
    RocksDB, which keeps it on local disk and checkpoints it incrementally, so
    it may outgrow executor memory. The web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("tidemark")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach; the
    jobs refuse to invent one there. Only a local-mode session without the
    setting gets a fresh temporary folder, made once per session.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running tidemark jobs")
        key = sc.applicationId
        if key not in _LOCAL_WORK:
            _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="tidemark-")
        root = _LOCAL_WORK[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """``df`` materialised in the shared checkpoint folder, with its lineage cut,
    so later stages and retries after a lost executor read it back instead of
    recomputing it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
