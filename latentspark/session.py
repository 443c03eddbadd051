"""Session settings and shared work folders.

Jobs that must cut lineage or keep progress (checkpointed factors,
streaming state, written tables) use the folder the cluster names in
``spark.checkpoint.dir``.  It is read from the session and never replaced;
only a caller that has none (tests, a laptop) sets its own.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_work_dirs: set[str] = set()

# Settings every job in this library is written for: AQE re-plans shuffles
# and skewed joins at run time, and times are interpreted in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keyed streaming state (for example the ids of posts already written)
    # grows with the data; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "latentspark",
                  shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Taken from the running context or the ``spark.checkpoint.dir`` setting;
    raises when neither is set, since a machine-local fallback would not be
    visible to every executor of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # Spark appends a per-application subfolder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            configured = None
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; set it to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/latentspark/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    _work_dirs.add(path)
    return path


def free_disk(spark: SparkSession, *tables: str) -> None:
    """Delete work tables that later steps don't read, and let Spark drop old shuffle files.

    Only tables in folders that ``work_dir`` made in this process can be deleted.
    Spark keeps the shuffle files of a finished job until the garbage collector of
    its driver finds the job's plan unused, which in a short chain of large jobs
    comes too late for the executors' disks; so it is asked to run.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for table in tables:
        if table.rsplit("/", 1)[0] not in _work_dirs:
            raise ValueError(f"{table} isn't a work table of this run")
        path = jvm.org.apache.hadoop.fs.Path(table)
        path.getFileSystem(conf).delete(path, True)
    jvm.System.gc()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable; fails loudly when no folder is set."""
    checkpoint_root(spark)
