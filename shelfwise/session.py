"""Session helpers: shared storage for written tables and checkpoints.

Jobs that write intermediate tables, cut lineage or keep streaming progress
put their files under the folder named by ``spark.checkpoint.dir``, which
on a cluster must be shared storage (HDFS, S3, ...).  Only a local session
with no such setting gets a fresh folder of its own.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint directory).  When neither is set, a local-mode session gets
    a fresh folder, which becomes its checkpoint directory; any other
    session raises, since a machine-local folder is invisible to executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running catalog jobs")
    root = tempfile.mkdtemp(prefix="shelfwise-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder for ``job`` and read it back.

    Each row is computed once, where ``DataFrame.checkpoint()`` computes it twice,
    and later steps read only the columns that they use.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
