"""Where jobs store their tables, checkpoints and streaming progress.

Nothing here invents a machine-local folder: stored tables go under the
session's warehouse directory and checkpoints under the folder the cluster
names in ``spark.checkpoint.dir``. Both are shared storage on a real cluster.
Only when the session leaves ``spark.checkpoint.dir`` unset (local runs and
tests) do checkpoints fall back to a folder inside the warehouse directory.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def table_root(spark: SparkSession) -> str:
    """Folder under which jobs store their output tables (the warehouse dir)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder: ``spark.checkpoint.dir`` when the session names one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{table_root(spark)}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def source_tag(path: str) -> str:
    """Short stable tag of a source path, so outputs of different inputs never mix."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as a Parquet table at ``path``, replacing any earlier copy,
    and return the stored table read back (a fresh scan with no lineage)."""
    df.write.mode("overwrite").format("parquet").save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in this run."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark._jsc.hadoopConfiguration()).delete(at, True)
