"""Where jobs keep their stored tables and intermediate files.

Everything goes under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared by all executors. Each run takes a fresh sub-folder, so
a job never overwrites or removes files it did not make itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is configured."""
    sc = spark.sparkContext
    folder = None
    try:
        folder = sc.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir() or folder
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path for one run's output."""
    return f"{checkpoint_root(spark)}/skyfare/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back, so that lost executors cost no recomputation."""
    folder = new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_database_name(prefix: str = "skyfare") -> str:
    """A fresh database name, so one run never reads another run's tables."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def database_location(spark: SparkSession, database: str) -> str:
    """Shared folder for a database's managed tables."""
    return f"{checkpoint_root(spark)}/skyfare/warehouse/{database}.db"
