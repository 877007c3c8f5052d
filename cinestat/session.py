"""Session-level helpers: where intermediate tables live and how lineage is cut.

Intermediate results are written under the folder the cluster names in
``spark.checkpoint.dir``, which is shared storage on a real cluster. Only a local-mode
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh temporary folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinestat-checkpoint-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one job's intermediate tables, beside the checkpoints."""
    return f"{checkpoint_dir(spark).rstrip('/')}/cinestat-work/{name}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder path for tables that are only needed inside the block; removed after it."""
    path = work_path(spark, name)
    try:
        yield path
    finally:
        remove_folder(spark, path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame into the checkpoint folder and drop its lineage.

    Used by iterative jobs, whose plans would otherwise grow with every round. The data is
    written to shared storage, so it survives the loss of any executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(data_dir: str, table: str) -> str:
    """Path of one catalogue table stored as Parquet in a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one catalogue table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))
