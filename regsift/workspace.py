"""Scratch space on shared cluster storage for intermediate results that must survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from regsift import files


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="regsift-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path. An application's paths share a parent so they can be cleaned up together."""
    return f"{get_checkpoint_dir(spark)}/regsift-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    path = new_temp_path(spark, prefix)
    files.make_folder(spark, path)
    files.remove_at_exit(spark, path)
    return path


def store(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back. Compression defaults to the session's codec."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to shared storage.

    Unlike a cache, the copy survives executor loss, supports column pruning in later steps, and gives
    the planner accurate size statistics. It is deleted when the application exits.
    """
    path = new_temp_path(df.sparkSession, prefix)
    materialized_df = store(df, path, compression)
    files.remove_at_exit(df.sparkSession, path)
    return materialized_df
