"""Spark session setup for corpus operators that run Python on the executors."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import regsift
from regsift import files
from regsift.workspace import create_temp_dir

# With Spark's default of 64 MB, a worker needs several times that much memory for intermediate arrays.
ARROW_BATCH_SIZE = "4m"


@cache
def _ship_library(context: SparkContext) -> None:
    """Ship the library to executors via shared storage. Skipped if it runs from a zip, as it was already shipped."""
    package_dir = Path(regsift.__file__).parent
    buffer = io.BytesIO()
    spark = SparkSession.active()
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = f"{create_temp_dir(spark, 'library')}/regsift-tasks.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on the session's Python workers and limit the Arrow batch size."""
    _ship_library(spark.sparkContext)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_SIZE)
