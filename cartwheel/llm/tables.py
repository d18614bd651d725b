"""Read the corpus tables and keep intermediate results in shared storage."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import cartwheel
from cartwheel.functions.frames import stored


@lru_cache(maxsize=1)
def send_package(context: SparkContext) -> None:
    """Give executors this package, whose functions run in their Python workers."""
    root = Path(cartwheel.__file__).parent
    context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/cartwheel", "zip", root.parent, root.name))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    send_package(spark.sparkContext)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def unused_name(rows: DataFrame, name: str) -> str:
    """`name`, with as many underscores as it takes to differ from all columns of `rows`."""
    while name.lower() in map(str.lower, rows.columns):
        name += "_"
    return name


def with_row_keys(rows: DataFrame, name: str = "row_key") -> DataFrame:
    """`rows` with the column `name`, a string that differs between all rows and stays the same each time they are read.

    It names a row's place in its file. Rows that are not a Parquet table just
    as it was read are stored first.
    """
    if rows._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        rows = stored(rows, "rows")
    return rows.withColumn(name, F.concat_ws(
        " ", F.col("_metadata.row_index").cast("string"), F.xxhash64("_metadata.file_path").cast("string")))
