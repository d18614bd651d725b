"""Scans of the stored tables and the raw feed with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cartwheel import schemas


class SchemaMismatch(ValueError):
    """A stored table's physical columns disagree with its declared schema."""


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail unless every declared column exists with exactly the declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: T.StructType,
                  name: str | None = None, verify: bool = True) -> DataFrame:
    """Read Parquet at `path` with `declared` as its schema, never inferring.

    With `verify`, the files' own footer schema is compared first so that a
    renamed or retyped column raises instead of silently reading as null.
    """
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name or path)
    return spark.read.schema(declared).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read Parquet at `path`; a folder not written yet is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class ShopTables:
    """Locations of the shop tables: one Parquet dataset per table in a folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, spark: SparkSession, name: str, verify: bool = True) -> DataFrame:
        return read_declared(spark, self.path(name), schemas.TABLE_SCHEMAS[name], name, verify)

    def messages(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "event_messages")

    def events(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "shop_events")

    def products(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "shop_products")

    def transactions(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "shop_transactions")

    def refunds(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "shop_refunds")

    def metrics(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "shop_metrics")

    def seed(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "seed_catalogue")


def read_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Scan the four stored tables, each checked against its declared schema."""
    tables = ShopTables(root)
    return {
        "shop_events": tables.events(spark),
        "shop_products": tables.products(spark),
        "shop_transactions": tables.transactions(spark),
        "shop_metrics": tables.metrics(spark),
    }
