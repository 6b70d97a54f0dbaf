"""Typed loading of the shop's snapshot and log tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import DEFAULTS, SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored column's type differs from the declared one."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Only the file footer is consulted to learn which declared columns exist;
    no types are inferred.  A declared column the file lacks is added with its
    declared default (NULL for most).  A stored column of another type fails
    the load.  Values are not altered and no row is dropped.
    """
    declared = SCHEMAS[name]
    path = table_path(location, name)
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    present = [f for f in declared.fields if f.name in stored]
    for field in present:
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name}: stored {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    df = spark.read.schema(declared.__class__(present)).parquet(path)
    defaults = DEFAULTS.get(name, {})
    columns = []
    for field in declared.fields:
        if field.name in stored:
            columns.append(F.col(field.name))
        else:
            columns.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*columns)


class Tables:
    """Lazily loaded bundle of the shop's tables under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.location, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Tables":
        """A bundle sharing this one's tables except those given."""
        other = Tables(self.spark, self.location)
        other._cache = dict(self._cache)
        other._cache.update(tables)
        return other


def load_tables(spark: SparkSession, location: str) -> Tables:
    return Tables(spark, location)


def existing_tables(spark: SparkSession, location: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Those of the named tables that the location holds, with all columns as stored."""
    found = {}
    for name in names:
        try:
            found[name] = spark.read.parquet(table_path(location, name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return found


def table_row_counts(tables: Tables, names: Iterable[str] = TABLE_NAMES) -> DataFrame:
    """One row per table: its name and the number of rows read, repeats included.

    All counts are computed in one job: each table contributes a one-row
    aggregate and the results are unioned.
    """
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
