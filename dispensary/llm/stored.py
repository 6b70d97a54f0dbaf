"""Intermediate tables in the cluster's shared folder, so that no result depends on one executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_run_id, shared_dir


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write df once as Parquet to a new folder under the shared work folder and read it from there.

    Later steps read only the columns that they need, and nothing behind the table runs again.
    options are those of Spark's Parquet writer.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{name}-{new_run_id()}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
