"""Publishing new table snapshots without touching the inputs.

A job writes every table of one run under ``<root>/runs/<run_id>/`` and only
then appends the run id to ``<root>/_published``.  Readers take the newest
published run, so they switch to a new set of tables only once all of them
are complete; a run that dies half way is never seen.  Inputs are never
written to.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_id, shared_dir

#: What Spark writes as %XX in the folder names of a partitioned table.
ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def job_root(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    return (out_dir or f"{shared_dir(spark)}/published/{job}").rstrip("/")


def publish(spark: SparkSession, job: str, tables: dict[str, DataFrame],
            out_dir: str | None = None, partition_by: dict[str, list[str]] | None = None,
            run_id: str | None = None, texts: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Write ``tables`` as one run of ``job`` and mark it published.

    ``texts`` names tables of documents and their key column.  Each of their
    rows is also written as a text file of its own, under ``<name>_text/<key>=<value>/``.

    Returns the written tables read back, so callers continue from what was
    stored rather than recomputing the plan.
    """
    root = job_root(spark, job, out_dir)
    run = run_id or new_run_id()
    partition_by = partition_by or {}
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        if name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(f"{root}/runs/{run}/{name}")
    for name, key in (texts or {}).items():
        _write_texts(spark.read.parquet(f"{root}/runs/{run}/{name}"), key, f"{root}/runs/{run}/{name}_text")
    marker = spark.createDataFrame([(run, sorted(tables))], "run_id string, tables array<string>")
    marker.coalesce(1).write.mode("append").parquet(f"{root}/_published")
    return {name: spark.read.parquet(f"{root}/runs/{run}/{name}") for name in tables}


def _write_texts(documents: DataFrame, key: str, path: str) -> None:
    """Write each row of documents, a stored table of key and a text, as a text file under the new folder path.

    On a mounted file system Spark's own writer starts processes for every file, to set its permissions. There the
    tasks write the files themselves, into the same folders. Elsewhere Spark writes them, and each task moves its
    files into place. Both are safe because nobody reads a run before it is published.
    """
    writer = lambda rows: rows.write.partitionBy(key).option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    stored = urlsplit(documents.inputFiles()[0])
    if stored.scheme != "file":
        writer(documents).text(path)
        return
    writer(documents.limit(0)).text(path)
    folder = f"{os.path.dirname(os.path.dirname(unquote(stored.path)))}/{os.path.basename(path)}"
    text = next(c for c in documents.columns if c != key)

    def write(rows: Iterator) -> None:
        task = TaskContext.get()
        for n, (value, document) in enumerate(rows):
            name = ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", value or "") or "__HIVE_DEFAULT_PARTITION__"
            file = f"part-{task.partitionId():05d}-{n}.txt"
            os.makedirs(f"{folder}/{key}={name}", exist_ok=True)
            unfinished = f"{folder}/{key}={name}/_{file}-{task.taskAttemptId()}"
            with open(unfinished, "w", encoding="utf-8", newline="") as f:
                f.write(f"{document or ''}\n")
            os.replace(unfinished, f"{folder}/{key}={name}/{file}")

    documents.select(F.col(key).cast("string"), text).foreachPartition(write)


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest published run id under ``root``, or None before the first run."""
    try:
        marks = spark.read.parquet(f"{root.rstrip('/')}/_published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = marks.agg(F.max("run_id")).first()
    return row[0] if row else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the newest published run under ``root``."""
    run = latest_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/runs/{run}/{name}")
