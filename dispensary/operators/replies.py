"""JSON reply documents, one per key, in the API's reply shape.

A successful reply is ``{"success": true, ...payload}``; a failed one is
``{"success": false, "error": "..."}``.  Non-ASCII text is written as is and
NULL fields are kept as JSON null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def reply_documents(rows: DataFrame, key: str, error: str | None = None,
                    list_field: str | None = None, order: Sequence[str] = ()) -> DataFrame:
    """One ``(key, doc)`` row per key.

    Without ``list_field`` each key has one row and its other columns are the
    payload.  With it, the key's rows become a list under that field, in
    ``order``.  When ``error`` names a column, a non-NULL value there makes the
    reply a failure carrying that message.
    """
    payload_cols = [c for c in rows.columns if c not in {key, error}]
    if list_field is None:
        ok = F.to_json(F.struct(F.lit(True).alias("success"), *[F.col(c) for c in payload_cols]),
                       JSON_OPTIONS)
        if error is None:
            return rows.select(key, ok.alias("doc"))
        bad = F.to_json(F.struct(F.lit(False).alias("success"), F.col(error).alias("error")), JSON_OPTIONS)
        return rows.select(key, F.when(F.col(error).isNull(), ok).otherwise(bad).alias("doc"))
    item_cols = [c for c in payload_cols if c not in order]
    entry = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in item_cols]).alias("_item"))
    grouped = rows.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("_items"))
    doc = F.to_json(F.struct(F.lit(True).alias("success"),
                             F.transform("_items", lambda e: e["_item"]).alias(list_field)), JSON_OPTIONS)
    return grouped.select(key, doc.alias("doc"))
