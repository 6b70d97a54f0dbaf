"""Which price every product had from when to when, rebuilt from the logged catalog edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import HOT_ROWS, lag_within


def price_history(products: DataFrame, prices: DataFrame, changes: DataFrame, deletions: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """One row per product and unbroken period with the same price and old price.

    ``changes``: product_id, requested_at, request_id, price, old_price. ``deletions``: product_id, requested_at.
    A product starts with its lowest headline price, and its first deletion ends the history. Of several changes
    at one moment the last counts. A change to the same pair begins no period. A product whose changes exceed
    ``hot_rows`` is spread over several tasks.
    """
    pair = F.struct("price", "old_price").alias("pair")
    lowest = prices.groupBy("product_id").agg(F.min(F.struct("price", "old_price")).alias("pair"))
    start = products.select(F.col("id").alias("product_id")).join(lowest, "product_id").select(
        "product_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "pair")
    deleted = deletions.groupBy("product_id").agg(F.min("requested_at").alias("deleted_at"))
    edits = changes.groupBy("product_id", F.col("requested_at").alias("valid_from")).agg(
        F.max_by(pair, "request_id").alias("pair"))
    versions = start.unionByName(edits).join(deleted, "product_id", "left").filter(
        F.col("valid_from").isNull() | F.col("deleted_at").isNull() | (F.col("valid_from") < F.col("deleted_at")))
    begun = lag_within(versions, ["product_id"], [F.col("valid_from").asc_nulls_first()], "pair", "before", hot_rows).filter(
        ~F.col("pair").eqNullSafe(F.col("before"))).drop("before")
    periods = lag_within(begun, ["product_id"], [F.col("valid_from").desc_nulls_last()], "valid_from", "next", hot_rows)
    return periods.select("product_id", "valid_from", F.coalesce("next", "deleted_at").alias("valid_to"), "pair.price", "pair.old_price")
