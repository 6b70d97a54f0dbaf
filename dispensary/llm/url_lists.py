"""Filtering web captures by domain lists as they stood when each page was fetched.

List entries are dated: a domain is added to a list, may be removed and added again. They become
intervals during which the domain was listed, and every capture is joined with those that were open
at its fetch time. A listed domain covers its subdomains. The join runs on distinct pairs of host
and time, so that a site with many captures is spread out and costs no more than it must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]+?)\.?(?:[:/?#]|$)", 1)
    return F.nullif(host, F.lit(""))


def listing_intervals(entries: DataFrame) -> DataFrame:
    """Dated entries (list, domain, action add or remove, dated) as intervals list, domain, since, until.

    until is null while the domain is listed. Of entries with equal dates a removal counts last.
    Repeated additions keep the first date; entries with a null or another action are ignored.
    """
    one = Window.partitionBy("list", "domain").orderBy("dated", "action")
    return (entries.select("list", F.lower(F.trim("domain")).alias("domain"), "action", "dated").distinct()
            .filter(F.col("action").isin("add", "remove") & F.col("domain").isNotNull() & F.col("list").isNotNull() & F.col("dated").isNotNull())
            .withColumn("before", F.lag("action").over(one)).filter(~F.col("action").eqNullSafe(F.col("before")))
            .withColumn("until", F.lead("dated").over(one)).filter("action = 'add' and (until is null or until > dated)")
            .select("list", "domain", F.col("dated").alias("since"), "until"))


def filter_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Judge every row of captures by the entries active at its fetch time.

    Returns a struct capture with the columns of captures, host, blocked, and the deciding entry in
    domain, list and since: the most specific domain, then the latest entry. A capture without a
    host or a fetch time is not blocked.
    """
    rows = captures.select(F.struct("*").alias("capture"), host_of(F.col(url)).alias("host"), F.col(fetched_at).alias("at"))
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    probes = rows.filter("host is not null and at is not null").select("host", "at").distinct().withColumn("domain", F.explode(above))
    active = (probes.join(listing_intervals(entries), "domain").filter("at >= since and (until is null or at < until)")
              .groupBy("host", "at").agg(F.max(F.struct(F.length("domain").alias("n"), "since", "list", "domain")).alias("hit")))
    return (rows.join(active, ["host", "at"], "left")
            .select("capture", "host", F.col("hit").isNotNull().alias("blocked"), "hit.domain", "hit.list", "hit.since"))
