"""Catalog, search and stock views over the product, price, stock and pharmacy tables.

All views aggregate stock per product *before* joining prices, because a
product may have several headline price rows: joining first would multiply
its stock once per price row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ci, ci_min, comma_money, trim_ws
from ..functions.ordering import global_position
from .matching import rows_matching
from .replies import JSON_OPTIONS

# Product columns shown on the storefront listing.
LISTING_COLUMNS = (
    "id", "slug", "name", "inn", "dosage", "form", "icon", "badge_type", "category_id",
    "description", "usage_instructions", "contraindications",
)

# The storefront's fixed category id to tab slug map; other ids are 'other'.
CATEGORY_SLUGS = {1: "pain", 2: "antibiotics", 3: "allergy", 4: "vitamins",
                  5: "gastro", 6: "antiviral", 7: "hygiene"}
OTHER_CATEGORY = "other"

# Badge labels shown on cards; 'otc' and anything unknown show the otc label.
BADGE_LABELS = {"rx": "Рецептурный", "sale": "Акция", "generic": "Дженерик"}
OTC_LABEL = "Без рецепта"

# Icon shown when a product has none.
DEFAULT_ICON = "💊"


def active_products(products: DataFrame) -> DataFrame:
    """Products whose ``is_active`` is true (false and NULL are excluded)."""
    return products.filter(F.col("is_active"))


def price_pairs(prices: DataFrame) -> DataFrame:
    """Distinct (product_id, price, old_price) headline price pairs."""
    return prices.select("product_id", "price", "old_price").distinct()


def stock_totals(stocks: DataFrame, pharmacies: DataFrame | None = None) -> DataFrame:
    """Per product: summed quantity (NULL when none), row count and first stocking address.

    ``first_address`` is the smallest address, under the shop collation with
    ties by code point, among pharmacies (active or not) that the stock rows
    reference.  Partial aggregation runs before the shuffle, so a product held
    by every pharmacy still costs one row per map task.
    """
    rows = stocks.select("product_id", "pharmacy_id", "quantity")
    aggs = [F.sum("quantity").alias("quantity_sum"), F.count(F.lit(1)).alias("stock_rows")]
    if pharmacies is not None:
        rows = rows.join(pharmacies.select(F.col("id").alias("pharmacy_id"), "address"),
                         "pharmacy_id", "left")
        aggs.append(ci_min("address").alias("first_address"))
    return rows.groupBy("product_id").agg(*aggs)


def catalog_listing(products: DataFrame, prices: DataFrame, stocks: DataFrame,
                    pharmacies: DataFrame) -> DataFrame:
    """Storefront catalog: one row per active product and distinct price pair.

    A product without price rows shows price 0 and no old price; total stock
    is 0 without stock rows.
    """
    p = active_products(products).select(*LISTING_COLUMNS)
    pairs = price_pairs(prices).withColumnRenamed("product_id", "id")
    st = stock_totals(stocks, pharmacies).withColumnRenamed("product_id", "id")
    return (p.join(pairs, "id", "left").join(st, "id", "left")
            .select(*LISTING_COLUMNS,
                    F.coalesce("price", F.lit(0).cast("decimal(10,2)")).alias("price"),
                    "old_price",
                    F.coalesce("quantity_sum", F.lit(0)).cast("bigint").alias("total_stock"),
                    F.col("first_address").alias("pharmacy_address")))


def discount_percent(price: Column, old_price: Column) -> Column:
    """Rounded (old - price) / old * 100, halves away from zero; NULL for no or zero old price."""
    return F.round(F.try_divide((old_price - price) * 100, old_price), 0).cast("int")


def catalog_discounts(products: DataFrame, categories: DataFrame, prices: DataFrame,
                      stocks: DataFrame) -> DataFrame:
    """Catalog view with category name, stored headline price and computed discount."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    p = active_products(products).select(
        "id", "slug", "name", "inn", "dosage", "form", "icon", "badge_type", "category_id")
    pairs = price_pairs(prices).withColumnRenamed("product_id", "id")
    st = stock_totals(stocks).withColumnRenamed("product_id", "id")
    return (p.join(cats, "category_id", "left").join(pairs, "id", "left").join(st, "id", "left")
            .select("id", "slug", "name", "inn", "dosage", "form", "icon", "badge_type",
                    "category_name", F.col("price").alias("min_price"), "old_price",
                    discount_percent(F.col("price"), F.col("old_price")).alias("discount_percent"),
                    F.col("quantity_sum").cast("bigint").alias("total_stock")))


def admin_product_list(products: DataFrame, prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Every stored column of active products, with price pair (NULL if none) and stock (0 if none)."""
    cols = products.columns
    pairs = price_pairs(prices).withColumnRenamed("product_id", "id")
    st = stock_totals(stocks).withColumnRenamed("product_id", "id")
    return (active_products(products).join(pairs, "id", "left").join(st, "id", "left")
            .select(*cols, "price", "old_price",
                    F.coalesce("quantity_sum", F.lit(0)).cast("bigint").alias("total_stock")))


def product_detail(products: DataFrame, prices: DataFrame, stocks: DataFrame,
                   requests: DataFrame) -> DataFrame:
    """Product page lookup for each (request_id, slug) request.

    The slug is trimmed; a blank one gives no row.  It matches an active
    product's slug under the shop collation (lowest id if several).  The row
    shows the product's lowest price pair (old price NULL first) and total stock.
    """
    req = (requests.select("request_id", trim_ws("slug").alias("want"))
           .filter(F.col("want") != ""))
    p = active_products(products).select("id", "slug", "name")
    hits = req.join(p, ci("want") == ci("slug"))
    first = Window.partitionBy("request_id").orderBy("id")
    hits = hits.withColumn("_rn", F.row_number().over(first)).filter("_rn = 1").drop("_rn", "want")
    cheapest = (prices.groupBy("product_id")
                .agg(F.min(F.struct("price", "old_price")).alias("pair"))
                .select(F.col("product_id").alias("id"), "pair.price", "pair.old_price"))
    st = stock_totals(stocks).withColumnRenamed("product_id", "id")
    return (hits.join(cheapest, "id", "left").join(st, "id", "left")
            .select("request_id", "id", "slug", "name", "price", "old_price",
                    F.coalesce("quantity_sum", F.lit(0)).cast("bigint").alias("total_stock")))


def _search_matches(listing: DataFrame, terms: DataFrame, fields: tuple[str, ...],
                    keys: tuple[str, ...] = ("id", "price", "old_price")) -> DataFrame:
    """(term, listing row) pairs where the trimmed, lower-cased term occurs in a field.

    A blank term matches every row.  The term list is broadcast when it is
    short and matched through a 3-gram equi-join when it is not (see
    ``operators.matching``).
    """
    t = terms.select("term").distinct().withColumn("_q", F.lower(trim_ws("term")))
    return rows_matching(listing, keys, fields, t, "term", "_q")


def catalog_search(listing: DataFrame, terms: DataFrame) -> DataFrame:
    """Listing rows whose name, active ingredient or form contains each term, case-insensitively.

    Matching is literal: no wildcards, accents matter, and a blank term
    matches everything.
    """
    return _search_matches(listing, terms, ("name", "inn", "form")).select(
        "term", "id", "price", "old_price")


def category_slug(category_id: Column) -> Column:
    """Storefront tab slug of a category id; unknown ids and NULL are 'other'."""
    m = F.create_map(*[x for k, v in CATEGORY_SLUGS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, category_id), F.lit(OTHER_CATEGORY))


def category_filter(listing: DataFrame, selected: DataFrame) -> DataFrame:
    """Listing rows under each selected tab value; 'all' keeps every row.

    Each row is offered under its own slug and under 'all', and the offers are
    equi-joined to the selected values: no nested loop.
    """
    rows = listing.withColumn("cat_slug", category_slug(F.col("category_id")))
    offers = rows.withColumn("category", F.explode(F.array(F.col("cat_slug"), F.lit("all"))))
    sel = selected.select("category").distinct()
    return offers.join(F.broadcast(sel), "category").select(
        "category", "id", "price", "old_price", "cat_slug")


def product_cards(listing: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Display fields of each listing row, as the storefront renders a card."""
    default_addr = F.broadcast(
        pharmacies.filter(F.col("id") == 1).select(F.col("address").alias("_default_address"))
        .limit(1).withColumn("_one", F.lit(1)))
    badge_map = F.create_map(*[x for k, v in BADGE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    inn_line = trim_ws(F.concat(F.coalesce("inn", F.lit("")), F.lit(" "), F.coalesce("dosage", F.lit(""))))
    addr = F.when(F.coalesce(F.col("pharmacy_address"), F.lit("")) == "", F.col("_default_address")) \
        .otherwise(F.col("pharmacy_address"))
    return (listing.withColumn("_one", F.lit(1)).join(default_addr, "_one", "left")
            .select("id", "price", "old_price", "slug", "name",
                    F.coalesce(F.try_element_at(badge_map, F.col("badge_type")), F.lit(OTC_LABEL)).alias("badge_label"),
                    category_slug(F.col("category_id")).alias("cat_slug"),
                    comma_money("price").alias("price_text"),
                    comma_money("old_price").alias("old_price_text"),
                    inn_line.alias("inn_line"),
                    F.coalesce("icon", F.lit(DEFAULT_ICON)).alias("icon"),
                    F.coalesce("form", F.lit("")).alias("form"),
                    addr.alias("address")))


def card_text(cards: DataFrame) -> Column:
    """All text visible on a card, parts joined by single spaces, NULL or empty parts skipped."""
    parts = [F.col("badge_label"), F.col("icon"), F.col("name"), F.col("inn_line"), F.col("form"),
             F.col("address"), F.concat(F.col("price_text"), F.lit(" руб.")), F.col("old_price_text")]
    return F.concat_ws(" ", *[F.nullif(p, F.lit("")) for p in parts])


def card_text_search(cards: DataFrame, terms: DataFrame) -> DataFrame:
    """Per distinct term, the number of cards whose visible text contains it (zeros kept).

    Matching cards are counted per term with the term list broadcast; the
    counts are then attached to the full term list by an equi-join.
    """
    texts = cards.select("id", "price", "old_price", card_text(cards).alias("card_text"))
    t = terms.select("term").distinct()
    hits = (_search_matches(texts, t, ("card_text",))
            .groupBy("term").agg(F.count(F.lit(1)).alias("hits")))
    return t.join(hits, "term", "left").select("term", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))


def featured_products(listing: DataFrame, terms: DataFrame, n: int = 5) -> DataFrame:
    """Per term, the first ``n`` matching listing rows by id, price, old price (NULL first).

    The per-term limit is planned as a window group limit: each task keeps
    only its top ``n`` per term before the shuffle.
    """
    hits = _search_matches(listing, terms, ("name", "inn", "form"))
    w = Window.partitionBy("term").orderBy(F.col("id"), F.col("price"), F.col("old_price").asc_nulls_first())
    return (hits.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
            .select("term", F.col("position").cast("int"), "id", "slug", "name"))


def related_products(products: DataFrame, prices: DataFrame, n: int = 4) -> DataFrame:
    """For each active product, the ``n`` other active products with the lowest ids.

    Only the first ``n + 1`` active products can ever be chosen, so that short
    list (bounded by ``n``) is broadcast and joined to every product.
    """
    act = active_products(products).select("id", "slug", "name")
    first = act.orderBy("id").limit(n + 1)
    first_prices = (prices.join(first.select(F.col("id").alias("product_id")), "product_id", "left_semi")
                    .groupBy("product_id").agg(F.min("price").alias("related_price")))
    cand = (first.join(first_prices, first.id == first_prices.product_id, "left")
            .select(F.col("id").alias("related_id"), F.col("slug").alias("related_slug"),
                    F.col("name").alias("related_name"), "related_price"))
    pairs = act.select(F.col("id").alias("product_id")).join(
        F.broadcast(cand), F.col("product_id") != F.col("related_id"))
    w = Window.partitionBy("product_id").orderBy("related_id")
    return (pairs.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
            .select("product_id", F.col("position").cast("int"), "related_id", "related_slug",
                    "related_name", "related_price"))


def stock_by_pharmacy(stocks: DataFrame, products: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Stock rows where product and pharmacy are both active, ranked by product name then price.

    The global rank is computed by range partitioning, not a one-task window.
    """
    p = active_products(products).select(F.col("id").alias("product_id"),
                                         F.col("name").alias("product_name"),
                                         F.col("slug").alias("product_slug"))
    ph = pharmacies.filter(F.col("is_active")).select(
        F.col("id").alias("pharmacy_id"), F.col("address").alias("pharmacy_address"), "working_hours")
    rows = (stocks.select("product_id", "pharmacy_id", "price", "quantity", "last_updated")
            .join(p, "product_id").join(ph, "pharmacy_id"))
    ranked = global_position(rows, [ci("product_name"), F.col("price"), F.col("product_id"),
                                    F.col("pharmacy_id")])
    return ranked.select("product_id", "pharmacy_id", "product_name", "product_slug",
                         "pharmacy_address", "working_hours", "price", "quantity", "last_updated",
                         F.col("position").cast("bigint"))


def product_availability(products: DataFrame, stocks: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Each active product's offers, cheapest first, banded none / low / ok by quantity.

    A product has at most one row per pharmacy, so the per-product window is
    bounded by the number of pharmacies.
    """
    p = active_products(products).select(F.col("id").alias("product_id"))
    ph = pharmacies.select(F.col("id").alias("pharmacy_id"), "address", "working_hours")
    rows = stocks.select("product_id", "pharmacy_id", "price", "quantity").join(
        p, "product_id", "left_semi").join(ph, "pharmacy_id")
    q = F.coalesce(F.col("quantity"), F.lit(0))
    band = F.when(q == 0, "none").when(q < 5, "low").otherwise("ok")
    label = (F.when(q == 0, F.lit("Нет"))
             .when(q < 5, F.concat(F.lit("Мало ("), q.cast("string"), F.lit(" уп.)")))
             .otherwise(F.concat(q.cast("string"), F.lit(" уп."))))
    w = Window.partitionBy("product_id").orderBy("price", "pharmacy_id")
    return rows.select("product_id", "pharmacy_id",
                       F.row_number().over(w).cast("int").alias("position"),
                       "address", "working_hours", "price", "quantity",
                       band.alias("band"), label.alias("label"))


def catalog_feed(listing: DataFrame, pharmacies: DataFrame, terms: DataFrame, categories: DataFrame) -> DataFrame:
    """Cards passing both a search term and a category tab, for every (term, tab) pair.

    Search hits and tab hits are each keyed by listing row (id, price pair)
    and joined on that key (NULL-safe for the old price), then to the cards.
    """
    key = ["id", "price", "old_price"]
    hits = catalog_search(listing, terms)
    tabs = category_filter(listing, categories).drop("cat_slug")
    cards = product_cards(listing, pharmacies)

    both = hits.alias("h").join(tabs.alias("t"), (F.col("h.id") == F.col("t.id")) & (F.col("h.price") == F.col("t.price"))
                                & F.col("h.old_price").eqNullSafe(F.col("t.old_price")))
    both = both.select("h.term", "t.category", *[F.col("h." + k).alias(k) for k in key])
    out = both.alias("b").join(cards.alias("c"), (F.col("b.id") == F.col("c.id")) & (F.col("b.price") == F.col("c.price"))
                               & F.col("b.old_price").eqNullSafe(F.col("c.old_price")))
    return out.select("b.term", "b.category", *[F.col("c." + c) for c in cards.columns])


def derive_analogs(products: DataFrame, prices: DataFrame, per_product: int = 3) -> DataFrame:
    """Substitutes of each active product: other active products with the same active ingredient.

    Rows follow the shop's analogs table: product_id, analog_name,
    analog_price, economy_percent (the rounded saving against the product's
    own price, stored) and sort_order (cheapest first).  Only the
    ``per_product + 1`` cheapest products of each ingredient can be chosen, so
    that short list is taken per ingredient with a window group limit and
    joined back: no pairs within an ingredient are ever formed beyond it.
    """
    low = prices.groupBy("product_id").agg(F.min("price").alias("min_price"))
    act = (active_products(products).filter(F.coalesce(trim_ws("inn"), F.lit("")) != "")
           .select("id", "name", ci("inn").alias("inn_key")).join(low.withColumnRenamed("product_id", "id"), "id", "left"))
    w = Window.partitionBy("inn_key").orderBy(F.col("min_price").asc_nulls_last(), F.col("id"))
    top = (act.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= per_product + 1)
           .select("inn_key", F.col("id").alias("analog_id"), F.col("name").alias("analog_name"),
                   F.col("min_price").alias("analog_price"), "_rank"))
    pairs = act.select(F.col("id").alias("product_id"), "inn_key", F.col("min_price").alias("own_price")) \
        .join(top, "inn_key").filter(F.col("product_id") != F.col("analog_id"))
    w2 = Window.partitionBy("product_id").orderBy("_rank")
    pairs = pairs.withColumn("sort_order", F.row_number().over(w2)).filter(F.col("sort_order") <= per_product)
    saving = F.round(F.try_divide((F.col("own_price") - F.col("analog_price")) * 100, F.col("own_price")), 0)
    return pairs.select("product_id", "analog_id", "analog_name", "analog_price",
                        saving.cast("int").alias("economy_percent"), F.col("sort_order").cast("int"))


def product_analogs(products: DataFrame, analogs: DataFrame) -> DataFrame:
    """Analogs block of each active product's page, in display order.

    The stored saving is shown only when it is neither NULL nor zero.
    """
    p = active_products(products).select(F.col("id").alias("product_id"))
    rows = analogs.join(p, "product_id", "left_semi")
    w = Window.partitionBy("product_id").orderBy(F.col("sort_order"), F.col("analog_name"))
    return rows.select("product_id", F.row_number().over(w).cast("int").alias("position"), "analog_name",
                       "analog_price", "economy_percent",
                       F.nullif(F.col("economy_percent"), F.lit(0)).alias("saving_shown"))


def product_pages(products: DataFrame, prices: DataFrame, stocks: DataFrame, pharmacies: DataFrame,
                  analogs: DataFrame) -> DataFrame:
    """One JSON document per active product: detail, availability offers and analogs.

    Offers (at most one per pharmacy) and analogs (a few) are gathered per
    product; the detail row is one per product.
    """
    req = active_products(products).select(F.col("id").alias("request_id"), "slug")
    detail = product_detail(products, prices, stocks, req).drop("request_id")
    offers = product_availability(products, stocks, pharmacies).groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "pharmacy_id", "address", "working_hours", "price",
                                             "quantity", "band", "label"))).alias("offers"))
    block = product_analogs(products, analogs).groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "analog_name", "analog_price", "saving_shown"))).alias("analogs"))
    j = (detail.join(offers.withColumnRenamed("product_id", "id"), "id", "left")
         .join(block.withColumnRenamed("product_id", "id"), "id", "left"))
    doc = F.to_json(F.struct(
        F.lit(True).alias("success"),
        F.struct("id", "slug", "name", "price", "old_price", "total_stock").alias("product"),
        F.coalesce("offers", F.array()).alias("offers"), F.coalesce("analogs", F.array()).alias("analogs")),
        JSON_OPTIONS)
    return j.select("id", "slug", doc.alias("doc"))
