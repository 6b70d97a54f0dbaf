"""Storefront and stock views, runnable over a folder of snapshots."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import catalog as ops
from ..sources.publish import publish
from ..sources.tables import load_tables, table_path


def catalog_listing(spark: SparkSession, location: str) -> DataFrame:
    """Storefront catalog with price, old price, total stock and first stocking address."""
    t = load_tables(spark, location)
    return ops.catalog_listing(t.products, t.product_prices, t.pharmacy_stocks, t.pharmacies)


def catalog_discounts(spark: SparkSession, location: str) -> DataFrame:
    """Catalog view with category name and computed discount percent."""
    t = load_tables(spark, location)
    return ops.catalog_discounts(t.products, t.categories, t.product_prices, t.pharmacy_stocks)


def admin_product_list(spark: SparkSession, location: str) -> DataFrame:
    """Admin list of active products with every stored column, price and stock."""
    t = load_tables(spark, location)
    return ops.admin_product_list(t.products, t.product_prices, t.pharmacy_stocks)


def product_cards(spark: SparkSession, location: str) -> DataFrame:
    """Storefront card feed for every catalog row."""
    t = load_tables(spark, location)
    listing = ops.catalog_listing(t.products, t.product_prices, t.pharmacy_stocks, t.pharmacies)
    return ops.product_cards(listing, t.pharmacies)


def related_products(spark: SparkSession, location: str) -> DataFrame:
    """Related-products strip of every active product."""
    t = load_tables(spark, location)
    return ops.related_products(t.products, t.product_prices)


def stock_by_pharmacy(spark: SparkSession, location: str) -> DataFrame:
    """Stock rows of active products at active pharmacies, ranked by name and price."""
    t = load_tables(spark, location)
    return ops.stock_by_pharmacy(t.pharmacy_stocks, t.products, t.pharmacies)


def product_availability(spark: SparkSession, location: str) -> DataFrame:
    """Availability offers on each active product's page."""
    t = load_tables(spark, location)
    return ops.product_availability(t.products, t.pharmacy_stocks, t.pharmacies)


# DuckDB statements of the same results, used by the test suite.  The shop
# collation is approximated by lower-casing, stripping accents and trailing
# spaces; the test tables keep to that approximation's domain.
CATALOG_LISTING_SQL = """
WITH pairs AS (SELECT DISTINCT product_id, price, old_price FROM product_prices),
st AS (
  SELECT s.product_id, sum(s.quantity) AS q,
         first(ph.address ORDER BY rtrim(strip_accents(lower(ph.address)), ' '), ph.address)
           FILTER (WHERE ph.address IS NOT NULL) AS addr
  FROM pharmacy_stocks s LEFT JOIN pharmacies ph ON ph.id = s.pharmacy_id
  GROUP BY s.product_id)
SELECT p.id, p.slug, p.name, p.inn, p.dosage, p.form, p.icon, p.badge_type, p.category_id,
       p.description, p.usage_instructions, p.contraindications,
       coalesce(pr.price, 0)::DECIMAL(10,2) AS price, pr.old_price,
       coalesce(st.q, 0)::BIGINT AS total_stock, st.addr AS pharmacy_address
FROM products p LEFT JOIN pairs pr ON pr.product_id = p.id LEFT JOIN st ON st.product_id = p.id
WHERE p.is_active
"""

CATALOG_DISCOUNTS_SQL = """
WITH pairs AS (SELECT DISTINCT product_id, price, old_price FROM product_prices),
st AS (SELECT product_id, sum(quantity) AS q FROM pharmacy_stocks GROUP BY product_id)
SELECT p.id, p.slug, p.name, p.inn, p.dosage, p.form, p.icon, p.badge_type, c.name AS category_name,
       pr.price AS min_price, pr.old_price,
       CASE WHEN pr.old_price IS NULL OR pr.old_price = 0 THEN NULL
            ELSE round(((pr.old_price * 100 - pr.price * 100) * 100)::BIGINT / (pr.old_price * 100)::BIGINT)::INT
       END AS discount_percent,
       st.q::BIGINT AS total_stock
FROM products p LEFT JOIN categories c ON c.id = p.category_id
LEFT JOIN pairs pr ON pr.product_id = p.id LEFT JOIN st ON st.product_id = p.id
WHERE p.is_active
"""

ADMIN_PRODUCT_LIST_SQL = """
WITH pairs AS (SELECT DISTINCT product_id, price, old_price FROM product_prices),
st AS (SELECT product_id, sum(quantity) AS q FROM pharmacy_stocks GROUP BY product_id)
SELECT p.*, pr.price, pr.old_price, coalesce(st.q, 0)::BIGINT AS total_stock
FROM products p LEFT JOIN pairs pr ON pr.product_id = p.id LEFT JOIN st ON st.product_id = p.id
WHERE p.is_active
"""

RELATED_PRODUCTS_SQL = """
WITH act AS (SELECT id, slug, name FROM products WHERE is_active),
pr AS (SELECT product_id, min(price) AS price FROM product_prices GROUP BY product_id),
pairs AS (
  SELECT a.id AS product_id, b.id AS related_id, b.slug AS related_slug, b.name AS related_name,
         pr.price AS related_price,
         row_number() OVER (PARTITION BY a.id ORDER BY b.id) AS position
  FROM act a JOIN act b ON a.id <> b.id LEFT JOIN pr ON pr.product_id = b.id)
SELECT product_id, position::INT AS position, related_id, related_slug, related_name, related_price
FROM pairs WHERE position <= 4
"""

STOCK_BY_PHARMACY_SQL = """
SELECT s.product_id, s.pharmacy_id, p.name AS product_name, p.slug AS product_slug,
       ph.address AS pharmacy_address, ph.working_hours, s.price, s.quantity, s.last_updated,
       row_number() OVER (ORDER BY rtrim(strip_accents(lower(p.name)), ' '), s.price,
                          s.product_id, s.pharmacy_id) AS position
FROM pharmacy_stocks s JOIN products p ON p.id = s.product_id AND p.is_active
JOIN pharmacies ph ON ph.id = s.pharmacy_id AND ph.is_active
"""

PRODUCT_AVAILABILITY_SQL = """
SELECT s.product_id, s.pharmacy_id,
       row_number() OVER (PARTITION BY s.product_id ORDER BY s.price, s.pharmacy_id)::INT AS position,
       ph.address, ph.working_hours, s.price, s.quantity,
       CASE WHEN coalesce(s.quantity, 0) = 0 THEN 'none' WHEN coalesce(s.quantity, 0) < 5 THEN 'low'
            ELSE 'ok' END AS band,
       CASE WHEN coalesce(s.quantity, 0) = 0 THEN 'Нет'
            WHEN coalesce(s.quantity, 0) < 5 THEN 'Мало (' || coalesce(s.quantity, 0) || ' уп.)'
            ELSE coalesce(s.quantity, 0) || ' уп.' END AS label
FROM pharmacy_stocks s JOIN products p ON p.id = s.product_id AND p.is_active
JOIN pharmacies ph ON ph.id = s.pharmacy_id
"""


def _analogs(spark: SparkSession, location: str, t) -> DataFrame:
    """The analogs table when the snapshots hold one, else substitutes derived from active ingredients."""
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("product_id", T.LongType()),
                           T.StructField("analog_name", T.StringType()),
                           T.StructField("analog_price", T.DecimalType(10, 2)),
                           T.StructField("economy_percent", T.IntegerType()),
                           T.StructField("sort_order", T.IntegerType())])
    try:
        return spark.read.schema(schema).parquet(table_path(location, "analogs"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return ops.derive_analogs(t.products, t.product_prices)


def product_analogs(spark: SparkSession, location: str) -> DataFrame:
    """Analogs block of every active product's page."""
    t = load_tables(spark, location)
    return ops.product_analogs(t.products, _analogs(spark, location, t))


def product_page_build(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """One page document per active product, published per slug."""
    t = load_tables(spark, location)
    pages = ops.product_pages(t.products, t.product_prices, t.pharmacy_stocks, t.pharmacies,
                              _analogs(spark, location, t))
    return publish(spark, "product_page_build", {"pages": pages}, out_dir)["pages"]


def catalog_feed_build(spark: SparkSession, location: str, terms: list[str], categories: list[str],
                       out_dir: str | None = None) -> DataFrame:
    """Listing, search, tabs and cards for every (term, tab) pair, published to a new dated folder."""
    t = load_tables(spark, location)
    listing = ops.catalog_listing(t.products, t.product_prices, t.pharmacy_stocks, t.pharmacies)
    term_df = spark.createDataFrame([(x,) for x in terms], "term string")
    cat_df = spark.createDataFrame([(x,) for x in categories], "category string")
    feed = ops.catalog_feed(listing, t.pharmacies, term_df, cat_df)
    return publish(spark, "catalog_feed_build", {"feed": feed}, out_dir)["feed"]
