"""Catalog views against their DuckDB statements and against hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from dispensary.operators import catalog as ops
from dispensary.plans import catalog as plans
from dispensary.sources.schemas import SCHEMAS

from .conftest import assert_same_rows

CHECKED = [
    ("catalog_listing", plans.CATALOG_LISTING_SQL),
    ("catalog_discounts", plans.CATALOG_DISCOUNTS_SQL),
    ("admin_product_list", plans.ADMIN_PRODUCT_LIST_SQL),
    ("related_products", plans.RELATED_PRODUCTS_SQL),
    ("stock_by_pharmacy", plans.STOCK_BY_PHARMACY_SQL),
    ("product_availability", plans.PRODUCT_AVAILABILITY_SQL),
]


@pytest.mark.parametrize("name,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_sql(spark, small_dir, name, sql):
    assert_same_rows(getattr(plans, name)(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,sql", CHECKED[:4], ids=[c[0] for c in CHECKED[:4]])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(plans, name)(spark, odd_dir), odd_dir, sql)


def _df(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def _seed(spark):
    """Three pharmacies whose addresses sort B, A, C and a few products.

    All rows, names and addresses here are made up for the test.
    """
    ts = dt.datetime(2026, 1, 1)
    pharmacies = _df(spark, "pharmacies", [
        (1, "a", "A", "ул. Ленина, 1", None, None, True),
        (2, "b", "B", "пр. Мира, 2", None, None, True),
        (3, "c", "C", "ул. Советская, 3", None, None, False),
    ])
    products = _df(spark, "products", [
        (i, f"p{i}", f"P{i}", None, None, None, None, "otc", 1, None, None, None, None, active,
         ts, ts)
        for i, active in [(1, True), (2, True), (3, None), (4, False), (5, True)]
    ])
    prices = _df(spark, "product_prices", [
        (1, 1, Decimal("3.20"), Decimal("4.10"), ts),
        (2, 2, Decimal("7.00"), Decimal("8.00"), ts),
        (3, 2, Decimal("7.00"), Decimal("8.00"), ts),   # repeated pair: one row
        (4, 5, Decimal("5.00"), Decimal("0.00"), ts),
        (5, 5, Decimal("6.00"), None, ts),              # second pair: a second row
    ])
    stocks = _df(spark, "pharmacy_stocks", [
        (1, 1, 1, Decimal("3.20"), 7, ts), (2, 1, 2, Decimal("3.20"), 3, ts),
        (3, 1, 3, Decimal("3.20"), 12, ts), (4, 2, 1, Decimal("7.00"), 5, ts),
        (5, 5, 3, Decimal("5.00"), None, ts), (6, 5, 99, Decimal("5.00"), 4, ts),
    ])
    return products, prices, stocks, pharmacies


def test_listing_hand_rows(spark):
    products, prices, stocks, pharmacies = _seed(spark)
    rows = {(r.id, r.price, r.old_price): (r.total_stock, r.pharmacy_address)
            for r in ops.catalog_listing(products, prices, stocks, pharmacies).collect()}
    assert rows == {
        (1, Decimal("3.20"), Decimal("4.10")): (22, "пр. Мира, 2"),
        (2, Decimal("7.00"), Decimal("8.00")): (5, "ул. Ленина, 1"),
        (5, Decimal("5.00"), Decimal("0.00")): (4, "ул. Советская, 3"),
        (5, Decimal("6.00"), None): (4, "ул. Советская, 3"),
    }


def test_discounts_round_half_away_and_null_for_zero(spark):
    products, prices, stocks, _ = _seed(spark)
    cats = spark.createDataFrame([], SCHEMAS["categories"])
    rows = {(r.id, r.min_price): r.discount_percent
            for r in ops.catalog_discounts(products, cats, prices, stocks).collect()}
    assert rows[(1, Decimal("3.20"))] == 22
    assert rows[(2, Decimal("7.00"))] == 13
    assert rows[(5, Decimal("5.00"))] is None


def test_search_is_case_insensitive_and_literal(spark):
    # Made-up product names for the test.
    listing = spark.createDataFrame(
        [(1, "Нурофен", "ибупрофен", "таблетки", Decimal("1.00"), None),
         (2, "Ёлка", None, "сироп", Decimal("2.00"), None),
         (3, "50% раствор", "вода", None, Decimal("3.00"), None)],
        "id long, name string, inn string, form string, price decimal(10,2), old_price decimal(10,2)")
    terms = spark.createDataFrame([("ТАБ",), ("  ",), ("ё",), ("е",), ("%",), ("0",)], "term string")
    got = sorted((r.term, r.id) for r in ops.catalog_search(listing, terms).collect())
    assert got == sorted([("ТАБ", 1), ("  ", 1), ("  ", 2), ("  ", 3), ("ё", 2),
                          ("е", 1), ("%", 3), ("0", 3)])


def test_category_filter_partitions_all(spark):
    listing = spark.createDataFrame(
        [(1, 1, Decimal("1.00"), None), (2, None, Decimal("1.00"), None), (3, 9, Decimal("1.00"), None)],
        "id long, category_id long, price decimal(10,2), old_price decimal(10,2)")
    values = ["all", "pain", "antibiotics", "allergy", "vitamins", "gastro", "antiviral", "hygiene", "other"]
    sel = spark.createDataFrame([(v,) for v in values], "category string")
    rows = ops.category_filter(listing, sel).collect()
    by = {}
    for r in rows:
        by.setdefault(r.category, set()).add(r.id)
    assert by == {"all": {1, 2, 3}, "pain": {1}, "other": {2, 3}}


def test_cards_render_prices_and_defaults(spark):
    # Made-up listing rows and pickup address for the test.
    listing = spark.createDataFrame(
        [(1, "s", "n", None, "10 мг", None, None, "rx", 3, Decimal("1234.50"), Decimal("0.00"), 0, None),
         (2, "t", "m", "инн", None, "сироп", "🍋", "weird", None, Decimal("2.00"), None, 1, "")],
        "id long, slug string, name string, inn string, dosage string, form string, icon string, "
        "badge_type string, category_id long, price decimal(10,2), old_price decimal(10,2), "
        "total_stock long, pharmacy_address string")
    ph = spark.createDataFrame([(1, "Главная, 1")], "id long, address string")
    rows = {r.id: r for r in ops.product_cards(listing, ph).collect()}
    assert rows[1].price_text == "1234,50" and rows[1].old_price_text == "0,00"
    assert rows[1].badge_label == "Рецептурный" and rows[1].cat_slug == "allergy"
    assert rows[1].inn_line == "10 мг" and rows[1].icon == "💊" and rows[1].form == ""
    assert rows[1].address == "Главная, 1" and rows[2].address == "Главная, 1"
    assert rows[2].badge_label == "Без рецепта" and rows[2].old_price_text is None
    assert rows[2].inn_line == "инн" and rows[2].cat_slug == "other"
