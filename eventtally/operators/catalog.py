"""Product catalog operators: the current version of each product and catalog-quality checks.

The catalog holds one row per product *version*; copies of a version (same ``product_id`` and
``updated_at``) are identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventtally.functions.tiers import price_tier


def current_catalog(catalog: DataFrame) -> DataFrame:
    """One row per product: ``product_id``, ``category_id`` and ``price`` of its latest version.

    Rows tied on ``(product_id, updated_at)`` are copies, so taking each column from a row with the
    latest ``updated_at`` separately yields one consistent version. Each ``max_by`` keeps a primitive
    buffer, so the aggregation stays hash-based and partial on the map side."""
    return catalog.groupBy("product_id").agg(
        F.max_by("category_id", "updated_at").alias("category_id"),
        F.max_by("price", "updated_at").alias("price"),
    )


def catalog_duplicate_products(catalog: DataFrame) -> DataFrame:
    """Products with two or more catalog rows: rows, distinct versions, distinct non-null prices and
    exact repeats (rows minus distinct whole rows).

    Copies of a version are identical, so distinct whole rows are distinct ``(product_id, updated_at)``
    pairs; grouping on those two columns avoids shuffling long product names."""
    versions = catalog.groupBy("product_id", "updated_at").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("price").alias("_price")
    )
    return (
        versions.groupBy("product_id")
        .agg(
            F.sum("_copies").cast("bigint").alias("catalog_rows"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("_price").alias("prices"),
        )
        .where(F.col("catalog_rows") >= 2)
        .select(
            "product_id", "catalog_rows", "versions", "prices",
            (F.col("catalog_rows") - F.col("versions")).alias("exact_repeats"),
        )
    )


def products_in_price_range(catalog: DataFrame, lo: float = 5.0, hi: float = 10.0) -> DataFrame:
    """Catalog rows with ``lo <= price < hi`` (null prices never match); the comparison tiers are cut by."""
    price = F.col("price")
    return catalog.where((price >= F.lit(lo)) & (price < F.lit(hi))).select(
        "product_id", "category_id", "price", "updated_at"
    )


def price_changes(catalog: DataFrame) -> DataFrame:
    """Every product version that follows another one, with the price and tier of both: ``product_id``,
    ``changed_at``, ``old_price``, ``new_price``, ``old_tier``, ``new_tier``. Copies of a version are one; versions
    that keep the price are listed too."""
    versions = catalog.groupBy("product_id", "updated_at").agg(F.first("price").alias("new_price"))
    before = Window.partitionBy("product_id").orderBy("updated_at")
    changes = versions.select(
        "product_id", F.col("updated_at").alias("changed_at"), F.lag("new_price").over(before).alias("old_price"), "new_price",
        F.row_number().over(before).alias("version"),
    )
    return changes.where("version > 1").select(
        "product_id", "changed_at", "old_price", "new_price", price_tier("old_price").alias("old_tier"), price_tier("new_price").alias("new_tier")
    )
