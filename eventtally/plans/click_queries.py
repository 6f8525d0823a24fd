"""Click-log and catalog queries over a data folder holding ``click_log.parquet`` and
``product_catalog.parquet``. Each function takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventtally.operators import catalog as cat
from eventtally.operators import clicks as clk
from eventtally.operators import sketches
from eventtally.sources.tables import CLICK_LOG, PRODUCT_CATALOG, read_table

_CLICK_COLUMNS = ("impression_id", "product_id", "click", "date")


def _clicks(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, CLICK_LOG, columns or _CLICK_COLUMNS)


def _catalog(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT_CATALOG, columns or None)


def ctr_checkpoint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checkpoint script: a so-called rate at every thirtieth row of each product."""
    return clk.ctr_checkpoints(_clicks(spark, data_dir, "product_id", "date"))


def top_ctr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest checkpoint rows with their category."""
    return clk.top_checkpoint_rates(
        _clicks(spark, data_dir, "product_id"), _catalog(spark, data_dir, "product_id", "category_id")
    )


def price_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint rows per price tier."""
    return clk.checkpoint_tier_counts(_clicks(spark, data_dir, "product_id"), _catalog(spark, data_dir, "product_id", "price"))


def rates_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint rows joined to every catalog row of their product."""
    return clk.rates_with_category(
        _clicks(spark, data_dir, "product_id", "date"), _catalog(spark, data_dir, "product_id", "category_id", "price")
    )


def ctr_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """True click-through rate per product over blocks of thirty impressions."""
    return clk.ctr_blocks(_clicks(spark, data_dir))


def top_ctr_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest true-rate blocks with their category."""
    return clk.top_ctr_blocks(_clicks(spark, data_dir), _catalog(spark, data_dir, "product_id", "category_id"))


def price_tier_counts_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """True-rate block rows per price tier of the catalog price."""
    return clk.block_tier_counts(_clicks(spark, data_dir, "product_id"), _catalog(spark, data_dir, "product_id", "price"))


def click_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's impressions numbered in date order."""
    return clk.click_row_numbers(_clicks(spark, data_dir))


def forward_thirty_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and true clicks in each impression's forward frame of thirty rows."""
    return clk.forward_row_counts(_clicks(spark, data_dir))


def distinct_dates_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct days and date range per product."""
    return clk.distinct_dates_per_product(_clicks(spark, data_dir, "product_id", "date"))


def product_daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, true clicks and unknown clicks per product and day."""
    return clk.product_daily_clicks(_clicks(spark, data_dir, "product_id", "date", "click"))


def top_products_by_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most true clicks."""
    return clk.top_products_by_clicks(_clicks(spark, data_dir, "product_id", "click"))


def top_ctr_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three products with the highest true rate in each current category."""
    return clk.top_ctr_per_category(
        _clicks(spark, data_dir, "product_id", "click"),
        _catalog(spark, data_dir, "product_id", "category_id", "price", "updated_at"),
    )


def category_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and rate per current category."""
    return clk.category_click_rates(
        _clicks(spark, data_dir, "product_id", "click"),
        _catalog(spark, data_dir, "product_id", "category_id", "price", "updated_at"),
    )


def price_tier_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and rate per price tier of the current price."""
    return clk.price_tier_click_rates(
        _clicks(spark, data_dir, "product_id", "click"),
        _catalog(spark, data_dir, "product_id", "category_id", "price", "updated_at"),
    )


def unmatched_click_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-log products without any catalog row."""
    return clk.unmatched_click_products(_clicks(spark, data_dir, "product_id", "date"), _catalog(spark, data_dir, "product_id"))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row with its price tier."""
    return clk.price_tiers(_catalog(spark, data_dir, "product_id", "price"))


def products_in_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows priced in [5, 10)."""
    return cat.products_in_price_range(_catalog(spark, data_dir, "product_id", "category_id", "price", "updated_at"))


def catalog_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than one catalog row."""
    return cat.catalog_duplicate_products(_catalog(spark, data_dir, "product_id", "price", "updated_at"))


def approx_distinct_products_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products shown per day."""
    return sketches.approx_distinct_products_per_day(_clicks(spark, data_dir, "product_id", "date"))


def approx_top_products_by_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least 1% of impressions, estimated in one pass."""
    return sketches.approx_top_products(_clicks(spark, data_dir, "product_id"))


def sampled_ctr_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate of large products estimated from a 10% sample."""
    return sketches.sampled_ctr_estimate(_clicks(spark, data_dir, "product_id", "click"))


def ctr_checkpoints_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checkpoint rows, computed by the Spark SQL statement."""
    from eventtally.plans.spark_sql import ctr_checkpoints_sql as run

    return run(spark, _clicks(spark, data_dir, "product_id", "date"))


def product_click_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's longest run of successive days with a true click."""
    return clk.click_streaks(_clicks(spark, data_dir, "product_id", "click", "date"))


def catalog_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new price and tier of every later product version."""
    return cat.price_changes(_catalog(spark, data_dir, "product_id", "price", "updated_at"))


def thirty_day_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """True click-through rate per product over the thirty calendar days from each date it was shown."""
    return clk.forward_day_rates(_clicks(spark, data_dir, "product_id", "click", "date"))


def price_change_click_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate of repriced products in the thirty days before and after the change."""
    return clk.price_change_effect(
        _clicks(spark, data_dir, "product_id", "click", "date"), _catalog(spark, data_dir, "product_id", "price", "updated_at")
    )
