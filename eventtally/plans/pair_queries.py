"""Pair-sum queries over a data folder holding ``int_arrays.parquet`` (target 3 unless stated)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventtally.operators import pairs
from eventtally.sources.tables import INT_ARRAYS, read_table


def _arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INT_ARRAYS, ["array_id", "vals"])


def pair_sum_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position pairs i < j adding up to 3, with positions and values."""
    return pairs.pair_sum_matches(_arrays(spark, data_dir), 3, pairs.UNIQUE)


def pair_sum_matches_interior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered position pairs with an interior second position adding up to 3."""
    return pairs.pair_sum_matches(_arrays(spark, data_dir), 3, pairs.INTERIOR)


def pair_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of position pairs i < j adding up to 3 per array."""
    return pairs.pair_sum_count(_arrays(spark, data_dir), 3, pairs.UNIQUE)


def pair_sum_count_interior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of interior-bound ordered pairs adding up to 3 per array."""
    return pairs.pair_sum_count(_arrays(spark, data_dir), 3, pairs.INTERIOR)


def pair_sum_count_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts per array for every target from -10 to 10."""
    return pairs.pair_sum_count_by_target(_arrays(spark, data_dir), range(-10, 11))
