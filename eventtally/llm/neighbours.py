"""Give every row the row that follows it in the order of an id, without sorting all rows in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventtally.llm.tables import unused
from eventtally.operators.ordinal import id_range

#: Most ranges that the ids are cut into. The cuts travel with every task: half a megabyte at this number.
MOST_RANGES = 1 << 16


def with_next(df: DataFrame, key: str, columns: Sequence[str], name: str, range_rows: int = 2000) -> DataFrame:
    """Add the struct ``name``: ``columns`` of the row with the next higher ``key``; the last row gets the first's.

    Ids are cut at quantiles into ranges of about ``range_rows`` rows, so outliers and gaps do not matter. Each
    cut is the id of a row; that row also goes to the range before its own, where it is the next row of the
    last one. Rows without an id come before all others. Equal ids follow each other in any order.
    """
    rows = df.count()
    ranges = min(MOST_RANGES, math.ceil(rows / range_rows))
    shares = [i / ranges for i in range(1, ranges)]
    found = df.agg(F.min(key), F.percentile_approx(key, shares, 10 * max(ranges, 1000)) if shares else F.lit(None)).first()
    lowest, cuts = found[0], sorted(set(found[1] or []) - {found[0]})

    number, wraps, place = (unused(df, c) for c in ("_range", "_wraps", "_place"))
    place_of = lambda at, after: F.struct(at.cast("int").alias("at"), F.lit(after).alias("after"))
    numbered = df.withColumn(number, id_range(key, cuts))
    own, before = place_of(F.col(number), 0), place_of(F.col(number) - 1, 1)
    again = place_of(F.lit(len(cuts)), 2)
    places = F.when(F.col(key) == F.lit(lowest), F.array(own, again)).otherwise(F.array(own))
    if cuts:
        places = F.when(F.col(key).isin(cuts) if len(cuts) < 9 else F.get(F.lit(cuts), F.col(number) - 1) == F.col(key), F.array(own, before)).otherwise(places)
    order = Window.partitionBy(f"{place}.at").orderBy(f"{place}.after", F.col(key).asc_nulls_first())
    return (
        numbered.withColumn(place, F.explode(places))
        .withColumn(name, F.lead(F.struct(*columns)).over(order))
        .where(F.col(f"{place}.after") == 0)
        .drop(number, wraps, place)
    )
