"""Dense row numbering and forward row frames without funnelling rows through one task.

``row_number() OVER (ORDER BY ...)`` with no partition sorts the whole input in a single task, and a window
partitioned by a hot key sorts that key's rows in a single task. Both break at scale. The operators here
split the order into coarse, order-preserving *buckets* whose size has a known bound (a day of minutes,
a product-day, a range of ids), number rows inside each bucket, and add the number of rows in all earlier
buckets. Bucket sizes are counted with a partial aggregation, so the only data one task sees whole is
the small table of bucket counts of one group (a product's days and id ranges; the days of a minute table).
Rows that stand for several identical rows carry a weight and are expanded after numbering.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Merge = Callable[[str], Column]

_COUNT = "_bucket_rows"
_OFFSET = "_bucket_offset"
# Most ranges that ids are cut into.
MOST_RANGES = 4096
# Rows that a task groups by a nearly unique key, or sorts, at once: some 200 MB.
TASK_ROWS = 1 << 19
# Most groups that are told apart by name from the others, as the names travel with every task.
MOST_LARGE = 4096


def small_tasks(df: DataFrame) -> int:
    """How many tasks it takes for each to hold about ``TASK_ROWS`` rows of ``df``."""
    return -(-df.count() // TASK_ROWS)


def dealt_out(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` together in one of ``tasks`` tasks. Where one task would do, Spark is left to
    choose."""
    return df.repartition(tasks, *keys) if tasks > 1 else df


def large_groups(df: DataFrame, key: str) -> list | None:
    """Values of ``key`` that more than ``TASK_ROWS`` / 32 rows share: if each of the others stays whole, tasks still hold
    about equally many rows. None if there are more than ``MOST_LARGE`` such values."""
    large = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > TASK_ROWS // 32)
    found = [row[0] for row in large.select(key).limit(MOST_LARGE + 1).collect()]
    return found if len(found) <= MOST_LARGE else None


def with_ordinal(
    df: DataFrame,
    order_by: Sequence[Column],
    buckets: Sequence[tuple[str, Column]],
    partition_by: Sequence[str] = (),
    name: str = "row_num",
    weight: str | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order_by`` order within each ``partition_by`` group.

    ``buckets`` are ``(name, expression)`` pairs of non-nullable expressions whose ascending order is a
    prefix of ``order_by``: every row of an earlier bucket sorts before every row of a later one. Without buckets, a
    task numbers whole groups. The result equals
    ``row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))``.

    With ``weight`` (a positive count column) each row stands for that many consecutive positions and
    ``name`` is the first of them -- the numbering of the rows the weights were counted from.

    Work per task is bounded by the bucket size for the rows and by the number of buckets of one
    ``partition_by`` group for the offsets: the running sum over bucket counts is the only step that sees
    all buckets of a group, and it sees one small row per bucket. There can be nearly as many buckets as rows, so
    large inputs are spread over ``tasks`` (see :func:`small_tasks`), both the rows and the bucket counts.
    """
    units = F.col(weight) if weight else F.lit(1)
    bucket_names = [b for b, _ in buckets]
    keys = list(partition_by) + bucket_names
    if tasks > 1:  # in fewer tasks than the session's setting, Spark would shuffle the rows once more for the join
        tasks = max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keyed = dealt_out(df.select("*", *[expr.alias(b) for b, expr in buckets]), tasks, *keys)

    within = Window.partitionBy(*keys).orderBy(*order_by)
    if weight:
        place = F.coalesce(F.sum(units).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1
    else:
        place = F.row_number().over(within)
    if not buckets:
        return keyed.withColumn(name, place.cast("bigint"))

    counts = keyed.groupBy(*keys).agg(F.sum(units).cast("bigint").alias(_COUNT))
    earlier = Window.partitionBy(*partition_by).orderBy(*bucket_names).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = dealt_out(counts, tasks, *partition_by).select(*keys, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_OFFSET))

    # The rows are shuffled once, on the bucket keys: the offsets (one row per bucket) are the build side
    # of a shuffled hash join, and the numbering window then reuses the join's partitioning. Bucket keys
    # must be non-nullable expressions so that Catalyst infers no not-null filters from the join.
    return (
        keyed.join(offsets.hint("shuffle_hash"), on=keys, how="inner")
        .withColumn(name, (F.col(_OFFSET) + place).cast("bigint"))
        .drop(*bucket_names, _OFFSET)
    )


def grouped_in_small_tasks(df: DataFrame, keys: Sequence[str], values: dict[str, tuple[Column, Merge]]) -> DataFrame:
    """``df`` grouped by nearly unique ``keys`` in tasks of about ``TASK_ROWS`` rows; ``values`` are
    aggregates and how two of them merge.

    A task that groups the rows of a large file by such keys holds a group for every row of it, and so does one that
    merges many groups. Here a task holds no more than its share, whatever the size of the files. Rows are first grouped
    apart by the part of the input they come from, so copies of one row spread over tasks too."""
    first = [value.alias(name) for name, (value, _) in values.items()]
    tasks = small_tasks(df)
    if tasks < 2:
        return df.groupBy(*keys).agg(*first)
    dealt = df.withColumn("_origin", F.spark_partition_id()).repartition(tasks, *keys, "_origin")
    merged = [merge(name).alias(name) for name, (_, merge) in values.items()]
    return dealt.groupBy(*keys, "_origin").agg(*first).repartition(tasks, *keys).groupBy(*keys).agg(*merged)


class IdSpread(NamedTuple):
    """How the ids of a table are spread: ``MOST_RANGES`` - 1 evenly spaced quantiles, and its rows with and without an id."""

    quantiles: list
    rows: int
    missing: int

    def crowded(self) -> bool:
        """Whether a single id, or having none, may account for more than one in ``MOST_RANGES`` of the rows."""
        repeated = len(set(self.quantiles)) < len(self.quantiles)
        return repeated or self.missing * MOST_RANGES > self.rows + self.missing


def id_spread(rows: DataFrame, column: str) -> IdSpread:
    shares = [i / MOST_RANGES for i in range(1, MOST_RANGES)]
    quantiles, n, missing = rows.agg(
        F.percentile_approx(column, shares), F.count(column), F.count_if(F.col(column).isNull())
    ).first()
    return IdSpread(quantiles or [], n, missing)


def id_cuts(rows: DataFrame, column: str, range_rows: int, spread: IdSpread | None = None) -> list:
    """Ascending ids that cut ``rows`` into ranges of about ``range_rows`` rows each. ``spread`` saves a pass over the rows
    where it is known already.

    The cuts are quantiles, so dense clusters of ids far apart are cut inside and gaps are not. There are fewer than
    ``MOST_RANGES`` of them, whatever the size of the table: they travel with every task. Above ``MOST_RANGES *
    range_rows`` rows the ranges grow."""
    spread = spread or id_spread(rows, column)
    step = max(1, MOST_RANGES * range_rows // max(spread.rows, 1))
    return sorted(set(spread.quantiles[step - 1 :: step]))


def id_range(column: str, cuts: list) -> Column:
    """Number of the range between ``cuts`` (see :func:`id_cuts`) that a row's id lies in: an order-preserving
    bucket for :func:`with_ordinal`, 0 for rows without an id. A cut belongs to the range it starts, so equal ids
    stay together."""
    if not cuts:
        return F.lit(0)

    def halve(low: Column, half: Column) -> Column:
        return F.when(F.get(F.lit(cuts), low + half - 1) <= F.col(column), low + half).otherwise(low)

    halves = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))])
    # Never null, but Spark takes the result of aggregate() for nullable.
    return F.coalesce(F.aggregate(halves, F.lit(0), halve), F.lit(0))


def expand_weighted(
    df: DataFrame, first: str, weight: str, name: str, chunk_rows: int = 1 << 16, tasks: int = 0, heavy: bool = True
) -> DataFrame:
    """Turn each row standing for ``weight`` consecutive positions starting at ``first`` into that many
    rows numbered ``name``. Rows are first cut into chunks of at most ``chunk_rows`` positions and the chunks
    dealt to all tasks, at least ``tasks``, so the copies of a very heavy row are written by many tasks, a chunk at a time.

    Where no row is ``heavy``, rows are expanded in the task that holds them, which saves shuffling them all."""
    keep = [c for c in df.columns if c not in (first, weight)]
    end = F.col(first) + F.col(weight) - 1
    chunks = df.select(*keep, end.alias("_number_high"), F.explode(F.sequence(F.col(first), end, F.lit(chunk_rows).cast("bigint"))).alias("_chunk_low"))
    if heavy:
        tasks = max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        chunks = chunks.repartition(tasks, *keep, "_chunk_low")
    return _chunk_rows(chunks, keep, name, chunk_rows)


def _chunk_rows(chunks: DataFrame, keep: Sequence[str], name: str, chunk_rows: int) -> DataFrame:
    last = F.least("_number_high", F.col("_chunk_low") + chunk_rows - 1)
    return chunks.select(*keep, F.explode(F.sequence("_chunk_low", last)).alias(name))


def explode_numbers(df: DataFrame, first: Column, last: Column, name: str, chunk_rows: int = 1 << 16) -> DataFrame:
    """Repeat each row for every whole number ``name`` from ``first`` to ``last``; rows with ``last < first`` go.

    The numbers are listed a chunk at a time, so a row may stand for billions of them without an array of that size."""
    rows = df.select("*", first.cast("bigint").alias("_number_low"), last.cast("bigint").alias("_number_high")).where("_number_high >= _number_low")
    starts = F.sequence("_number_low", "_number_high", F.lit(chunk_rows).cast("bigint"))
    return _chunk_rows(rows.select(*df.columns, "_number_high", F.explode(starts).alias("_chunk_low")), df.columns, name, chunk_rows)


def forward_frame_sums(
    df: DataFrame,
    ordinal: str,
    values: Sequence[tuple[str, Column]],
    size: int,
    partition_by: Sequence[str] = (),
    chunk_rows: int = 100_000,
    carry: Sequence[str] = (),
    tasks: int = 0,
) -> DataFrame:
    """For each row, sums of ``values`` over it and the next ``size - 1`` rows of its partition.

    ``ordinal`` must be a dense 1-based row number within ``partition_by`` (see :func:`with_ordinal`).
    Rows are cut into chunks of ``chunk_rows`` consecutive ordinals; the first ``size - 1`` rows of each
    chunk are copied into the previous chunk so every frame is complete inside one chunk. Within a chunk
    the frame sum is a difference of running sums -- the running sum ``size - 1`` rows ahead (or the
    chunk total near the end) minus the running sum before the row -- so each row costs a constant
    amount of work instead of a pass over its frame. No chunk has more than ``chunk_rows + size - 1`` rows, and
    the chunks of large inputs are spread over ``tasks``. Output: ``partition_by``, ``ordinal``, the ``carry``
    columns unchanged and one column per value.
    """
    if chunk_rows < size - 1:
        raise ValueError("chunk_rows must be at least size - 1")
    rn = F.col(ordinal)
    home = F.floor((rn - 1) / chunk_rows).cast("bigint")
    # A row belongs to its own chunk; the first size - 1 rows of a chunk also go to the previous one.
    # One explode instead of a union keeps the input a single branch, so it is computed once.
    starts_chunk = ((rn - 1) % chunk_rows < size - 1) & (home > 0)
    targets = F.when(starts_chunk, F.array(home, home - 1)).otherwise(F.array(home))
    placed = df.select(
        *partition_by,
        ordinal,
        *carry,
        *[expr.alias(name) for name, expr in values],
        home.alias("_home"),
        F.explode(targets).alias("_chunk"),
    ).withColumn("_copy", F.col("_chunk") != F.col("_home"))
    placed = dealt_out(placed, tasks, *partition_by, "_chunk")
    chunk = Window.partitionBy(*partition_by, "_chunk")
    ordered = chunk.orderBy(ordinal)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    staged = placed.select(
        *partition_by,
        ordinal,
        *carry,
        "_chunk",
        "_copy",
        *[F.col(name) for name, _ in values],
        *[F.sum(name).over(running).alias(f"_run_{name}") for name, _ in values],
        *[F.sum(name).over(chunk).alias(f"_total_{name}") for name, _ in values],
    )
    return (
        staged.select(
            *partition_by,
            ordinal,
            *carry,
            "_copy",
            *[
                (
                    F.coalesce(F.lead(f"_run_{name}", size - 1).over(ordered), F.col(f"_total_{name}"))
                    - F.col(f"_run_{name}")
                    + F.col(name)
                ).alias(name)
                for name, _ in values
            ],
        )
        .where(~F.col("_copy"))
        .drop("_copy")
    )
