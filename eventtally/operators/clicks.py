"""Click-log operators: per-product numbering, checkpoint "rates", true click-through rates over blocks
of impressions, category and price-tier reports.

A click row is ``(impression_id, product_id, click, date, logged_at)``. Rows with a null ``product_id`` are
dropped by every operator here; repeated rows count each time. Within a product, rows are ordered by
``date`` ascending with nulls last, then ``impression_id``.

Scale notes. One product may hold a large share of all rows, and one impression may be logged many times,
so nothing here sorts a large product's rows in one task: numbering collapses copies, splits large products into
buckets of one date and one range of impression ids cut at quantiles (see
:mod:`eventtally.operators.ordinal`), and expands copies again afterwards; the checkpoint reports are derived from
per-product and per-product-day counts, which are partially aggregated on the map side and never need a
sort of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventtally.functions.tiers import price_tier
from eventtally.operators.catalog import current_catalog, price_changes
from eventtally.operators.ordinal import (
    IdSpread,
    dealt_out,
    expand_weighted,
    explode_numbers,
    forward_frame_sums,
    grouped_in_small_tasks,
    id_cuts,
    id_range,
    id_spread,
    large_groups,
    small_tasks,
    with_ordinal,
)
from eventtally.operators.quality import click_quarantine_reason

BLOCK_ROWS = 30
# Most rows a numbering bucket should hold; ids are cut at quantiles of the log to match.
BUCKET_ROWS = 1 << 24
# Most blocks of one product that are ranked at once.
RANKED_BLOCKS = 1 << 16


def _known_products(clicks: DataFrame) -> DataFrame:
    return clicks.where(F.col("product_id").isNotNull())


def click_order() -> list[Column]:
    """The order impressions are numbered in within a product."""
    return [F.col("date").asc_nulls_last(), F.col("impression_id").asc()]


def _click_buckets(cuts: list, large: list | None) -> list[tuple[str, Column]]:
    """Only ``large`` products (None: all) are split, by day (nulls last), then by ranges of impression ids within it."""
    if large == []:
        return []
    split = F.lit(True) if large is None else F.col("product_id").isin(large)
    # Order-preserving and never null.
    days = [("_date", F.when(split, F.coalesce(F.unix_date("date").cast("bigint"), F.lit(1 << 31))).otherwise(0))]
    # Were all rows in one range, its constant key would keep Spark from seeing that the rows are already dealt out.
    return [*days, ("_id_range", F.when(split, id_range("impression_id", cuts)).otherwise(0))] if cuts else days


def click_row_numbers(clicks: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Every click row with a product, numbered 1..n within its product in date order (nulls last), then
    by impression id: ``product_id, row_num, impression_id, date, click``.

    Copies of an impression are collapsed first (counted map-side), the distinct impressions are numbered
    with their copy counts as weights, and the copies are expanded again. Numbering buckets are a
    product or, if it has very many rows, one of its days and a range of impression ids that about ``bucket_rows``
    rows of the log have, so neither a product holding much of the log nor an impression logged very many times is
    sorted in one task. If one impression makes up much of the log, copies are expanded in chunks that are spread over tasks;
    otherwise each task expands those of its buckets."""
    spread = id_spread(_known_products(clicks), "impression_id")
    numbered = numbered_impressions(clicks, bucket_rows, spread)
    expanded = expand_weighted(numbered, "_first", "_copies", "row_num", tasks=small_tasks(clicks), heavy=spread.crowded())
    return expanded.select("product_id", "row_num", "impression_id", "date", "click")


def numbered_impressions(clicks: DataFrame, bucket_rows: int = BUCKET_ROWS, spread: IdSpread | None = None) -> DataFrame:
    """Distinct click rows with a product, with ``_copies`` (how often each was logged) and ``_first``
    (the row number of its first copy in click order); the copies hold ``_first .. _first + _copies - 1``.
    ``spread`` is that of the impression ids, if known."""
    rows = _known_products(clicks).select("product_id", "impression_id", "date", "click")
    cuts = id_cuts(rows, "impression_id", bucket_rows, spread)
    distinct = grouped_in_small_tasks(rows, rows.columns, {"_copies": (F.count(F.lit(1)), F.sum)})
    buckets = _click_buckets(cuts, large_groups(rows, "product_id"))
    return with_ordinal(
        distinct, click_order(), buckets, partition_by=["product_id"], name="_first", weight="_copies", tasks=small_tasks(rows)
    )


def product_click_totals(clicks: DataFrame) -> DataFrame:
    """Per product: ``impressions`` (all rows), ``clicks`` (rows with click true) and the
    ``click_through_rate`` 100 * clicks / impressions as a double."""
    return (
        _known_products(clicks)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("click")).alias("clicks"))
        .withColumn("click_through_rate", _rate("clicks", "impressions"))
    )


def _rate(clicks: str, impressions: str) -> Column:
    return F.lit(100.0) * F.col(clicks) / F.col(impressions)


def ctr_blocks(clicks: DataFrame, size: int = BLOCK_ROWS) -> DataFrame:
    """True click-through rate per product over blocks of ``size`` impressions in click order.

    Block ``b`` holds rows ``size*b + 1 .. size*(b+1)``; the last block may be shorter. ``date`` is the
    latest non-null date in the block; a null click is an impression but not a click. Each numbered
    impression adds the number of its copies that fall in a block to that block, so copies are never
    expanded row by row."""
    numbered = numbered_impressions(clicks).withColumnsRenamed({"_first": "_at"}).drop("impression_id")
    first, copies = F.col("_at"), F.col("_copies")
    spans = explode_numbers(numbered, F.floor((first - 1) / size), F.floor((first + copies - 2) / size), "block")
    low = F.greatest(first, F.col("block") * size + 1)
    high = F.least(first + copies - 1, (F.col("block") + 1) * size)
    inside = high - low + 1
    return (
        dealt_out(spans, small_tasks(clicks), "product_id", "block")
        .groupBy("product_id", "block")
        .agg(
            F.max("date").alias("date"),
            F.sum(inside).cast("bigint").alias("impressions"),
            F.sum(F.when(F.col("click"), inside).otherwise(F.lit(0))).cast("bigint").alias("clicks"),
        )
        .withColumn("click_through_rate", _rate("clicks", "impressions"))
    )


def forward_row_counts(clicks: DataFrame, size: int = BLOCK_ROWS, chunk_rows: int = 100_000) -> DataFrame:
    """For each numbered impression, rows and true clicks in it and the next ``size - 1`` rows of its
    product: ``product_id, row_num, window_rows, window_clicks``."""
    numbered = click_row_numbers(clicks)
    sums = forward_frame_sums(
        numbered,
        "row_num",
        [("window_rows", F.lit(1)), ("window_clicks", F.when(F.col("click"), 1).otherwise(0))],
        size,
        partition_by=["product_id"],
        chunk_rows=chunk_rows,
        tasks=small_tasks(clicks),
    )
    return sums.select(
        "product_id",
        "row_num",
        F.col("window_rows").cast("bigint").alias("window_rows"),
        F.col("window_clicks").cast("bigint").alias("window_clicks"),
    )


def ctr_checkpoints(clicks: DataFrame, size: int = BLOCK_ROWS) -> DataFrame:
    """The checkpoint script as it has always run: for a product with ``n`` rows in click order, one row
    at every row number ``r`` that is a multiple of ``size``, with that row's ``date`` and
    ``click_through_rate`` = 100 * min(size, n - r + 1), the number of rows in its forward frame.

    The click flag does not enter this value, and products with fewer than ``size`` rows give nothing.
    Only the dates of rows ``r`` are needed, so the log is reduced to row counts per product and date;
    a cumulative count over those (at most one row per day per product) says which dates hold which
    checkpoints."""
    per_day = _known_products(clicks).groupBy("product_id", "date").agg(F.count(F.lit(1)).alias("_rows"))
    by_date = Window.partitionBy("product_id").orderBy(F.col("date").asc_nulls_last())
    running = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = per_day.select(
        "product_id",
        "date",
        F.sum("_rows").over(running).alias("_through"),
        F.sum("_rows").over(Window.partitionBy("product_id")).alias("_n"),
        "_rows",
    )
    first = F.floor((F.col("_through") - F.col("_rows")) / size) + 1
    last = F.floor(F.col("_through") / size)
    rate = F.lit(100) * F.least(F.lit(size), F.col("_n") - F.col("_k") * size + 1)
    return explode_numbers(staged, first, last, "_k").select(
        "product_id", "date", rate.cast("bigint").alias("click_through_rate")
    )


def _product_rows(clicks: DataFrame) -> DataFrame:
    return _known_products(clicks).groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))


def top_checkpoint_rates(clicks: DataFrame, catalog: DataFrame, k: int = 3, size: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` highest checkpoint rows after attaching every catalog row of the product, numbered 1..k:
    ``row_num, product_id, click_through_rate, category_id``. Order: rate descending, product ascending,
    category ascending with nulls last.

    A product's checkpoint rates never increase with the row number, so only its first ``k`` checkpoints
    can reach the top ``k``; they are generated from its row count alone."""
    n = F.col("_n")
    firsts = (
        _product_rows(clicks)
        .where(n >= size)
        .select("product_id", n, F.explode(F.sequence(F.lit(1), F.least(F.lit(k), F.floor(n / size)))).alias("_k"))
        .select(
            "product_id",
            (F.lit(100) * F.least(F.lit(size), n - F.col("_k") * size + 1)).cast("bigint").alias("click_through_rate"),
        )
    )
    joined = firsts.join(catalog.select("product_id", "category_id"), "product_id")
    return number_top_rows(
        joined,
        [F.col("click_through_rate").desc(), F.col("product_id").asc(), F.col("category_id").asc_nulls_last()],
        k,
    ).select("row_num", "product_id", "click_through_rate", "category_id")


def number_top_rows(df: DataFrame, order: list[Column], k: int, name: str = "row_num") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k. ``orderBy().limit()`` plans as a top-k in each
    task followed by one merge of at most ``k`` rows per task, so the numbering window sees ``k`` rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_ctr_blocks(clicks: DataFrame, catalog: DataFrame, k: int = 3, size: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` highest true-rate blocks after attaching every catalog row of the product:
    ``row_num, product_id, block, click_through_rate, category_id``.

    A product's best joined rows come from its own ``k`` best blocks, so only those are kept before the
    catalog join. They are picked from ranges of ``RANKED_BLOCKS`` blocks first, then from the best of each
    range, so neither a product with very many blocks nor a log with very many products is ranked in one task."""
    tasks = small_tasks(clicks)

    def best(blocks: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col("click_through_rate").desc(), F.col("block").asc())
        ranked = dealt_out(blocks, tasks, *keys).withColumn("_rank", F.row_number().over(order))
        return ranked.where(F.col("_rank") <= k).drop("_rank")

    ranges = ctr_blocks(clicks, size).withColumn("_range", F.floor(F.col("block") / RANKED_BLOCKS))
    candidates = best(best(ranges, "product_id", "_range"), "product_id")
    joined = candidates.join(catalog.select("product_id", "category_id"), "product_id")
    order = [
        F.col("click_through_rate").desc(),
        F.col("product_id").asc(),
        F.col("block").asc(),
        F.col("category_id").asc_nulls_last(),
    ]
    return number_top_rows(joined, order, k).select(
        "row_num", "product_id", "block", "click_through_rate", "category_id"
    )


def _tier_counts(per_product: DataFrame, catalog: DataFrame, label: str, count: str) -> DataFrame:
    joined = per_product.join(catalog.select("product_id", "price"), "product_id")
    return joined.groupBy(price_tier("price").alias(label)).agg(F.sum("_rows_of_product").cast("bigint").alias(count))


def checkpoint_tier_counts(clicks: DataFrame, catalog: DataFrame, size: int = BLOCK_ROWS) -> DataFrame:
    """Checkpoint rows per price tier of each joined catalog row: ``price`` (tier label), ``cnts``.

    A product with ``n`` rows has ``n div size`` checkpoints, so the log is reduced to one count per
    product before the catalog join."""
    per_product = _product_rows(clicks).select(
        "product_id", F.floor(F.col("_n") / size).cast("bigint").alias("_rows_of_product")
    ).where(F.col("_rows_of_product") > 0)
    return _tier_counts(per_product, catalog, "price", "cnts")


def block_tier_counts(clicks: DataFrame, catalog: DataFrame, size: int = BLOCK_ROWS) -> DataFrame:
    """Block rows per price tier of each joined catalog row; a product with ``n`` rows has
    ``ceil(n / size)`` blocks."""
    per_product = _product_rows(clicks).select(
        "product_id", F.ceil(F.col("_n") / size).cast("bigint").alias("_rows_of_product")
    )
    return _tier_counts(per_product, catalog, "price", "cnts")


def rates_with_category(clicks: DataFrame, catalog: DataFrame, size: int = BLOCK_ROWS) -> DataFrame:
    """Every checkpoint row joined to every catalog row of its product: ``product_id, date,
    click_through_rate, category_id, price``."""
    return ctr_checkpoints(clicks, size).join(
        catalog.select("product_id", "category_id", "price"), "product_id"
    ).select("product_id", "date", "click_through_rate", "category_id", "price")


def distinct_dates_per_product(clicks: DataFrame) -> DataFrame:
    """Per product: all rows, distinct non-null dates, first and last date."""
    per_day = _known_products(clicks).groupBy("product_id", "date").agg(F.count(F.lit(1)).alias("_rows"))
    return per_day.groupBy("product_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count("date").alias("distinct_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def product_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Impressions, true clicks and unknown (null) clicks per product and day."""
    return (
        clicks.where(F.col("product_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("product_id", "date")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            F.count_if(F.col("click")).alias("clicks"),
            F.count_if(F.col("click").isNull()).alias("unknown_clicks"),
        )
    )


def top_products_by_clicks(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most true clicks (ties by product id): ``rank, product_id, clicks,
    impressions``."""
    totals = product_click_totals(clicks)
    return number_top_rows(totals, [F.col("clicks").desc(), F.col("product_id").asc()], k, "rank").select(
        "rank", "product_id", "clicks", "impressions"
    )


def top_ctr_per_category(
    clicks: DataFrame, catalog: DataFrame, k: int = 3, min_impressions: int = 30
) -> DataFrame:
    """The ``k`` products with the highest true click-through rate in each category of their current
    catalog row, among products with at least ``min_impressions`` rows.

    The rank filter lets Spark keep only the top ``k`` per category in each task before the shuffle."""
    totals = product_click_totals(clicks).where(F.col("impressions") >= min_impressions)
    current = current_catalog(catalog).where(F.col("category_id").isNotNull())
    ranked = totals.join(current.select("product_id", "category_id"), "product_id").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("category_id").orderBy(F.col("click_through_rate").desc(), F.col("product_id").asc())
        ),
    )
    return ranked.where(F.col("rank") <= k).select(
        "category_id", F.col("rank").cast("bigint").alias("rank"), "product_id", "impressions", "clicks",
        "click_through_rate",
    )


def _rollup(per_product: DataFrame, key: Column, name: str) -> DataFrame:
    return (
        per_product.groupBy(key.alias(name))
        .agg(F.sum("impressions").cast("bigint").alias("impressions"), F.sum("clicks").cast("bigint").alias("clicks"))
        .withColumn("click_through_rate", _rate("clicks", "impressions"))
    )


def category_click_rates(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Impressions, true clicks and rate per category of the product's current catalog row; products
    without a catalog row or category share the null category."""
    per_product = product_click_totals(clicks).join(current_catalog(catalog), "product_id", "left")
    return _rollup(per_product, F.col("category_id"), "category_id")


def price_tier_click_rates(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Impressions, true clicks and rate per price tier of the product's current price; products without
    a catalog row are left out."""
    per_product = product_click_totals(clicks).join(current_catalog(catalog), "product_id")
    return _rollup(per_product, price_tier("price"), "price_tier")


def unmatched_click_products(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Click-log products with no catalog row: their rows and first and last non-null date."""
    per_product = _known_products(clicks).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return per_product.join(catalog.select("product_id"), "product_id", "left_anti")


def price_tiers(catalog: DataFrame) -> DataFrame:
    """Every catalog row with its price tier: ``product_id, price, price_tier``."""
    return catalog.select("product_id", "price", price_tier("price").alias("price_tier"))


def split_click_log(clicks: DataFrame) -> DataFrame:
    """Every click row with ``outcome`` = ``clean`` or ``quarantined`` and the quarantine ``reason``
    (null for clean rows), ready to be written once, partitioned by outcome."""
    reason = click_quarantine_reason()
    return clicks.select(
        "*",
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("clean")).otherwise(F.lit("quarantined")).alias("outcome"),
    )


def click_streaks(clicks: DataFrame) -> DataFrame:
    """Per product, its longest run of successive days with a true click: ``product_id``, ``streak_days``,
    ``first_day``, ``last_day``. Of equally long runs the earliest counts; products without a click have 0 days.

    Rows are reduced to one per product and click day before anything is sorted, so a product's window holds
    at most as many rows as the log has days."""
    day = F.when(F.col("click"), F.col("date")).alias("day")
    days = clicks.where(F.col("product_id").isNotNull()).select("product_id", day).distinct()
    # Successive days keep the same distance to their row number. The row without a day only shifts it.
    place = F.row_number().over(Window.partitionBy("product_id").orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", place)).groupBy("product_id", "run").agg(
        F.count("day").alias("streak_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    order = F.struct("streak_days", -F.unix_date("first_day"))
    best = runs.groupBy("product_id").agg(F.max_by(F.struct("streak_days", "first_day", "last_day"), order).alias("best"))
    return best.select("product_id", "best.*")


def forward_day_rates(clicks: DataFrame, days: int = 30) -> DataFrame:
    """True click-through rate per product over ``days`` calendar days from each date it was shown: ``product_id``,
    ``date``, ``impressions``, ``clicks``, ``click_through_rate``. Days without an impression still take up a day.

    The frame runs over one row per product and date, so a product that holds much of the log costs no more than the
    log has days."""
    daily = product_daily_clicks(clicks)
    frame = Window.partitionBy("product_id").orderBy(F.unix_date("date")).rangeBetween(0, days - 1)
    return daily.select(
        "product_id", "date", F.sum("impressions").over(frame).alias("impressions"), F.sum("clicks").over(frame).alias("clicks")
    ).withColumn("click_through_rate", _rate("clicks", "impressions"))


def price_change_effect(clicks: DataFrame, catalog: DataFrame, days: int = 30) -> DataFrame:
    """Impressions, true clicks and rate of each repriced product in the ``days`` days before and after its price
    changed; the day of the change is in neither. One row per change, also without impressions, with ``changed_at``,
    ``old_price`` and ``new_price``. Changes whose windows overlap are measured independently.

    The log is reduced to one row per product and date. A change names the dates of its windows, so both sides meet on
    equal product and date, and a product with many changes or dates does not pair all of them."""
    changes = price_changes(catalog).where("old_price != new_price").select("product_id", "changed_at", "old_price", "new_price")
    offsets = F.array(*[F.lit(d) for d in range(-days, days + 1) if d])
    dated = changes.withColumn("_offset", F.explode(offsets)).withColumn("date", F.date_add(F.to_date("changed_at"), F.col("_offset")))
    met = dated.join(product_daily_clicks(clicks), ["product_id", "date"], "left")
    before = F.col("_offset") < 0
    total = lambda value, side: F.coalesce(F.sum(F.when(side, F.col(value))), F.lit(0))
    sums = met.groupBy("product_id", "changed_at").agg(
        F.first("old_price").alias("old_price"),
        F.first("new_price").alias("new_price"),
        *[total(value, side).alias(f"{value}_{name}") for name, side in (("before", before), ("after", ~before)) for value in ("impressions", "clicks")],
    )
    rate = lambda name: F.when(F.col(f"impressions_{name}") > 0, _rate(f"clicks_{name}", f"impressions_{name}")).alias(f"rate_{name}")
    return sums.select(
        "product_id", "changed_at", "old_price", "new_price", "impressions_before", "clicks_before", rate("before"),
        "impressions_after", "clicks_after", rate("after"),
    )


def product_scorecard(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per product of the catalog, the click log or both: whether it is ``in_catalog``, its current category,
    price, name and price tier (null outside the catalog), and its impressions, true clicks and rate.

    Both sides are one row per product before they meet, so versions of a product never multiply its impressions."""
    current = F.max_by(F.struct("category_id", "price", "product_name"), "updated_at").alias("_now")
    products = catalog.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(current)
    joined = products.join(product_click_totals(clicks), "product_id", "full_outer")
    known = F.col("_now").isNotNull()
    return joined.select(
        "product_id",
        known.alias("in_catalog"),
        "_now.*",
        F.when(known, price_tier("_now.price")).alias("price_tier"),
        F.coalesce("impressions", F.lit(0)).alias("impressions"),
        F.coalesce("clicks", F.lit(0)).alias("clicks"),
        "click_through_rate",
    )
