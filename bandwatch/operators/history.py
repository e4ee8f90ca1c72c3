"""The stored history as clean series: one row per daily key or per ticker and day.

Choosing one of several rows is an aggregation over an ordering struct, with
partial results before the shuffle, so a key or ticker with very many copies
costs no more than others. Per-ticker windows then hold one row per day at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.operators.conform import daily_key
from bandwatch.schemas import SNAPSHOT_COLUMNS

#: Which of several rows counts: the greatest by these columns, NULL lowest.
COPY_ORDER = ["inserted_at", "last_updated", *(c for c in SNAPSHOT_COLUMNS if c not in ("inserted_at", "last_updated"))]
#: Equal surplus rows are written out in portions of this many.
PORTION = 1_000_000


def split_copies(snapshots: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """The table with one whole row per key, and all surplus rows.

    Both together are exactly the rows given, repeats included. Equal rows are
    counted first, so only different rows of a key meet.
    """
    distinct = snapshots.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    columns = [c for c in COPY_ORDER if c != key]
    kept = distinct.groupBy(key).agg(F.max(F.struct(*columns)).alias("_kept"))
    surplus = distinct.join(kept, key).withColumn(
        "_surplus", F.col("_copies") - F.when(F.struct(*columns).eqNullSafe(F.col("_kept")), 1).otherwise(0)
    ).filter(F.col("_surplus") > 0)
    portions = surplus.withColumn("_portion", F.explode(F.sequence(F.lit(0), F.floor((F.col("_surplus") - 1) / PORTION)))).repartition(key, "_portion")
    rows = F.least(F.lit(PORTION), F.col("_surplus") - F.col("_portion") * PORTION)
    repeated = portions.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), rows)))
    return kept.select(key, "_kept.*").select(*SNAPSHOT_COLUMNS), repeated.select(*SNAPSHOT_COLUMNS)


def daily_series(snapshots: DataFrame) -> DataFrame:
    """One row per ticker and load date, tickers without a name left out."""
    columns = [*(c for c in COPY_ORDER if c not in ("id", "symbol", "inserted_at")), "id"]
    best = F.max(F.struct(*columns)).alias("_row")
    stored = snapshots.filter(F.col("symbol").isNotNull()).groupBy("symbol", "inserted_at").agg(best)
    return stored.select("symbol", "inserted_at", *(F.col(f"_row.{c}") for c in columns))


def missed_days(snapshots: DataFrame) -> DataFrame:
    """Gaps in each ticker's stored days, with how many of the missing days have
    no row of any ticker.

    The load dates are numbered once. A gap of n days between two dates whose
    numbers differ by k then has n - k + 1 days on which nothing was stored, so
    no row per missing day is needed. The numbered dates are the only thing
    broadcast and ordered in one task: one row per calendar day.
    """
    dates = snapshots.select("inserted_at").distinct().withColumn("_number", F.row_number().over(Window.orderBy("inserted_at")))
    days = snapshots.filter(F.col("symbol").isNotNull()).select("symbol", "inserted_at").distinct().join(F.broadcast(dates), "inserted_at")
    series = Window.partitionBy("symbol").orderBy("inserted_at")
    steps = days.select(
        "symbol", "inserted_at", F.lead("inserted_at").over(series).alias("_next"), (F.lead("_number").over(series) - F.col("_number")).alias("_stored")
    )
    missing = F.datediff("_next", "inserted_at") - 1
    return steps.filter(missing > 0).select(
        "symbol", F.date_add("inserted_at", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"),
        missing.alias("days"), (missing - F.col("_stored") + 1).alias("run_missed"),
    )


def filled_days(snapshots: DataFrame, staged: DataFrame) -> DataFrame:
    """Snapshots for days that a ticker's stored series lacks, from landed quotes.

    ``staged`` holds all conformed quotes. A day between a ticker's first and
    last stored day is filled by the latest quote of that day, whenever it was
    landed. Quotes are reduced to one per ticker and day first, and all joins are
    on equal keys. Days whose daily key is already stored elsewhere stay open.
    """
    latest_first = F.struct(
        (-F.unix_micros(F.col("last_updated").cast("timestamp"))).alias("k0"), (-F.col("fetch_seq")).alias("k1"),
        F.col("coin_id").isNull().alias("k2"), F.col("coin_id").alias("k3"), F.col("pos").alias("k4"),
    )
    values = [c for c in SNAPSHOT_COLUMNS if c not in ("id", "symbol", "inserted_at")]
    quotes = staged.groupBy("symbol", F.to_date("last_updated").alias("inserted_at")).agg(F.min_by(F.struct(*values), latest_first).alias("_quote"))
    days = snapshots.filter(F.col("symbol").isNotNull()).select("symbol", "inserted_at")
    series = days.groupBy("symbol").agg(F.min("inserted_at").alias("_first"), F.max("inserted_at").alias("_last"))
    inside = quotes.join(series, "symbol").filter((F.col("_first") < F.col("inserted_at")) & (F.col("inserted_at") < F.col("_last")))
    missing = inside.join(days, ["symbol", "inserted_at"], "left_anti").withColumn("id", daily_key(F.col("symbol"), F.col("inserted_at")))
    return missing.join(snapshots.select("id"), "id", "left_anti").select("id", "symbol", "inserted_at", "_quote.*").select(*SNAPSHOT_COLUMNS)


def change_check(snapshots: DataFrame) -> DataFrame:
    """The provider's 24-hour change beside the change between the stored prices
    of a ticker's day and the day before. Gaps are not bridged."""
    series = Window.partitionBy("symbol").orderBy("inserted_at")
    pairs = daily_series(snapshots).select(
        "symbol", "inserted_at", "current_price", F.lag("current_price").over(series).alias("previous_price"),
        F.lag("inserted_at").over(series).alias("_before"), F.col("price_change_percentage_24h").alias("provider_pct"),
    )
    usable = (F.datediff("inserted_at", "_before") == 1) & F.col("current_price").isNotNull() & (F.col("previous_price") != 0)
    change = (F.col("current_price") - F.col("previous_price")).cast("double")
    return pairs.filter(usable).select(
        "symbol", "inserted_at", "current_price", "previous_price",
        (100 * change / F.col("previous_price").cast("double")).alias("computed_pct"), "provider_pct",
    )


def _last_days(days: int) -> Window:
    """Rows of a ticker whose load date lies within the given number of calendar days."""
    return Window.partitionBy("symbol").orderBy(F.unix_date("inserted_at")).rangeBetween(1 - days, 0)


def _sample_deviation(value: Column, frame) -> Column:
    """Standard deviation from exact sums, so equal values give exactly 0."""
    n, cents = F.count(value).over(frame), (value * 100).cast("decimal(18,0)")
    total, squares = F.sum(cents).over(frame), F.sum(cents * cents).over(frame)
    spread = (squares * n).cast("decimal(38,0)") - (total * total).cast("decimal(38,0)")
    return F.when(n > 1, F.sqrt(spread.cast("double") / (n * (n - 1))) / 100)


def ticker_trends(snapshots: DataFrame) -> DataFrame:
    """Per ticker and day: its price, the average price of 7 calendar days, the
    spread of the daily change over 30, and the highest price so far."""
    price, week = F.col("current_price"), _last_days(7)
    average = F.sum(price).over(week).cast("double") / F.count(price).over(week)
    so_far = Window.partitionBy("symbol").orderBy(F.unix_date("inserted_at")).rowsBetween(Window.unboundedPreceding, 0)
    return daily_series(snapshots).select(
        "symbol", "inserted_at", price, F.when(F.count(price).over(week) > 0, average).alias("avg_price_7d"),
        _sample_deviation(F.col("price_change_percentage_24h"), _last_days(30)).alias("volatility_30d"),
        F.max(price).over(so_far).alias("peak_price"),
    )


def market_index(snapshots: DataFrame, members: int = 10) -> DataFrame:
    """Daily index of the largest coins, 100 on the first date.

    Each date's members are weighted by market cap and followed to the next
    stored date. The index is the running product of the daily ratios, over one
    row per calendar day.
    """
    series = daily_series(snapshots).select("symbol", "inserted_at", "market_cap", "current_price")
    calendar = Window.orderBy("inserted_at")
    dates = series.select("inserted_at").distinct().withColumn("_next", F.lead("inserted_at").over(calendar))
    by_size = Window.partitionBy("inserted_at").orderBy(F.desc("market_cap"), "symbol")
    largest = series.filter((F.col("market_cap") > 0) & (F.col("current_price") > 0)).withColumn("_place", F.row_number().over(by_size)).filter(F.col("_place") <= members)
    before = largest.join(F.broadcast(dates), "inserted_at").select("symbol", F.col("_next").alias("inserted_at"), "market_cap", F.col("current_price").alias("_before"))
    today = series.filter(F.col("current_price") > 0).select("symbol", "inserted_at", "current_price")
    weight = F.col("market_cap").cast("double")
    ratios = before.join(today, ["symbol", "inserted_at"]).groupBy("inserted_at").agg(
        (F.sum(weight * F.col("current_price").cast("double") / F.col("_before").cast("double")) / F.sum(weight)).alias("_ratio"),
        F.count(F.lit(1)).cast("int").alias("used"),
    )
    growth = F.sum(F.ln(F.coalesce("_ratio", F.lit(1.0)))).over(calendar)
    return dates.join(ratios, "inserted_at", "left").select("inserted_at", (100 * F.exp(growth)).alias("index_value"), F.coalesce("used", F.lit(0)).alias("used"))
