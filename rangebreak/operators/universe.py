"""Universe selection: lookback features, per-ticker metrics, the top-n by breakout score, and upserts.

Daily rows hold at most one row per ticker and session, so per-ticker windows and
groups are bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNIVERSE_COLUMNS = ["ticker", "name", "sector", "market_cap", "avg_daily_volume", "avg_dollar_volume", "avg_atr_pct",
                    "avg_spread_pct", "avg_price", "in_top50", "last_updated"]


def traded_days(daily: DataFrame) -> DataFrame:
    """Daily rows that traded at a positive close."""
    return daily.filter((F.col("volume") > 0) & (F.col("close") > 0))


def daily_features(daily: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Per kept row in ``[as_of - months, as_of]``: true range, dollar volume, range % and return.

    Rows are filtered first (positive volume and close), then the previous kept close
    ``pc`` is taken; the true range uses the row's own close when ``pc`` is null.
    """
    start = F.add_months(F.lit(as_of), -months)
    return _features(traded_days(daily).filter((F.col("date") >= start) & (F.col("date") <= F.lit(as_of))))


def _features(kept: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    pc = F.lag("close").over(Window.partitionBy(*by, "ticker").orderBy("date"))
    f = kept.withColumn("pc", pc)
    ref = F.coalesce(F.col("pc"), F.col("close"))
    tr = F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - ref), F.abs(F.col("low") - ref))
    return f.select(
        *by, "ticker", "date", "close", "volume", tr.alias("tr"),
        (F.col("volume") * F.col("close")).alias("dollar_volume"),
        ((F.col("high") - F.col("low")) / F.col("close") * 100.0).alias("range_pct"),
        (F.col("close") / F.col("pc") - 1.0).alias("ret"))


def universe_metrics(features: DataFrame, min_rows: int = 50, approx_median: bool = False,
                     median_accuracy: int = 10000, by: tuple[str, ...] = ()) -> DataFrame:
    """Liquidity and volatility per ticker with at least ``min_rows`` kept rows, and the breakout score
    ``orb_score = avg_dollar_volume / 1e8 * avg_atr_pct`` (``avg_atr_pct = mean TR / mean close * 100``).

    ``approx_median`` swaps the exact median volume for ``percentile_approx``, which keeps a
    bounded sketch per ticker instead of every value.
    """
    median = (F.percentile_approx("volume", 0.5, median_accuracy).cast("double") if approx_median
              else F.median("volume").cast("double"))
    m = features.groupBy(*by, "ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("close").alias("avg_price"), F.min("close").alias("min_price"), F.max("close").alias("max_price"),
        F.max_by("close", "date").alias("last_price"),
        F.avg("volume").alias("avg_volume"), median.alias("median_volume"),
        F.avg("dollar_volume").alias("avg_dollar_volume"),
        F.avg("tr").alias("atr"),
        F.avg("range_pct").alias("avg_range_pct"),
        F.stddev_samp("ret").alias("ret_std"),
        F.max("date").alias("last_date"))
    m = m.filter(F.col("days") >= min_rows)
    m = m.withColumn("avg_atr_pct", F.col("atr") / F.col("avg_price") * 100.0)
    return m.withColumn("orb_score", F.col("avg_dollar_volume") / 1e8 * F.col("avg_atr_pct")).select(
        *by, "ticker", "days", "avg_price", "min_price", "max_price", "last_price", "avg_volume", "median_volume",
        "avg_dollar_volume", "atr", "avg_atr_pct", "avg_range_pct", "ret_std", "last_date", "orb_score")


def _sane(metrics: DataFrame) -> DataFrame:
    return metrics.filter((F.col("avg_price") > 1) & (F.col("avg_volume") > 0) & (F.col("avg_atr_pct") > 0))


def monthly_universes(daily: DataFrame, n: int = 50, months: int = 6) -> DataFrame:
    """The ``n`` best tickers for every calendar month, selected from the ``months`` before it.

    Each selection equals ``universe_top_n`` as of the last day of the month before, so it knows nothing of
    the month it serves. Every daily row is copied to the ``months + 1`` selections it can take part in, and
    all of them are computed in one plan. Returns valid_from and valid_to (first and last day of the
    month), ticker, rank and the metrics.
    """
    first = F.trunc("date", "month")
    served = F.sequence(F.add_months(first, 1), F.add_months(first, months + 1), F.expr("INTERVAL 1 MONTH"))
    rows = traded_days(daily).withColumn("valid_from", F.explode(served))
    rows = rows.filter(F.col("date") >= F.add_months(F.date_sub("valid_from", 1), -months))
    by = ("valid_from",)
    order = Window.partitionBy(*by).orderBy(F.desc("orb_score"), F.asc("ticker"))
    ranked = _sane(universe_metrics(_features(rows, by), by=by)).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= n).select(
        "valid_from", F.last_day("valid_from").alias("valid_to"), "ticker", "rank", "orb_score", "avg_price",
        "avg_volume", "avg_dollar_volume", "avg_atr_pct")


def universe_top_n(metrics: DataFrame, n: int = 50) -> DataFrame:
    """Top ``n`` by score (ties by ticker) among tickers with price > 1 and positive volume and ATR %.

    ``orderBy().limit()`` plans as a distributed top-k; only the ``n`` winners are ranked.
    """
    order = [F.desc("orb_score"), F.asc("ticker")]
    top = _sane(metrics).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "ticker", "rank", "orb_score", "avg_price", "avg_volume", "avg_dollar_volume", "avg_atr_pct")


def universe_upsert(old: DataFrame, top: DataFrame, now: dt.datetime) -> DataFrame:
    """Clear every flag, then upsert the winners with fresh metrics; dropped tickers keep old metrics.

    Unfilled descriptive columns (name, sector, market cap, spread) are carried from the old row.
    """
    o = old.select(*UNIVERSE_COLUMNS).alias("o")
    t = top.select("ticker", F.col("avg_volume").alias("n_vol"), F.col("avg_dollar_volume").alias("n_dv"),
                   F.col("avg_atr_pct").alias("n_atr"), F.col("avg_price").alias("n_price"),
                   F.lit(True).alias("n_win")).alias("t")
    j = o.join(t, "ticker", "full_outer")
    win = F.coalesce(F.col("n_win"), F.lit(False))

    def pick(new: str, old_col: str):
        return F.when(win, F.col(new)).otherwise(F.col("o." + old_col))

    return j.select(
        "ticker", F.col("o.name").alias("name"), F.col("o.sector").alias("sector"),
        F.col("o.market_cap").alias("market_cap"),
        pick("n_vol", "avg_daily_volume").alias("avg_daily_volume"),
        pick("n_dv", "avg_dollar_volume").alias("avg_dollar_volume"),
        pick("n_atr", "avg_atr_pct").alias("avg_atr_pct"),
        F.col("o.avg_spread_pct").alias("avg_spread_pct"),
        pick("n_price", "avg_price").alias("avg_price"),
        win.alias("in_top50"),
        F.when(win, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("o.last_updated")).alias("last_updated"))


def universe_summary(top: DataFrame) -> DataFrame:
    """Count and plain means of price, ATR %, volume and dollar volume over a selection."""
    return top.agg(F.count(F.lit(1)).alias("tickers"), F.avg("avg_price").alias("avg_price"),
                   F.avg("avg_atr_pct").alias("avg_atr_pct"), F.avg("avg_volume").alias("avg_volume"),
                   F.avg("avg_dollar_volume").alias("avg_dollar_volume"))


def universe_listing(universe: DataFrame, selected_only: bool = True) -> DataFrame:
    """The universe by descending dollar volume (nulls last, ties by ticker), with its place from 1."""
    u = universe.filter(F.col("in_top50") == F.lit(True)) if selected_only else universe
    w = Window.orderBy(F.desc_nulls_last("avg_dollar_volume"), F.asc("ticker"))
    return u.select("ticker", "avg_dollar_volume", "avg_daily_volume", "avg_atr_pct", "avg_price", "in_top50",
                    "last_updated").withColumn("pos", F.row_number().over(w))


def universe_scan(daily: DataFrame, selected: DataFrame, start: dt.date | None, end: dt.date | None,
                  traded_only: bool = True) -> DataFrame:
    """Daily rows of the selected tickers within ``[start, end]``; by default only days that traded."""
    d = daily
    if start is not None:
        d = d.filter(F.col("date") >= F.lit(start))
    if end is not None:
        d = d.filter(F.col("date") <= F.lit(end))
    if traded_only:
        d = traded_days(d)
    return d.join(F.broadcast(selected.select("ticker").distinct()), "ticker", "left_semi")


def trading_calendar(daily: DataFrame, selected: DataFrame, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    """Distinct dates on which a selected ticker has a daily row, within optional inclusive bounds."""
    return universe_scan(daily, selected, start, end, traded_only=False).select("date").distinct()
