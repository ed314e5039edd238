"""Sizing, money results and trade tables.

Entries and exits never depend on capital, so all bar work stays parallel; only the
compounding of capital across one run's trades is sequential, and it reads one row
per trade, not per bar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangebreak.config import Capital, Costs
from rangebreak.functions.numeric import round_half_even
from rangebreak.operators.signals import side_of


def commission(shares: Column, costs: Costs = Costs()) -> Column:
    """Round-trip commission: per share on both sides with a minimum per side."""
    return F.greatest(shares * F.lit(costs.round_trip_per_share), F.lit(costs.round_trip_min))


def fixed_risk_size(trades: DataFrame, budget: float = 100.0) -> DataFrame:
    """``shares = max(1, floor(budget / risk))``, with no cap on notional."""
    return trades.withColumn("shares", F.greatest(F.lit(1), F.floor(F.lit(float(budget)) / F.col("risk"))).cast("bigint"))


def trade_pnl(trades: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Adds unrounded pnl_gross, commission and pnl_net from prices, shares and direction."""
    gross = side_of("direction") * (F.col("exit_price") - F.col("entry_price")) * F.col("shares")
    return (trades.withColumn("pnl_gross", gross)
            .withColumn("commission", commission(F.col("shares"), costs))
            .withColumn("pnl_net", F.col("pnl_gross") - F.col("commission")))


LEDGER_FIELDS = [("shares", T.LongType()), ("pnl_gross", T.DoubleType()), ("commission", T.DoubleType()),
                 ("pnl_net", T.DoubleType()), ("capital_after", T.DoubleType())]
#: The largest double that fits a bigint: the most shares one trade can have.
MOST_SHARES = 2**63 - 1024


def compounding_ledger(trades: DataFrame, by: list[str], order: list[str], capital: Capital = Capital(),
                       costs: Costs = Costs(), risk_col: str = "risk") -> DataFrame:
    """Size trades with capital carried from trade to trade within each group ``by``.

    In ``order``: shares = min(max(1, floor(cap * risk_fraction / risk)), max(1, floor(cap * cap_fraction /
    entry))), at most MOST_SHARES, which capital reaches after some thousand winning trades; net = side *
    (exit - entry) * shares - commission; cap += net (unrounded). Needs columns direction, entry_price,
    exit_price and ``risk_col`` (positive).

    Entries and exits never depend on capital, so only this step is sequential. Groups are sorted
    within their partitions and read in batches; from one batch to the next only the current
    capital is kept, so time is linear in the trades and memory doesn't grow with a run.
    """
    ledger_names = {n for n, _ in LEDGER_FIELDS}
    kept = trades.select(*by, *[c for c in trades.columns if c not in ledger_names and c not in by])
    schema = T.StructType([*kept.schema.fields, *[T.StructField(n, t) for n, t in LEDGER_FIELDS]])
    per_share, least = costs.round_trip_per_share, costs.round_trip_min

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, cash = None, 0.0
        for batch in batches:
            rows = []
            columns = [batch.column(c).to_pylist() for c in (*by, "direction", "entry_price", "exit_price", risk_col)]
            for *key, direction, entry, end, risk in zip(*columns, strict=True):
                if key != group:
                    group, cash = key, float(capital.initial)
                shares = min(max(1, math.floor(min(cash * capital.risk_fraction / risk, MOST_SHARES))),
                             max(1, math.floor(min(cash * capital.notional_cap / entry, MOST_SHARES))))
                gross = (1.0 if direction == "LONG" else -1.0) * (end - entry) * shares
                fee = max(shares * per_share, least)
                cash += gross - fee
                rows.append((shares, gross, fee, gross - fee, cash))
            added = zip(*rows, strict=True) if rows else [[]] * len(LEDGER_FIELDS)
            kinds = [pa.int64(), *[pa.float64()] * 4]
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c, k) for c, k in zip(added, kinds, strict=True)]],
                                             schema.names)

    return kept.repartition(*by).sortWithinPartitions(*by, *order).mapInArrow(carry, schema)


def number_trades(trades: DataFrame, by: list[str], order: list[str], name: str = "trade_id") -> DataFrame:
    """Number trades 1, 2, ... within each group ``by`` in ``order``."""
    from pyspark.sql import Window
    w = Window.partitionBy(*by).orderBy(*order)
    return trades.withColumn(name, F.row_number().over(w))


def round_money(df: DataFrame, cols: list[str], places: int = 2) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, round_half_even(F.col(c), places))
    return df


def study_trades(setups: DataFrame, costs: Costs = Costs(), budget: float = 100.0, tp_mult: float = 2.0,
                 session=None) -> DataFrame:
    """All-symbol study: every valid ticker-day's first breakout (no cutoff), range stop, ``tp_mult``
    target and fixed money risk. One row per closed trade:
    ticker, date, month, pnl, reason, dir, orb_range, orb_volume (plus the entry, exit and levels).
    """
    from rangebreak.config import Session
    from rangebreak.operators.signals import RangeBracket, resolve_trades, with_bracket, with_entry

    session = session or Session()
    bracketed = with_bracket(with_entry(setups, None, costs), RangeBracket(tp_mult))
    closed = resolve_trades(bracketed, session).filter(F.col("reason_exit").isNotNull())
    sized = trade_pnl(fixed_risk_size(closed, budget), costs)
    return sized.select(
        "ticker", "date", F.date_format("date", "yyyy-MM").alias("month"), F.col("pnl_net").alias("pnl"),
        F.col("reason_exit").alias("reason"), F.col("direction").alias("dir"),
        (F.col("orb_high") - F.col("orb_low")).alias("orb_range"), "orb_volume",
        "entry_time", "entry_price", "exit_time", "exit_price", "risk", "stop", "target", "shares")
