"""rangebreak: intraday market-data research on Spark.

Loads vendor minute bars idempotently, checks their quality, rolls them up into
daily sessions, selects a liquid and volatile universe, detects opening-range
breakouts over every ticker-day at once, and computes trade tables, risk metrics,
parameter grids and walk-forward studies as composable DataFrame operators.
"""

__version__ = "0.1.0"
