"""Parameters of the session, the strategy, costs and capital.

All operators take these as arguments, so one plan can serve another market or
another set of rules without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Session:
    """Exchange session in local minutes of day (hour * 60 + minute)."""

    tz: str = "America/New_York"
    open_m: int = 570  # 09:30, start of the regular session and of the opening range
    range_end_m: int = 600  # 10:00, first minute after the opening range
    close_m: int = 960  # 16:00, end of the regular session (exclusive)
    cutoff_m: int = 870  # 14:30, last minute (exclusive) at which an entry may signal
    eod_m: int = 955  # 15:55, the bar whose close ends a trade still open


@dataclass(frozen=True)
class SetupRules:
    """When a ticker-day counts as a valid breakout setup."""

    min_day_bars: int = 30
    min_range_bars: int = 5
    min_width: float = 0.01


@dataclass(frozen=True)
class Costs:
    """Per-share commission with a minimum per side, and entry slippage as a fraction."""

    commission_per_share: float = 0.005
    commission_min: float = 1.0
    slippage: float = 0.0005

    @property
    def round_trip_per_share(self) -> float:
        return self.commission_per_share * 2

    @property
    def round_trip_min(self) -> float:
        return self.commission_min * 2


@dataclass(frozen=True)
class Capital:
    """Compounding sizing: starting capital, risk per trade and notional cap as fractions."""

    initial: float = 10000.0
    risk_fraction: float = 0.01
    notional_cap: float = 0.95


@dataclass(frozen=True)
class ScoreRules:
    """Trailing breakout score used to pick tickers each day."""

    lookback_days: int = 180
    min_rows: int = 20
    dollar_volume_scale: float = 1e8
    min_close: float = 0.01


# Stop distance in percent of the entry price, and target as a multiple of that risk:
# the 10 x 12 = 120 points of the stop/target parameter grid.
GRID_STOP_PCT = (0.1, 0.2, 0.3, 0.4, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0)
GRID_TARGET_MULT = (0.5, 1.0, 1.5, 2.0, 3.0, 5.0, 8.0, 10.0, 15.0, 20.0, 30.0, 50.0)


@dataclass(frozen=True)
class Strategy:
    """Parameters of one breakout backtest run."""

    sl_pct: float = 0.5
    tp_mult: float = 2.0
    k: int = 1
    close_unclosed: bool = False  # end trades without a touch or a closing bar at the day's last bar
    session: Session = field(default_factory=Session)
    setup: SetupRules = field(default_factory=SetupRules)
    costs: Costs = field(default_factory=Costs)
    capital: Capital = field(default_factory=Capital)
    score: ScoreRules = field(default_factory=ScoreRules)
