"""Column-level helpers shared by the operators (all JVM-side expressions)."""

from rangebreak.functions.numeric import round_half_even, safe_ratio
from rangebreak.functions.timecols import epoch_ms_to_utc, local_date, local_minute, local_time

__all__ = ["epoch_ms_to_utc", "local_date", "local_minute", "local_time", "round_half_even", "safe_ratio"]
