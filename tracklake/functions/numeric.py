"""Rounding of double values the way the metric reports state them.

``round_places`` scales by 10^n, rounds half away from zero and scales back,
all in double arithmetic, so a value is rounded as the double it is (1.005 is
stored just below 1.005 and gives 1.0), not as its shortest decimal spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_places(value, places: int) -> Column:
    """``value`` rounded to ``places`` decimals, half away from zero on the scaled double."""
    col = F.col(value) if isinstance(value, str) else value
    scale = float(10**places)
    scaled = col.cast("double") * scale
    return F.signum(scaled) * F.floor(F.abs(scaled) + 0.5) / scale
