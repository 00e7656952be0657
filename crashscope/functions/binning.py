"""Temperature and measure bins.

Three fixed schemes label a temperature directly; the data-driven scheme cuts five-unit bins from a
column's own minimum and is computed with one scalar subquery for the extent, so it stays a single
lazy plan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashscope.functions._cols import col

TOO_HOT = "Above 110 (Too Hot)"

# Six named bands, each (lo, hi] in degrees F, in this order; the first is open below, the last above.
TEMP_BANDS = [
    "Below Freezing (<32°F)",
    "Cold (32-50°F)",
    "Mild (50-68°F)",
    "Warm (68-86°F)",
    "Hot (86-104°F)",
    "Extreme Heat (>104°F)",
]
TEMP_BAND_CUTS = [32, 50, 68, 86, 104]


def _range_label(lo: Column, width: int) -> Column:
    return F.concat(lo.cast("string"), F.lit(" to "), (lo + width).cast("string"))


def temp_range(temperature) -> Column:
    """Fixed ranges: ``Below Zero F``; ``0 to 6``; five-degree ``[lo, lo+5)`` from 6 to 111.

    Everything else, including NULL, is ``Above 110 (Too Hot)``.
    """
    t = col(temperature)
    lo = F.lit(6) + F.floor((t - 6) / 5) * 5
    return (
        F.when(t < 0, F.lit("Below Zero F"))
        .when(t < 6, F.lit("0 to 6"))
        .when(t < 111, _range_label(lo, 5))
        .otherwise(F.lit(TOO_HOT))
    )


def temp_range_five_degree(temperature) -> Column:
    """Five-degree ``[lo, lo+5)`` ranges from -20 to 110; everything else (NULL too) is too hot."""
    t = col(temperature)
    lo = F.lit(-20) + F.floor((t + 20) / 5) * 5
    return F.when((t >= -20) & (t < 110), _range_label(lo, 5)).otherwise(F.lit(TOO_HOT))


def temp_band(temperature) -> Column:
    """One of the six named bands, right-closed (exactly 32 is below freezing); NULL stays NULL."""
    t = col(temperature)
    expr = F.when(t <= TEMP_BAND_CUTS[0], F.lit(TEMP_BANDS[0]))
    for cut, label in zip(TEMP_BAND_CUTS[1:], TEMP_BANDS[1:-1]):
        expr = expr.when(t <= cut, F.lit(label))
    return expr.when(t > TEMP_BAND_CUTS[-1], F.lit(TEMP_BANDS[-1]))


def temp_band_order(band) -> Column:
    """Position (1-6) of a band label, for ordering ties."""
    return F.array_position(F.array(*[F.lit(b) for b in TEMP_BANDS]), col(band)).cast("int")


def equal_width_bin(value, lowest, bins, width: float = 5.0) -> Column:
    """Index ``i`` in 1..bins with ``lowest + w(i-1) < v <= lowest + wi`` in double precision.

    ``lowest`` and ``bins`` are columns (typically scalar subqueries). The first guess
    ``ceil((v - lowest) / w)`` is corrected by one step against the exact edges, so rounding in the
    division never moves a value across an edge. Values equal to ``lowest`` and NULLs get NULL.
    """
    v, m = col(value), col(lowest)
    guess = F.ceil((v - m) / F.lit(width))
    up = F.when(v > m + guess * F.lit(width), guess + 1).otherwise(guess)
    idx = F.when(v <= m + (up - 1) * F.lit(width), up - 1).otherwise(up)
    return F.when((idx >= 1) & (idx <= col(bins)), idx.cast("int"))


def equal_width_label(index, lowest, width: float = 5.0) -> Column:
    """Label ``(a, b]`` of bin ``index``, both ends printed with one decimal, e.g. ``(71.0, 76.0]``."""
    i, m = col(index), col(lowest)
    return F.format_string(
        "(%.1f, %.1f]", m + (i - 1) * F.lit(width), m + i * F.lit(width)
    )
