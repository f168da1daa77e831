"""Formulas as Spark column expressions.

Each is a plain built-in expression, so it stays inside whole-stage codegen and
is the same in batch and in streaming plans. Undefined values are NULL, never
NaN or an error: divisions go through ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar day of a timestamp; the session time zone is UTC."""
    return F.to_date(_col(ts))


def simple_return(price: ColumnOrName, previous: ColumnOrName) -> Column:
    """(price - previous) / previous; NULL when either is NULL or previous is 0."""
    p, q = _col(price), _col(previous)
    return F.when(q != 0, F.try_divide(p - q, q))


def bands(mean: ColumnOrName, stddev: ColumnOrName, k: float = 2.0) -> tuple[Column, Column]:
    """Upper and lower Bollinger band: mean plus and minus k standard deviations."""
    m, s = _col(mean), _col(stddev)
    return m + F.lit(float(k)) * s, m - F.lit(float(k)) * s


def rsi_from_means(mean_gain: ColumnOrName, mean_loss: ColumnOrName) -> Column:
    """100 - 100 / (1 + gain / loss), and 100 when the mean loss is 0."""
    g, lo = _col(mean_gain), _col(mean_loss)
    return F.when(lo == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.try_divide(F.lit(100.0), F.lit(1.0) + F.try_divide(g, lo)))


def trend_label(last: ColumnOrName, mean: ColumnOrName) -> Column:
    """`Increasing` if the last value is above the mean, `Decreasing` if below, else `Steady`."""
    last_c, mean_c = _col(last), _col(mean)
    return (
        F.when(last_c > mean_c, F.lit("Increasing"))
        .when(last_c < mean_c, F.lit("Decreasing"))
        .otherwise(F.lit("Steady"))
    )


def guarded_correlation(n: ColumnOrName, sxx: ColumnOrName, syy: ColumnOrName, sxy: ColumnOrName) -> Column:
    """Pearson correlation from co-moment sums; NULL below two points or for a constant series.

    The sums are those of ``regr_sxx``, ``regr_syy`` and ``regr_sxy``, which are
    exactly 0 for a constant series, so the guard is exact. The result is clamped
    to [-1, 1] against rounding.
    """
    n_c, xx, yy, xy = _col(n), _col(sxx), _col(syy), _col(sxy)
    r = F.try_divide(xy, F.sqrt(xx * yy))
    return F.when((n_c >= 2) & (xx > 0) & (yy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pattern_label(open_: ColumnOrName, high: ColumnOrName, low: ColumnOrName, close: ColumnOrName, shadow_ratio: float = 5.0) -> Column:
    """`Hammer`, `Shooting Star` or the text `None` for one candle.

    body = |close - open|, lower shadow = least(open, close) - low, upper shadow =
    high - greatest(open, close). A hammer has a lower shadow of at least
    ``shadow_ratio`` bodies (and at least two), with an upper shadow no longer than
    the body; a shooting star mirrors it. Hammer is tested first, so a flat candle
    is a hammer. Any NULL price gives `None`.
    """
    o, h, lo, c = _col(open_), _col(high), _col(low), _col(close)
    body = F.abs(c - o)
    lower = F.least(o, c) - lo
    upper = h - F.greatest(o, c)
    ratio = F.lit(float(shadow_ratio))
    hammer = (body <= lower / 2) & (lower >= ratio * body) & (upper <= body)
    star = (body <= upper / 2) & (upper >= ratio * body) & (lower <= body)
    return F.when(hammer, F.lit("Hammer")).when(star, F.lit("Shooting Star")).otherwise(F.lit("None"))


# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999 UTC, the range a timestamp holds.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def millis_to_timestamp(ms: ColumnOrName) -> Column:
    """Epoch milliseconds as a timestamp; NULL outside the years 1 to 9999 instead of an overflow error."""
    c = _col(ms)
    return F.when(c.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(c))
