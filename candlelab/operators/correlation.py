"""Correlation of daily mean closes between pairs, by month and by quarter.

All couples of a month are computed together as matrix products, block by
block. Pairs are hashed into ``blocks`` blocks; each daily row is sent to the
``blocks`` block-couples that contain its block, and one task per month and
block-couple receives at most 31 days of two blocks of pairs. There NumPy
computes every couple's co-moments over the dates both pairs have, with
masked matrix products on column-centred values. The shuffle carries
``pairs x days x blocks`` rows instead of one row per couple and day, and
each couple is emitted once per month, as the result row itself.

A correlation is defined when the couple has at least two common dates and
neither series is constant over them. Constancy is decided exactly, on
integer codes of each pair's distinct values, so a flat series never yields
a rounding-noise correlation.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelab.functions import guarded_correlation

# The per-block function runs in Python workers; ship this module's code with the
# task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The pairs the historical batch jobs correlate, in the order that names couples.
BATCH_PAIRS = ["BTC-USDT", "ETH-USDT", "BNB-USDT", "ADA-USDT", "XRP-USDT"]

CORRELATION_SCHEMA = "year int, month int, pair_id1 string, pair_id2 string, correlation double"


def price_matrix(daily: DataFrame, pairs: Sequence[str]) -> DataFrame:
    """Mean close with one row per date and one column per pair; NULL where a pair has no row."""
    return daily.where(F.col("pair_id").isin(list(pairs))).groupBy("date").pivot("pair_id", list(pairs)).agg(
        F.first("daily_average")
    )


def listed_correlation(daily: DataFrame, pairs: Sequence[str]) -> DataFrame:
    """Monthly correlation of a short list of pairs, from one aggregate over the price matrix.

    Every couple adds four sums to that aggregate, so the plan suits up to about ten pairs.
    """
    dated = price_matrix(daily, pairs).withColumn("year", F.year("date")).withColumn("month", F.month("date"))

    def couple(a: str, b: str):
        x, y = F.col(f"`{a}`"), F.col(f"`{b}`")
        r = guarded_correlation(F.regr_count(y, x), F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x))
        return F.struct(F.lit(a).alias("pair_id1"), F.lit(b).alias("pair_id2"), r.alias("correlation"))

    months = dated.groupBy("year", "month").agg(F.array(*[couple(a, b) for a, b in combinations(pairs, 2)]).alias("couples"))
    return months.select("year", "month", F.inline("couples")).where(F.col("correlation").isNotNull())


def _moments(x: np.ndarray, m: np.ndarray, codes: np.ndarray, y: np.ndarray, my: np.ndarray, ycodes: np.ndarray):
    """Correlation of every column of x with every column of y over the dates both have.

    x, y: days x pairs, column-centred, 0 where missing; m, my: 0/1 integer
    masks; codes, ycodes: integer codes of each column's distinct values (0
    where missing). Returns the clipped correlations and where they are defined.
    """
    mf, myf = m.astype("float64"), my.astype("float64")
    n = mf.T @ myf
    sx, sy = x.T @ myf, mf.T @ y
    sxx, syy, sxy = (x * x).T @ myf, mf.T @ (y * y), x.T @ y
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = sxy - sx * sy / n
        vx = sxx - sx * sx / n
        vy = syy - sy * sy / n
        r = cov / np.sqrt(vx * vy)
    # Exact constancy over the common dates: n * sum(c^2) - (sum c)^2 > 0, in integers.
    count = m.T @ my
    cx1, cx2 = codes.T @ my, (codes * codes).T @ my
    cy1, cy2 = m.T @ ycodes, m.T @ (ycodes * ycodes)
    varies_x = count * cx2 - cx1 * cx1 > 0
    varies_y = count * cy2 - cy1 * cy1 > 0
    defined = (count >= 2) & varies_x & varies_y & np.isfinite(r)
    return np.clip(r, -1.0, 1.0), defined


def _block_matrix(wide: pd.DataFrame, cols: list[str]):
    vals = wide[cols].to_numpy(dtype="float64")
    present = ~np.isnan(vals)
    centred = np.where(present, vals - np.nanmean(vals, axis=0), 0.0)
    codes = np.zeros(vals.shape, dtype="int64")
    for j in range(vals.shape[1]):
        col = vals[present[:, j], j]
        if col.size:
            codes[present[:, j], j] = np.unique(col, return_inverse=True)[1] + 1
    return centred, present.astype("int64"), codes


def _correlate_block(pdf: pd.DataFrame) -> pd.DataFrame:
    year, month = int(pdf["year"].iloc[0]), int(pdf["month"].iloc[0])
    lo, hi = int(pdf["b_lo"].iloc[0]), int(pdf["b_hi"].iloc[0])
    rank = dict(zip(pdf["pair_id"], pdf["rank"]))
    block = dict(zip(pdf["pair_id"], pdf["block"]))
    wide = pdf.pivot(index="date", columns="pair_id", values="x")
    left = sorted(p for p in wide.columns if block[p] == lo)
    right = sorted(p for p in wide.columns if block[p] == hi)
    if not left or not right:
        return pd.DataFrame(columns=["year", "month", "pair_id1", "pair_id2", "correlation"])
    x, mx, cx = _block_matrix(wide, left)
    y, my, cy = _block_matrix(wide, right)
    r, defined = _moments(x, mx, cx, y, my, cy)
    left_rank = np.array([rank[p] for p in left], dtype=object)[:, None]
    right_rank = np.array([rank[q] for q in right], dtype=object)[None, :]
    first = left_rank < right_rank
    # Within one block each couple is taken once, in rank order; across blocks every couple is new.
    keep = defined & (first if lo == hi else (left_rank != right_rank))
    i, j = np.nonzero(keep)
    a, b = np.array(left, dtype=object)[i], np.array(right, dtype=object)[j]
    swap = ~first[i, j]
    return pd.DataFrame(
        {
            "year": year,
            "month": month,
            "pair_id1": np.where(swap, b, a),
            "pair_id2": np.where(swap, a, b),
            "correlation": r[i, j],
        }
    )


def block_count(n_pairs: int, per_block: int = 1000) -> int:
    """Blocks in which a month's pairs are compared, so that two of them hold at most about a million couples."""
    return max(1, -(-n_pairs // per_block))


def monthly_correlation(daily: DataFrame, pairs: Sequence[str] | None = None, blocks: int = 4) -> DataFrame:
    """Pearson correlation of daily mean closes for each couple of pairs and calendar month.

    With ``pairs``, only those are used and a couple is named in list order;
    without, every pair present is used and a couple is named in byte order.
    Rows appear only where the correlation is defined.

    ``blocks`` splits each month's pairs into that many hash blocks; one task
    handles a month and a couple of blocks. Raise it with the number of pairs,
    so a task's couples stay in the low millions.
    """
    rows = daily.select("pair_id", "date", F.col("daily_average").alias("x")).where(F.col("x").isNotNull())
    if pairs is not None:
        rows = rows.where(F.col("pair_id").isin(list(pairs)))
        rank = F.format_string("%09d", F.array_position(F.array(*[F.lit(p) for p in pairs]), F.col("pair_id")))
    else:
        rank = F.col("pair_id")
    block = F.pmod(F.xxhash64("pair_id"), F.lit(int(blocks))).cast("int")
    rows = rows.select(
        "pair_id",
        "date",
        "x",
        rank.alias("rank"),
        block.alias("block"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.explode(F.sequence(F.lit(0), F.lit(int(blocks) - 1))).alias("_other"),
    )
    rows = rows.select(
        "*", F.least("block", "_other").alias("b_lo"), F.greatest("block", "_other").alias("b_hi")
    ).drop("_other")
    return rows.groupBy("year", "month", "b_lo", "b_hi").applyInPandas(_correlate_block, CORRELATION_SCHEMA)


def quarterly_correlation_change(monthly: DataFrame, after_year: int = 2018) -> DataFrame:
    """Quarter mean of monthly correlations and its change from the couple's previous quarter.

    Years up to ``after_year`` are dropped first; the previous quarter is the
    couple's previous one that has rows (across years, skipping gaps), and the
    first change is 0.
    """
    rows = monthly.where(F.col("year") > after_year).withColumn("quarter", F.ceil(F.col("month") / 3).cast("int"))
    q = rows.groupBy("year", "quarter", "pair_id1", "pair_id2").agg(
        F.avg("correlation").alias("avg_quarter_correlation")
    )
    w = Window.partitionBy("pair_id1", "pair_id2").orderBy("year", "quarter")
    change = F.coalesce(F.col("avg_quarter_correlation") - F.lag("avg_quarter_correlation").over(w), F.lit(0.0))
    return q.select(
        "year", "quarter", "pair_id1", "pair_id2", "avg_quarter_correlation", change.alias("correlation_change")
    )
