"""Physical plans: no Python UDFs, no cartesian products, and filters that reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from candlelab.plans import historical, live

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInArrow", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        historical.run_build_technical_indicators,
        historical.run_quarterly_correlation_change,
        historical.run_daily_price_matrix,
        historical.run_volume_spike_impact,
        historical.run_daily_market_summary,
        live.run_feed_to_topics_known_only,
        live.run_price_alerts_lookback_5,
        live.run_window_statistics_latest_only,
        live.run_unrouted_feed_symbols,
    ],
)
def test_no_python_or_cartesian_operators(spark, data_root, job):
    if job is live.run_feed_to_topics_known_only:
        from candlelab.plans.inputs import table
        from candlelab.sources.feed import route_candles

        data_dir = f"{data_root}/sf0.001"
        df = route_candles(table(spark, data_dir, "feed_messages"), table(spark, data_dir, "pair_registry"), None)
    else:
        df = job(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert not any(op in text for op in FORBIDDEN)


def test_pair_and_time_filters_reach_the_scan(spark, data_root):
    text = plan_text(historical.run_monthly_pattern_counts(spark, f"{data_root}/sf0.001"))
    scan = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("source_file" in line and "open_time" in line for line in scan)


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(live.run_topic_record_repeats(spark, f"{data_root}/sf0.001"))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("timestamp" not in s for s in schemas)


def test_correlation_plan_does_not_grow_with_pairs(spark, data_root):
    from candlelab.operators import correlation, rollups
    from candlelab.plans.inputs import candles

    daily = rollups.daily_candles(candles(spark, f"{data_root}/sf0.001"))
    few = plan_text(correlation.monthly_correlation(daily, ["BTC-USDT", "ETH-USDT"]))
    many = plan_text(correlation.monthly_correlation(daily, correlation.BATCH_PAIRS))
    assert few.count("Scan parquet") == many.count("Scan parquet")
    assert few.count("Join") == many.count("Join")


def test_stored_minute_table_prunes_pair_and_year_folders(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from candlelab.plans.inputs import candle_rows
    from candlelab.sources.minute_table import load_minute_candles, read_minute_table
    from candlelab.sources.tables import TableStore

    store = TableStore(spark, str(tmp_path))
    load_minute_candles(candle_rows(spark, f"{data_root}/sf0.001"), store)
    stored = read_minute_table(store)
    assert dict(stored.dtypes)["pair_id"] == "string"
    text = plan_text(store.read("minute_candlesticks").where((F.col("pair_id") == "BTC-USDT") & (F.col("year") == 2020)))
    filters = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert any("pair_id" in f and "year" in f for f in filters)
