"""Table snapshots and the incremental minute-table merge."""

from __future__ import annotations

import datetime as dt

import pytest

from candlelab.plans import inputs
from candlelab.sources import feed
from candlelab.sources.minute_table import MINUTE_TABLE, extend_minute_table, load_minute_candles, merge_into_minute_table
from candlelab.sources.tables import TableStore
from tests.conftest import sorted_rows, utc
from tests.helpers import candle_rows


def test_replace_keeps_previous_snapshot_readable_until_done(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace(spark.range(3), "t", run_id="001")
    assert store.read("t").count() == 3
    with pytest.raises(Exception):
        # A run that fails while computing writes nothing readers can see.
        store.write(spark.range(5).selectExpr("assert_true(id < 2) AS x"), "t", run_id="002")
    assert store.read("t").count() == 3
    store.replace(spark.range(4), "t", run_id="003")
    assert store.read("t").count() == 4


def test_merge_upserts_and_is_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    t = utc(2024, 1, 1, 0, 0)
    first = candle_rows(spark, [(t, 1.0, 1.0, 1.0, 1.0, 1.0), (t + dt.timedelta(minutes=1), 2.0, 2.0, 2.0, 2.0, 1.0)])
    second = candle_rows(
        spark,
        [
            (t + dt.timedelta(minutes=1), 3.0, 3.0, 3.0, 3.0, 1.0),
            (t + dt.timedelta(minutes=2), 4.0, 4.0, 4.0, 4.0, 1.0),
            (t + dt.timedelta(minutes=2), 4.0, 4.0, 4.0, 4.0, 1.0),
        ],
    )
    load_minute_candles(first, store)
    once = sorted((r.open_time, r.close) for r in merge_into_minute_table(second, store).collect())
    assert [c for _, c in once] == [1.0, 3.0, 4.0]
    twice = sorted((r.open_time, r.close) for r in merge_into_minute_table(second, store).collect())
    assert twice == once
    assert len(store.snapshots(MINUTE_TABLE)) == 3


def test_register_views_for_sql(spark, tmp_path):
    from candlelab.sources.tables import register_views

    store = TableStore(spark, str(tmp_path))
    store.replace(spark.createDataFrame([("BTC-USDT", 1.0)], "pair_id string, daily_close double"), "daily_candlesticks")
    assert register_views(store) == ["daily_candlesticks"]
    assert spark.sql("SELECT count(*) AS n FROM daily_candlesticks").collect()[0].n == 1


def test_batch_refresh_replaces_tables(spark, data_root, tmp_path):
    from candlelab.plans.historical import refresh_tables, table_sizes
    from candlelab.plans.inputs import candle_rows

    store = TableStore(spark, str(tmp_path))
    raw = candle_rows(spark, f"{data_root}/sf0.001")
    first = {r.table_name: r.row_count for r in table_sizes(refresh_tables(raw, store)).collect()}
    second = {r.table_name: r.row_count for r in table_sizes(refresh_tables(raw, store)).collect()}
    assert first == second and len(first) == 5 and first["minute_candlesticks"] > 0
    assert all(store.read(name).count() == n for name, n in second.items())
    assert all(len(store.snapshots(name)) == 2 for name in second)


def test_refresh_registers_sql_views(spark, data_root, tmp_path):
    from candlelab.plans.historical import refresh_tables
    from candlelab.plans.inputs import candle_rows

    refresh_tables(candle_rows(spark, f"{data_root}/sf0.001"), TableStore(spark, str(tmp_path)))
    n = spark.sql("SELECT count(*) AS n FROM daily_candlesticks d JOIN technical_indicators t USING (pair_id, date)").collect()[0].n
    assert n > 0


def test_local_table_root_is_refused_on_a_cluster():
    from candlelab.session import is_unshared

    assert is_unshared("file:/work/spark-warehouse", "spark://host:7077") and is_unshared("/work/warehouse", "yarn")
    assert not is_unshared("hdfs://name/warehouse", "yarn") and not is_unshared("file:/work/spark-warehouse", "local[4]")


def test_refreshed_daily_tables_equal_their_own_rollups(spark, data_root, tmp_path):
    from candlelab.operators import rollups
    from candlelab.plans.historical import ACTIVITY_TABLE, DAILY_TABLE, MINUTE_TABLE, refresh_tables
    from candlelab.plans.inputs import candle_rows

    tables = refresh_tables(candle_rows(spark, f"{data_root}/sf0.001"), TableStore(spark, str(tmp_path)))
    # Sums of floats depend on the order of rows, so columns without them are compared.
    exact = {DAILY_TABLE: ["daily_open", "daily_close", "daily_high", "daily_low"], ACTIVITY_TABLE: ["total_num_trades"]}
    for name, expected in ((DAILY_TABLE, rollups.daily_candles), (ACTIVITY_TABLE, rollups.daily_activity)):
        wanted = expected(tables[MINUTE_TABLE])
        assert tables[name].columns == wanted.columns
        columns = ["pair_id", "date", *exact[name]]
        assert tables[name].select(*columns).exceptAll(wanted.select(*columns)).isEmpty()
        assert tables[name].count() == wanted.count() > 0


def test_adding_the_same_feed_again_changes_nothing(spark, tmp_path, data_root):
    data_dir, store = f"{data_root}/sf0.001", TableStore(spark, str(tmp_path))
    load_minute_candles(inputs.candle_rows(spark, data_dir), store)
    closed = feed.closed_candles(inputs.table(spark, data_dir, "feed_messages"), inputs.table(spark, data_dir, "pair_registry"))
    once = sorted_rows(extend_minute_table(closed, store).collect())
    assert len(once) > load_minute_candles(inputs.candle_rows(spark, data_dir), TableStore(spark, f"{tmp_path}/plain")).count()
    assert sorted_rows(extend_minute_table(closed, store).collect()) == once


def test_a_changed_day_rewrites_one_pair_and_year(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    days = [utc(2022, 5, 1), utc(2023, 5, 1), utc(2024, 5, 1)]
    rows = [candle_rows(spark, [(t, 1.0, 1.0, 1.0, 1.0, 1.0) for t in days], pair) for pair in ("BTC-USDT", "A%B-USDT")]
    load_minute_candles(rows[0].union(rows[1]), store)
    base = store.parts(MINUTE_TABLE)
    assert len(base) == 6

    batch = candle_rows(spark, [(days[0], 1.0, 1.0, 1.0, 1.0, 1.0), (days[1], 2.0, 2.0, 2.0, 2.0, 1.0)], "A%B-USDT")
    merged = merge_into_minute_table(batch, store)
    after = store.parts(MINUTE_TABLE)
    assert [f for f in after if after[f] != base.get(f)] == [f for f in base if "B-USDT/year=2023" in f and "A" in f]
    closes = {(r.pair_id, r.open_time.year): r.close for r in merged.collect()}
    assert closes == {(p, y): 2.0 if (p, y) == ("A%B-USDT", 2023) else 1.0 for p in ("BTC-USDT", "A%B-USDT") for y in (2022, 2023, 2024)}

    merge_into_minute_table(batch, store)
    assert store.parts(MINUTE_TABLE) == after
    empty = merge_into_minute_table(batch.limit(0), store)
    assert store.parts(MINUTE_TABLE) == after and empty.count() == 6


def test_a_failed_change_stays_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    store.write(rows, "t", "001", partition_by=("part",))
    with pytest.raises(Exception):
        store.write_parts(rows.selectExpr("n + CAST(assert_true(n < 2) AS int) AS n", "part"), "t", ("part",), "002")
    # The changed folder is stored, but the run ended before its manifest.
    rows.selectExpr("n + 5 AS n", "part").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("part").parquet(f"{tmp_path}/t/snapshot=003")
    assert sorted(r.n for r in store.read("t").collect()) == [1, 2]
    store.write_parts(rows.where("n = 2").selectExpr("n + 7 AS n", "part"), "t", ("part",), "004")
    assert sorted(r.n for r in store.read("t").collect()) == [1, 9]
