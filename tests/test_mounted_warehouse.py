"""Tables on a cluster whose warehouse is a mounted folder: its path looks like a local one."""

from __future__ import annotations

import pytest

from candlelab import session
from candlelab.plans.live import LiveRun
from candlelab.sources.tables import TableStore
from tests.helpers import mount_warehouse


def test_tables_and_live_runs_go_to_a_mounted_warehouse(spark, tmp_path, monkeypatch):
    mount_warehouse(spark, tmp_path, monkeypatch)
    assert TableStore(spark).replace(spark.range(3), "numbers").count() == 3
    assert LiveRun(spark).tables.startswith(f"file:{tmp_path}/warehouse/live/")
    assert [p.name for p in tmp_path.glob("warehouse/*")] == ["numbers"]


def test_folder_that_files_do_not_reach_is_refused(spark, tmp_path, monkeypatch):
    mount_warehouse(spark, tmp_path, monkeypatch)
    monkeypatch.setattr(session, "receives_files", lambda *_: False)
    with pytest.raises(RuntimeError, match="is local"):
        TableStore(spark)
