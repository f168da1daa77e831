from __future__ import annotations

import os

import pytest


def documents(spark, *texts, **columns):
    """Made-up documents numbered from 0, with an extra column whose name clashes with ones that operators use."""
    rows = [(i, t, "en", f"s{i % 3}", "row") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, component string")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
