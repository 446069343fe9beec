"""Each job against its DuckDB restatement over the same tables."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from courtcast.jobs import (
    matchups,
    players,
    quality,
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return path, duck(path)


def test_slate_entry_with_blank_name(spark, tmp_path):
    """A slate entry whose name normalises to blank meets the blank-name games."""
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    from compare import TABLES

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for t in TABLES:
        if t != "slate":
            shutil.copy(os.path.join(source, f"{t}.parquet"), tmp_path / f"{t}.parquet")
    slate = pq.read_table(os.path.join(source, "slate.parquet")).to_pylist()
    # Made up for the test: copies of two entries with names that normalise to blank.
    extra = []
    for i, row in enumerate(r for r in slate if r["injury_indicator"] != "O"):
        if i >= 2:
            break
        extra.append({**row, "entry_id": f"blank-{i}", "first_name": " ", "last_name": "." * (i + 1)})
    schema = pq.read_schema(os.path.join(source, "slate.parquet"))
    pq.write_table(pa.Table.from_pylist(slate + extra, schema=schema), tmp_path / "slate.parquet")
    con = duck(str(tmp_path))
    for job, sql in [
        (matchups.salary_form_gap, matchups.SALARY_FORM_GAP_SQL),
        (matchups.slate_history_match, matchups.SLATE_HISTORY_MATCH_SQL),
    ]:
        got = job(spark, str(tmp_path))
        blank = got.filter(F.col("entry_id").startswith("blank-"))
        assert blank.count() == 2
        if "form" in got.columns:
            assert blank.filter(F.col("form").isNotNull()).count() == 2
        assert_same(got, con, sql)
