"""Data that arrives late or in odd shapes.  All rows are made up or taken from the test tables."""

import datetime as dt
import os
import time

import pytest

from courtcast.jobs import ingest
from courtcast.sources.csv import read_csv


def sorted_rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


@pytest.fixture
def tokyo():
    """A process time zone other than the session's."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_csv_fields_with_quotes_commas_and_line_breaks(spark, tmp_path):
    path = tmp_path / "odd.csv"
    path.write_bytes(b'Name,Note %,N\r\n"say ""hi"", ok","two\nlines",1\r\nplain,"",2\r\n"a,b",,3')
    rows = read_csv(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [('say "hi", ok', "two\nlines", "1"), ("plain", "", "2"), ("a,b", None, "3")]


def schedule(spark, rows):
    return spark.createDataFrame(
        [(i, a, b, date, season, 0, 100, 90) for i, (a, b, date, season) in enumerate(rows)],
        "game_id long, team string, o_team string, game_date int, season int, playoffs int, points int, o_points int",
    )


def test_ingest_can_be_repeated(spark, small_dir, tmp_path):
    first, second = (ingest.ingest_player_games(spark, small_dir, str(tmp_path / "out")).count() for _ in range(2))
    assert first == second > 0
    assert spark.read.parquet(str(tmp_path / "out" / "runs")).count() == 2
