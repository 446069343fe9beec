"""Streaming upserts across a stop and restart; rows are made up for the tests."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from courtcast.sources.schemas import PLAYER_GAMES
from courtcast.streaming import merged_table


def _row(log_id, name, day, points, loaded):
    rec = {f.name: None for f in PLAYER_GAMES.fields}
    rec.update(
        log_id=log_id, name=name, team="Owls", position="PG", game_date=day, season=2016,
        points=points, minutes=30.0, rebounds=5, assists=3, blocks=1, steals=1, turnovers=2,
        loaded_at=loaded,
    )
    return tuple(rec[f.name] for f in PLAYER_GAMES.fields)


def _batches():
    t = dt.datetime
    first = [
        _row(1, "Ann Lee", 20161101, 10, t(2016, 11, 2)),
        _row(1, "Ann Lee", 20161101, 10, t(2016, 11, 2)),
        _row(2, "Bo Ray", 20161101, 7, t(2016, 11, 2)),
        _row(3, "", 20161101, 4, t(2016, 11, 2)),
        _row(4, None, 20161101, 4, t(2016, 11, 2)),
        _row(9, "Bo Ray", 20161103, 9, t(2016, 11, 30)),   # a newer version, early
    ]
    second = [
        _row(5, "Ann Lee", 20161101, 14, t(2016, 11, 10)),  # correction replaces 1
        _row(6, "Bo Ray", 20161103, 8, t(2016, 11, 4)),     # older version arrives late
        _row(3, "", 20161101, 4, t(2016, 11, 2)),           # copy arrives again
    ]
    return first, second


def test_batches_rewrite_only_the_months_they_touch(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="merge-test-"), "table")
    latest = lambda rows: rows.groupBy("id", "month").agg(F.max("value").alias("value")).select("id", "month", "value")
    batch = lambda *rows: spark.createDataFrame(rows, "id long, month int, value int")
    table = lambda: sorted(map(tuple, merged_table.read_merged(spark, target, batch().schema).collect()))
    merge = lambda rows, number: merged_table.merge_batch(rows, number, target, "month", latest)
    merge(batch(), 0)
    assert table() == []
    merge(batch((1, 1, 5), (2, 1, 5), (3, 2, 5)), 1)
    before = merged_table.part_paths(spark, target)
    merge(batch((3, 2, 7), (4, 2, 1), (5, 3, 1)), 2)
    merge(batch((3, 2, 7), (4, 2, 1), (5, 3, 1)), 2)  # replayed after a restart
    after = merged_table.part_paths(spark, target)
    assert after["1"] == before["1"] and after["2"] != before["2"]
    assert table() == [(1, 1, 5), (2, 1, 5), (3, 2, 7), (4, 2, 1), (5, 3, 1)]
