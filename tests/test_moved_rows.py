"""How often rows are moved or stored on the way to a result; all rows are made up for the tests."""

import datetime as dt

from courtcast.jobs import players
from courtcast.operators.cleaning import box_score_versions, clean_box_scores
from courtcast.sources.schemas import SCHEMAS


def _box_scores(spark):
    rows = [  # log_id, name, game_date, points, day of loading
        (1, "Ann Ace", 20161201, 10, 2), (1, "Ann Ace", 20161201, 10, 2), (2, "Ann Ace", 20161201, 12, 3),
        (3, "Ann Ace", 20161203, 7, 4), (4, "", 20161201, 1, 2), (5, "", 20161201, 1, 2), (6, None, 20161201, 1, 2),
    ]
    given = {"log_id": 0, "name": 1, "game_date": 2, "points": 3}
    fixed = {"team": "Hawks", "season": 2016, "position": "C"}
    schema = SCHEMAS["player_games"]
    return spark.createDataFrame([
        tuple(
            row[given[f.name]] if f.name in given
            else dt.datetime(2016, 12, row[4]) if f.name == "loaded_at" else fixed.get(f.name)
            for f in schema.fields
        ) for row in rows
    ], schema)


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("partitioning(")


def test_cleaning_in_ranges_moves_rows_once(spark):
    rows = _box_scores(spark)
    clean = clean_box_scores(rows, in_ranges=True)
    assert _shuffles(clean) == 1 and "rangepartitioning" in clean._jdf.queryExecution().executedPlan().toString()
    assert sorted(clean.collect()) == sorted(clean_box_scores(rows).collect())
    assert sorted(r.log_id for r in clean.collect()) == [2, 3, 4, 5]


def test_versions_move_rows_once(spark):
    versions = box_score_versions(_box_scores(spark))
    assert _shuffles(versions) == 1
    found = sorted((r.log_id, r.version, r.valid_to and r.valid_to.day) for r in versions.collect())
    assert found == [(1, 1, 3), (2, 2, None), (3, 1, None), (4, 1, None), (5, 1, None)]


def test_rows_of_frequent_names_are_stored_with_few_columns(spark, tmp_path):
    _box_scores(spark).write.parquet(str(tmp_path / "player_games.parquet"))
    stored = players.rows_to_scan(
        spark, str(tmp_path), ["points"], players.hot_names(spark, str(tmp_path), 2)
    )
    assert stored.columns == ["name", "game_date", "team", "log_id", "points"]
    assert _shuffles(stored) == 0
