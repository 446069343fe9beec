"""Golden cases and properties on small rows built by the tests.

All names, teams and numbers below are made up for the tests.
"""

import datetime as dt
import math
import random

import pytest

from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from courtcast.functions.dates import iso_weekday, season_of_date, yyyymmdd_to_date
from courtcast.functions.names import norm_name, norm_name_py
from courtcast.functions.scoring import fantasy_score
from courtcast.operators.cleaning import available_slate, clean_box_scores
from courtcast.operators.history import dense_ids
from courtcast.operators.matchups import attach_games
from courtcast.plans.facts import build_features, feature_columns
from courtcast.sources.csv import normalize_headers


NAME_CASES = [
    ("Nene Hilario", "nene"),
    ("Luc Richard Mbah a Moute", "lucmbahamoute"),
    ("Lou Williams", "louiswilliams"),
    ("Kelly Oubre Jr.", "kellyoubre"),
    ("J.J. Barea", "josejuanbarea"),
    ("T.J. O'Connell-P Jr.", "tjoconnellpjr"),
    ("  ", ""),
    ("José  Ñico", "joséñico"),
    ("Tab\tName", "tab\tname"),
    ("punct!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", "punct"),
]


def test_name_normalisation(spark):
    df = spark.createDataFrame([(a,) for a, _ in NAME_CASES] + [(None,)], "raw string")
    got = {r.raw: r.name for r in df.select("raw", norm_name("raw").alias("name")).collect()}
    for raw, want in NAME_CASES:
        assert got[raw] == want, raw
        assert norm_name_py(raw) == want
    assert got[None] is None


def test_fantasy_score_weights_and_nulls(spark):
    df = spark.createDataFrame(
        [(20, 10, 4, 1, 2, 3), (20, 10, 4, 1, None, 3)],
        "points int, rebounds int, assists int, blocks int, steals int, turnovers int",
    )
    got = [r.s for r in df.select(fantasy_score().alias("s")).collect()]
    assert got == [41.0, None]


def test_dates(spark):
    df = spark.createDataFrame([(20161209,), (20160230,), (123,), (20170102,)], "d int")
    rows = df.select(
        "d", yyyymmdd_to_date("d").alias("x")
    ).withColumn("s", season_of_date("x")).withColumn("w", iso_weekday("x")).collect()
    got = {r.d: (r.x, r.s, r.w) for r in rows}
    assert got[20161209] == (dt.date(2016, 12, 9), 2016, 5)
    assert got[20160230] == (None, None, None)
    assert got[123] == (None, None, None)
    assert got[20170102] == (dt.date(2017, 1, 2), 2016, 1)


def test_available_slate_keeps_gtd_blank_and_null(spark):
    slate = spark.createDataFrame(
        [("a", "O", "T1"), ("b", "GTD", "T1"), ("c", "", "T1"), ("d", None, "T1"),
         ("d", None, "T1"), ("e", "", "T9")],
        "entry_id string, injury_indicator string, team_code string",
    )
    teams = spark.createDataFrame([("T1", "Owls")], "team_code string, team string")
    got = sorted(r.entry_id for r in available_slate(slate, teams).collect())
    assert got == ["b", "c", "d"]


def test_clean_box_scores_corrections_copies_and_blanks(spark):
    ts = dt.datetime
    rows = [
        (1, "Ann", "A", 20161101, 10, ts(2016, 11, 2)),
        (1, "Ann", "A", 20161101, 10, ts(2016, 11, 2)),   # exact copy
        (2, "Ann", "A", 20161101, 12, ts(2016, 11, 9)),   # later correction wins
        (3, "Bo", "A", 20161101, 5, ts(2016, 11, 2)),
        (4, "Bo", "A", 20161101, 6, ts(2016, 11, 2)),     # same load time: larger id wins
        (5, "", "A", 20161101, 7, ts(2016, 11, 2)),
        (5, "", "A", 20161101, 7, ts(2016, 11, 2)),       # blank copy dropped
        (6, "", "A", 20161101, 8, ts(2016, 11, 2)),       # other blank row kept
        (7, None, "A", 20161101, 9, ts(2016, 11, 2)),     # null name quarantined
    ]
    df = spark.createDataFrame(
        rows, "log_id long, name string, team string, game_date int, points int, loaded_at timestamp"
    )
    got = sorted(r.log_id for r in clean_box_scores(df).collect())
    assert got == [2, 4, 5, 6]
    again = sorted(r.log_id for r in clean_box_scores(clean_box_scores(df)).collect())
    assert again == got


def test_game_sides_home_and_away(spark):
    games = spark.createDataFrame(
        [(1, "A", "B", 20161101, 2016, 0, 100, 90, -4.5, 200.0, 0, 2, 1, -1, 2, -2, 5, 6)],
        "game_id long, team string, o_team string, game_date int, season int, playoffs int, "
        "points int, o_points int, line double, total double, rest int, o_rest int, streak int, "
        "o_streak int, site_streak int, o_site_streak int, o_wins int, o_losses int",
    )
    rows = spark.createDataFrame(
        [("p", "A", 20161101, 2016), ("q", "B", 20161101, 2016), ("r", "C", 20161101, 2016)],
        "name string, team string, game_date int, season int",
    )
    got = {r.name: r for r in attach_games(rows, games).collect()}
    assert set(got) == {"p", "q"}
    assert (got["p"].o_team, got["p"].site, got["p"].line) == ("B", 1, -4.5)
    assert (got["q"].o_team, got["q"].site, got["q"].line) == ("A", 0, 4.5)
    for r in got.values():
        assert (r.h_points, r.o_points, r.rest, r.o_rest, r.o_wins) == (100, 90, 0, 2, 5)


HISTORY_STATS = [
    "points", "defensive_rebounds", "offensive_rebounds", "assists", "blocks", "steals",
    "turnovers", "minutes", "free_throws_attempted", "free_throws_made",
    "three_pointers_made", "three_pointers_attempted", "rebounds",
]


def _facts(spark, rows):
    out = []
    for i, (name, season, day, x) in enumerate(rows):
        rec = {"log_id": i, "name": name, "team": "A", "date": dt.datetime.strptime(str(day), "%Y%m%d").date(),
               "season": season, "is_slate": False}
        for s in HISTORY_STATS:
            rec[s] = None if x is None else (float(x) if s == "minutes" else int(x))
        # Scores follow x: only points carries it, the other scored stats are 0.
        for s in ["rebounds", "assists", "blocks", "steals", "turnovers"]:
            rec[s] = None if x is None else 0
        out.append(Row(**rec))
    return spark.createDataFrame(out)


def test_history_golden_table(spark):
    rows = [
        ("a", 2015, 20160410, 10), ("a", 2015, 20160412, 20),
        ("a", 2016, 20161101, 30), ("a", 2016, 20161102, None), ("a", 2016, 20161105, 40),
        ("a", 2016, 20161107, 50), ("a", 2016, 20161209, None),
        ("b", 2016, 20161101, 8), ("b", 2016, 20161209, None),
        ("c", 2016, 20161209, None),
    ]
    feats = build_features(_facts(spark, rows)).orderBy("name", "date").collect()
    got = [(r.name, r.points_lag1, r.points_lag5, r.points_last5, r.points_avg, r.sd) for r in feats]
    want = [
        ("a", None, None, None, 15.0, 7.071068),
        ("a", 10, None, 10.0, 15.0, 7.071068),
        ("a", 20, None, 15.0, 40.0, 10.0),
        ("a", 30, None, 20.0, 40.0, 10.0),
        ("a", None, None, 20.0, 40.0, 10.0),
        ("a", 40, 10, 25.0, 40.0, 10.0),
        ("a", 50, 20, 35.0, 40.0, 10.0),
        ("b", None, None, None, 8.0, None),
        ("b", 8, None, 8.0, 8.0, None),
    ]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        for a, b in zip(g[4:], w[4:]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-6)


def test_feature_order_has_105_columns():
    cols = feature_columns()
    assert len(cols) == 105 and len(set(cols)) == 105
    assert cols[:3] == ["sd", "line", "total"]
    assert cols[-2:] == ["three_pointers_made_lag4", "three_pointers_made_lag5"]


def test_dense_ids(spark):
    df = spark.createDataFrame([("c",), ("a",), ("b",), ("a",)], "name string")
    got = {r.name: r.name_num for r in dense_ids(df).collect()}
    assert got == {"a": 1, "b": 2, "c": 3}


def test_normalize_headers():
    assert normalize_headers(["city", "team", "Team"]) == ["city", "team", "team_2"]
    assert normalize_headers(["EFF FG%", "TS%", "TO", "", "Injury Indicator", ""]) == [
        "eff_fg_pct", "ts_pct", "tov", "_c3", "injury_indicator", "_c5",
    ]


def _schedule(spark, seed=3, teams=6, days=40):
    rnd = random.Random(seed)
    names = [f"T{i}" for i in range(teams)]
    rows, gid = [], 0
    for d in range(days):
        order = names[:]
        rnd.shuffle(order)
        for a, b in zip(order[::2], order[1::2]):
            gid += 1
            day = (dt.date(2015, 11, 1) + dt.timedelta(days=d)) if d < days // 2 else (dt.date(2016, 11, 1) + dt.timedelta(days=d))
            season = 2015 if d < days // 2 else 2016
            rows.append((gid, a, b, int(day.strftime("%Y%m%d")), season, 0,
                         rnd.randint(80, 120), rnd.randint(80, 120), 0.0, 200.0))
    return spark.createDataFrame(
        rows,
        "game_id long, team string, o_team string, game_date int, season int, playoffs int, "
        "points int, o_points int, line double, total double",
    ), rows


def test_blocked_windows_match_one_window_per_key(spark):
    from courtcast.operators.history import lag_columns, trailing_means
    from courtcast.operators.sequences import sequence_windows

    rnd = random.Random(7)
    rows = []
    for i in range(600):
        name = "" if i % 2 else f"p{i % 7}"          # the blank name is the hot key
        rows.append((i, name, 20160000 + rnd.randint(1, 40), rnd.choice([None, 1, 2, 3, 9])))
    df = spark.createDataFrame(rows, "log_id long, name string, day int, x int")
    order = [F.col("day"), F.col("log_id")]

    def build(d, w):
        return trailing_means(lag_columns(d, ["x"], 5, window=w), ["x"], 5, window=w)

    cols = ["log_id"] + [f"x_lag{k}" for k in range(1, 6)] + ["x_last5"]
    found = lambda rows: sorted(map(str, rows.select(*cols).collect()))
    plain = found(build(df, Window.partitionBy("name").orderBy(*order)))
    assert found(sequence_windows(df, "name", order, 5, build)) == plain
    # Also with blocks that hold fewer rows than a window looks back on.
    for hot_rows, block_rows in ((50, 17), (10, 17), (10, 3)):
        assert found(sequence_windows(df, "name", order, 5, build, hot_rows=hot_rows, block_rows=block_rows)) == plain


def test_lag_job_with_blank_name_as_hot_key(spark, small_dir):
    from compare import assert_same, duck
    from courtcast.jobs import players

    df = players.lag_features(spark, small_dir, hot_rows=100, block_rows=64)
    assert_same(df, duck(small_dir), players.LAG_FEATURES_SQL)


def test_approx_players_within_five_percent(spark, small_dir):
    from compare import duck
    from courtcast.jobs import players

    got = {(r.season, r.team): r.players for r in players.approx_players_per_season(spark, small_dir).collect()}
    exact = {(s, t): n for s, t, n in duck(small_dir).execute(players.EXACT_PLAYERS_PER_SEASON_SQL).fetchall()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)


def test_approx_percentiles_rank_error(spark, small_dir):
    from courtcast.jobs import players

    rows = players.normed_rows(spark, small_dir).filter(F.col("score").isNotNull())
    scores = {}
    for r in rows.select("position", "season", "score").collect():
        scores.setdefault((r.position, r.season), []).append(r.score)
    for r in players.approx_score_percentiles(spark, small_dir).collect():
        vals = sorted(scores[(r.position, r.season)])
        n = len(vals)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            below = sum(x < v for x in vals)
            upto = sum(x <= v for x in vals)
            assert below - 0.01 * n - 1 <= q * n <= upto + 0.01 * n + 1


def test_lookup_join_broadcasts_only_within_the_bound(spark):
    from courtcast.operators.lookups import fits_broadcast, join_lookup

    rows = spark.createDataFrame(
        [("a", 1, 10), ("b", 1, 11), ("a", 2, 12), ("c", 3, 13), (None, 1, 14)],
        "team string, season int, v int",
    )
    lookup = spark.createDataFrame(
        [("a", 1, 0.5), ("a", 2, 0.7), ("b", 1, 0.9), ("z", 9, 1.0)],
        "team string, season int, r double",
    )
    assert fits_broadcast(lookup, 4) and not fits_broadcast(lookup, 3)
    for how in ("inner", "left"):
        small = join_lookup(rows, lookup, ["team", "season"], how, max_rows=10)
        large = join_lookup(rows, lookup, ["team", "season"], how, max_rows=2)
        plan = small._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
        assert sorted(small.collect(), key=str) == sorted(large.collect(), key=str)
        assert small.count() == (3 if how == "inner" else 5)


def _iterate_srs(games, tol=1e-12, max_iter=200000):
    """The rating equations solved the plain way: iterate from the mean margin."""
    teams = sorted({t for g in games for t in g[:2]})
    played = {t: [] for t in teams}
    for home, vis, margin in games:
        played[home].append((vis, margin))
        played[vis].append((home, -margin))
    mov = {t: sum(m for _, m in played[t]) / len(played[t]) for t in teams}
    r = dict(mov)
    for _ in range(max_iter):
        new = {t: sum(m + r[o] for o, m in played[t]) / len(played[t]) for t in teams}
        mean = sum(new.values()) / len(new)
        new = {t: v - mean for t, v in new.items()}
        done = max(abs(new[t] - r[t]) for t in teams) < tol
        r = new
        if done:
            break
    return mov, r


def test_history_features_are_shuffled_once(spark):
    # Season means share the shuffle by name, so the wide rows are never moved.
    rows = [("a", 2015, 20151101, 10), ("a", 2015, 20151103, 20)]
    plan = build_features(_facts(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
