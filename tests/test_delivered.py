"""Delivered CSV files and alias suggestions, against plain Python.  The small files are made up."""

import csv
import io
import math
import os

import duckdb

from courtcast.functions.names import norm_name_py
from courtcast.jobs import aliases, ingest
from courtcast.plans.deliveries import project_deliveries
from courtcast.session import scratch_path
from courtcast.sources.delivered import RECORD_KEYS, column_names, load_files, source_table, stored_records


def test_column_names_do_not_depend_on_order():
    assert column_names(["+/-", "3PA", "", " Eff FG% ", "eff.fg%", ""]) == [
        "plus_minus", "c_3pa", "blank", "eff_fg_pct", "eff_fg_pct_2", "blank_2",
    ]


def test_types_and_missing_values(spark, tmp_path):
    files = [
        (1, "a", 'N,Text,D,Big\r\n1,"x, ""y""\nz",1.0,99999999999999999999\r\n-2,,1,1\r\n"NA",NA,"",2'),
        (2, "a", "text,n\nx,01\n"), (3, "a", ""), (4, "b", "only\n\n"), (5, "b", "only\nNA"),
        (6, "c", "h1,h2\r\n"), (7, "d", 'n\n"12\n",more\n3'),
    ]
    df = spark.createDataFrame(files, "file_id long, source string, content string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in load_files(df, str(tmp_path)).collect()}
    # 01 and 1 are one number.
    assert got == {
        ("a", "n"): ("bigint", 4, 1, 2), ("a", "text"): ("string", 4, 1, 3), ("a", "d"): ("double", 4, 2, 1),
        ("a", "big"): ("double", 4, 1, 3), ("b", "only"): ("string", 1, 1, 0),
        # Only a header; a number with a line break is text; a field beyond the header.
        ("c", "h1"): ("string", 0, 0, 0), ("c", "h2"): ("string", 0, 0, 0),
        ("d", "n"): ("string", 2, 0, 2), ("d", "blank"): ("string", 2, 1, 1),
    }
    rows = spark.read.parquet(str(tmp_path / "a.parquet")).select("n", "text", "d").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [(1, 'x, "y"\nz', 1.0), (-2, "", 1.0), (None, None, None), (1, "x", None)], key=repr
    )


def test_whole_delivery_keeps_every_record(spark, small_dir):
    report = ingest.load_source_files(spark, small_dir).collect()
    rows = {}
    for source, content in duckdb.sql(f"SELECT source, content FROM '{os.path.join(small_dir, 'source_files.parquet')}'").fetchall():
        rows[source] = rows.get(source, 0) + sum(1 for r in csv.reader(io.StringIO(content, newline="")) if r) - 1
    assert {r.source: r["rows"] for r in report} == rows
    assert all(0 <= r.missing <= r["rows"] for r in report)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_alias_candidates_are_the_nearest_names(spark, small_dir):
    table = lambda name, columns: duckdb.sql(f"SELECT {columns} FROM '{os.path.join(small_dir, name)}.parquet'").fetchall()
    teams = dict(table("teams", "team_code, team"))
    offered = {(norm_name_py(f"{a} {b}"), teams[t]) for a, b, t in table("slate", "first_name, last_name, team_code") if t in teams}
    played = {(norm_name_py(n), t, s) for n, t, s in table("player_games", "name, team, season") if n is not None and n.strip(" ")}
    listed, known = {n for n, _ in offered}, {n for n, _, _ in played}
    want = set()
    for name, team in offered:
        if name and name not in known:
            pool = {n for n, t, s in played if n and t == team and s == 2016 and n not in listed}
            best = min(((edits(name, n), n) for n in pool), default=(None, None))
            want.add((name, team, len(pool), best[1], best[0]))
    assert {tuple(r) for r in aliases.name_alias_candidates(spark, small_dir).collect()} == want
    assert want


def as_csv(header, rows, end="\n", quoting=csv.QUOTE_MINIMAL):
    out = io.StringIO()
    csv.writer(out, lineterminator=end, quoting=quoting).writerows([header, *rows])
    return out.getvalue()


def test_csv_text_to_projections(spark):
    # Made-up files: two teams, 40 days of games, two slate days, one player without history.
    days = [20161101 + i for i in range(28)] + [20161201 + i for i in range(12)]
    stats = ["Minutes", "Points", "Rebounds", "Defensive Rebounds", "Offensive Rebounds", "Assists", "Blocks", "Steals",
             "Turnovers", "Free Throws Attempted", "Free Throws Made", "3PA", "3PM"]
    scores = [
        (100 * d + p, f"Al {'ABCD'[p]}.", "Red Foxes" if p % 2 else "Blue Bears", "C", day, 2016, 30, *[5 * p + d % 3] * 12)
        for d, day in enumerate(days) for p in range(4)
    ]
    slate = [(f"{day}-{i}", "C", first, last, code, "", day) for day in (20161210, 20161211)
             for i, (first, last, code) in enumerate([("Al", "B", "RF"), ("Al", "D", "RF"), ("New", "One", "BB"), ("Out", "Man", "BB")])]
    slate = [(*row[:5], "O" if row[2] == "Out" else row[5], row[6]) for row in slate]

    def delivered(scores, **style):
        order = (lambda row: tuple(reversed(row))) if style else tuple
        box = ["log.id", "name", "team", "position", "game.date", "season", *stats]
        files = {
            "player_games": as_csv(order([h.upper() for h in box] if style else box), map(order, scores), **style),
            "slate": as_csv(["Entry Id", "position", "first.name", "last name", "TEAM CODE", "injury indicator", "slate date"], slate),
            "teams": as_csv(["city", "team", "Team"], [("X", "Red Foxes", "RF"), ("Y", "Blue Bears", "BB")]),
            "games": as_csv(["game.id", "team", "o.team", "game.date", "season", "playoffs", "line"], [(1, "Red Foxes", "Blue Bears", 20161210, 2016, 0, "NA")]),
            "efficiency": as_csv(["team", "season", "Pace"], []), "strength": as_csv(["team", "season", "sos"], [("Blue Bears", 2015, 0.5)]),
        }
        rows = [(source, text) for source, text in files.items()] * (2 if style else 1)
        records = stored_records(spark.createDataFrame(rows, "source string, content string"))
        tables = {source: source_table(records, source) for source in RECORD_KEYS}
        return {r.entry_id: r for r in project_deliveries(tables, scratch_path(spark, "models")).collect()}

    got = delivered(scores)
    assert set(got) == {row[0] for row in slate if row[2] != "Out"}
    assert got["20161210-1"].projected > got["20161210-0"].projected + 10  # five and fifteen of everything
    assert all(math.isfinite(r.projected) for r in got.values())
    # Another spelling, order and quoting, files delivered twice, and other scores on slate days change nothing.
    changed = [(*row[:7], *[99] * 12) if row[4] >= 20161210 else row for row in scores]
    again = delivered(changed, end="\r\n", quoting=csv.QUOTE_ALL)
    assert {k: r for k, r in again.items() if "20161210" in k} == {k: r for k, r in got.items() if "20161210" in k}
