"""Stored ids, namesakes, versions and early ratings; small rows are made up for the tests."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from courtcast.jobs import identities, records
from courtcast.operators.cleaning import box_score_versions, clean_box_scores, known_at
from courtcast.plans.facts import build_facts
from courtcast.session import scratch_path
from courtcast.sources.tables import Tables, read_table


def test_ids_stay_when_names_arrive_in_batches(spark, small_dir):
    rows = read_table(spark, small_dir, "player_games", ["name", "loaded_at"])
    cut = dt.datetime(2010, 1, 1)
    path = scratch_path(spark, "ids")
    identities.append_names(rows.where(F.col("loaded_at") < F.lit(cut)), path)
    first = {r.name: r.player_id for r in identities.read_dictionary(spark, path).collect()}
    for _ in range(2):  # running a batch again changes nothing
        identities.append_names(rows.where(F.col("loaded_at") >= F.lit(cut)), path)
    both = {r.name: r.player_id for r in identities.read_dictionary(spark, path).collect()}
    whole = {r.name: r.player_id for r in identities.stable_player_ids(spark, small_dir).collect()}
    assert both == whole and sorted(both.values()) == list(range(1, len(both) + 1)) and first.items() <= both.items()
    earlier = identities.read_dictionary(spark, path, dt.date(2009, 12, 31)).collect()
    assert {r.name: r.player_id for r in earlier} == first


def test_namesakes_are_told_apart():
    stints = pd.DataFrame(
        [("x", 2014, "a", "C", 1, 10), ("x", 2014, "b", "PG", 5, 12), ("x", 2015, "c", "C", 20, 30),
         ("x", 2015, "d", "PG", 21, 29), ("x", 2016, "a", "SF", 40, 50)],
        columns=["name", "season", "team", "position", "first_date", "last_date"],
    )
    # The last one fits neither position nor team of anyone's latest stint; the latest end decides.
    assert identities.tell_apart(stints.sample(frac=1, random_state=1))["person"].tolist() == [1, 2, 1, 2, 1]


def test_names_without_overlap_are_one_person(spark, small_dir):
    found = identities.player_identities(spark, small_dir)
    several = found.where("person > 1").select("name").distinct()
    single = found.join(several, "name", "left_anti").drop("position")
    assert_same(single, duck(small_dir), identities.SINGLE_IDENTITIES_SQL)


@pytest.mark.parametrize("time", [dt.datetime(2009, 3, 1), dt.datetime(2016, 12, 1, 12)])
def test_past_box_scores_are_what_was_loaded(spark, small_dir, time):
    rows = read_table(spark, small_dir, "player_games")
    loaded = rows.where(F.col("loaded_at") <= F.lit(time.replace(tzinfo=dt.timezone.utc)))
    then, want = known_at(box_score_versions(rows), time), clean_box_scores(loaded)
    listed = lambda df: sorted(map(repr, df.select(rows.columns).collect()))
    assert listed(then) == listed(want) != []


def test_facts_ignore_later_corrections(spark, small_dir):
    t = Tables(spark, small_dir)
    versions = records.write_versions(spark, small_dir, scratch_path(spark, "versions"))
    replaced = versions.where("valid_to IS NOT NULL").orderBy("valid_to", "log_id").first()
    time = replaced.valid_to.replace(tzinfo=dt.timezone.utc) - dt.timedelta(seconds=1)
    loaded = t.player_games.where(F.col("loaded_at") <= F.lit(time))
    facts = lambda rows: build_facts(rows, t.slate, t.teams, t.games, t.efficiency, t.strength, run_date=time.date())
    got = records.facts_as_known(spark, small_dir, versions, time, time.date(), 2016)
    assert got.count() > 0 and sorted(map(repr, got.collect())) == sorted(map(repr, facts(loaded).collect()))
