"""Declared schemas of the six source tables.

Reading with a declared schema avoids a type-inference pass over the data,
fixes column types across files, and lets a reader fail fast on a file that
does not match instead of silently widening a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

STATS_INT = [
    "points",
    "rebounds",
    "defensive_rebounds",
    "offensive_rebounds",
    "assists",
    "blocks",
    "steals",
    "turnovers",
    "free_throws_attempted",
    "free_throws_made",
    "three_pointers_attempted",
    "three_pointers_made",
    "field_goals_attempted",
    "field_goals_made",
    "personal_fouls",
    "plus_minus",
]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLAYER_GAMES = _struct(
    [
        ("log_id", T.LongType()),
        ("name", T.StringType()),
        ("team", T.StringType()),
        ("position", T.StringType()),
        ("game_date", T.IntegerType()),
        ("season", T.IntegerType()),
        ("minutes", T.DoubleType()),
    ]
    + [(s, T.IntegerType()) for s in STATS_INT]
    + [("loaded_at", T.TimestampType())]
)

GAMES = _struct(
    [
        ("game_id", T.LongType()),
        ("team", T.StringType()),
        ("o_team", T.StringType()),
        ("game_date", T.IntegerType()),
        ("season", T.IntegerType()),
        ("playoffs", T.IntegerType()),
        ("points", T.IntegerType()),
        ("o_points", T.IntegerType()),
        ("line", T.DoubleType()),
        ("total", T.DoubleType()),
        ("rest", T.IntegerType()),
        ("o_rest", T.IntegerType()),
        ("streak", T.IntegerType()),
        ("o_streak", T.IntegerType()),
        ("site_streak", T.IntegerType()),
        ("o_site_streak", T.IntegerType()),
        ("o_wins", T.IntegerType()),
        ("o_losses", T.IntegerType()),
        ("overtime", T.IntegerType()),
    ]
)

SLATE = _struct(
    [
        ("entry_id", T.StringType()),
        ("position", T.StringType()),
        ("first_name", T.StringType()),
        ("nickname", T.StringType()),
        ("last_name", T.StringType()),
        ("fppg", T.DoubleType()),
        ("played", T.IntegerType()),
        ("salary", T.IntegerType()),
        ("game", T.StringType()),
        ("team_code", T.StringType()),
        ("opponent_code", T.StringType()),
        ("injury_indicator", T.StringType()),
        ("injury_details", T.StringType()),
        ("slate_date", T.IntegerType()),
    ]
)

TEAMS = _struct(
    [("team_code", T.StringType()), ("city", T.StringType()), ("team", T.StringType())]
)

EFFICIENCY = _struct(
    [("city", T.StringType()), ("team", T.StringType())]
    + [
        (c, T.DoubleType())
        for c in [
            "pace",
            "ast",
            "tov",
            "orr",
            "drr",
            "rebr",
            "eff_fg_pct",
            "ts_pct",
            "off_eff",
            "def_eff",
        ]
    ]
    + [("season", T.IntegerType())]
)

STRENGTH = _struct(
    [
        ("city", T.StringType()),
        ("team", T.StringType()),
        ("rpi", T.DoubleType()),
        ("w", T.IntegerType()),
        ("l", T.IntegerType()),
        ("pct", T.DoubleType()),
        ("sos", T.DoubleType()),
        ("pwr", T.IntegerType()),
        ("pf", T.IntegerType()),
        ("pa", T.IntegerType()),
        ("ewl", T.StringType()),
        ("ewp", T.DoubleType()),
        ("season", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "player_games": PLAYER_GAMES,
    "games": GAMES,
    "slate": SLATE,
    "teams": TEAMS,
    "efficiency": EFFICIENCY,
    "strength": STRENGTH,
}
