"""Shared pieces of the DuckDB statements that restate what each job returns.

The statements run over the source tables registered as views under their
own names.  They are independent restatements used to test the Spark plans.
"""

from __future__ import annotations


def norm_sql(expr: str) -> str:
    """Normalised player name: lower-case, drop ASCII punctuation and spaces,
    then the five aliases."""
    stripped = f"regexp_replace(lower({expr}), '[!-/:-@\\[-`{{-~ ]', '', 'g')"
    return (
        f"(CASE {stripped} "
        "WHEN 'nenehilario' THEN 'nene' "
        "WHEN 'lucrichardmbahamoute' THEN 'lucmbahamoute' "
        "WHEN 'louwilliams' THEN 'louiswilliams' "
        "WHEN 'kellyoubrejr' THEN 'kellyoubre' "
        "WHEN 'jjbarea' THEN 'josejuanbarea' "
        f"ELSE {stripped} END)"
    )


def score_sql(p: str = "") -> str:
    """Fantasy score of a row, summed exactly in tenths; null if any term is null."""
    return (
        f"((10 * CAST({p}points AS BIGINT) + 12 * {p}rebounds + 15 * {p}assists"
        f" + 20 * {p}blocks + 20 * {p}steals - 10 * {p}turnovers) / 10.0::DOUBLE)"
    )


def yyyymmdd_sql(expr: str) -> str:
    return f"try_strptime(CAST({expr} AS VARCHAR), '%Y%m%d')::DATE"


# Clean box scores: no null names, no repeats, latest version of each
# non-blank (name, team, game_date).
CLEAN_BOX_SCORES_CTE = """
clean AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY name, team, game_date,
                   CASE WHEN trim(name, ' ') = '' THEN log_id END
      ORDER BY loaded_at DESC, log_id DESC) AS _rn
    FROM player_games WHERE name IS NOT NULL)
  WHERE _rn = 1
)"""

# Clean box scores with the normalised name.
NORMED_BOX_SCORES_CTE = (
    CLEAN_BOX_SCORES_CTE
    + f""",
normed AS (
  SELECT * EXCLUDE (name), {norm_sql('name')} AS name FROM clean
)"""
)

DISTINCT_GAMES_CTE = """
g AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id) AS _rn FROM games)
  WHERE _rn = 1
)"""

# Both role views of regular-season games.
GAME_SIDES_CTE = (
    DISTINCT_GAMES_CTE
    + """,
sides AS (
  SELECT game_id, team, o_team, game_date, season, 1 AS site, line,
         rest, o_rest, o_wins, points AS h_points, o_points
  FROM g WHERE playoffs = 0
  UNION ALL
  SELECT game_id, o_team AS team, team AS o_team, game_date, season, 0 AS site,
         -line AS line, rest, o_rest, o_wins, points AS h_points, o_points
  FROM g WHERE playoffs = 0
)"""
)

PLAYED_REGULAR_CTE = (
    DISTINCT_GAMES_CTE
    + """,
played AS (
  SELECT * FROM g
  WHERE points IS NOT NULL AND o_points IS NOT NULL AND playoffs = 0
)"""
)

AVAILABLE_SLATE_CTE = """
avail AS (
  SELECT s.*, t.team FROM (
    SELECT * EXCLUDE (_rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY entry_id) AS _rn FROM slate)
    WHERE _rn = 1) s
  JOIN teams t USING (team_code)
  WHERE s.injury_indicator IS DISTINCT FROM 'O'
)"""
