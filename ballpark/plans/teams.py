"""Team and game analytics over ``game`` and ``linescore``.

A game credits two teams, so team-level queries first turn each scored game
into two team-side rows with a two-element ``explode`` (no shuffle), then
aggregate.  Ordered per-team sequences (game logs, streaks) are running totals
split by month; per-game sequences (lead changes) use windows partitioned by
game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballpark.functions.baseball import both_scored, is_decided
from ballpark.operators.running import running_totals


def team_sides(game: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per team and scored game: teamid, opponentid, runs_for, runs_against."""
    extra = extra or []

    def side(me: str, opp: str):
        return F.struct(
            F.col(f"{me}teamid").alias("teamid"),
            F.col(f"{opp}teamid").alias("opponentid"),
            F.col(f"{me}teamscore").alias("runs_for"),
            F.col(f"{opp}teamscore").alias("runs_against"),
        )

    return game.where(both_scored()).select(
        "gamepk", *extra, F.explode(F.array(side("away", "home"), side("home", "away"))).alias("s")
    ).select("gamepk", *extra, "s.*")


def _win():
    return F.col("runs_for") > F.col("runs_against")


def _loss():
    return F.col("runs_for") < F.col("runs_against")


def _tie():
    return F.col("runs_for") == F.col("runs_against")


def _count(cond) -> F.Column:
    return F.count(F.when(cond, 1))


_SIDES_SQL = """
(SELECT gamepk, gametype, gamedate, awayteamid AS teamid, hometeamid AS opponentid,
        awayteamscore AS runs_for, hometeamscore AS runs_against
   FROM game WHERE awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL
 UNION ALL
 SELECT gamepk, gametype, gamedate, hometeamid, awayteamid, hometeamscore, awayteamscore
   FROM game WHERE awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL)"""


def team_standings(game: DataFrame) -> DataFrame:
    """Wins, losses and ties per team id and game type."""
    s = team_sides(game, ["gametype"]).groupBy("gametype", "teamid").agg(
        F.count(F.lit(1)).alias("games"),
        _count(_win()).alias("wins"),
        _count(_loss()).alias("losses"),
        _count(_tie()).alias("ties"),
    )
    decided = F.col("wins") + F.col("losses")
    return s.withColumn(
        "win_pct", F.when(decided > 0, F.col("wins") / decided).cast("double")
    )


TEAM_STANDINGS_SQL = f"""
SELECT gametype, teamid, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE runs_for > runs_against) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE runs_for < runs_against) AS BIGINT) AS losses,
       CAST(count(*) FILTER (WHERE runs_for = runs_against) AS BIGINT) AS ties,
       CASE WHEN count(*) FILTER (WHERE runs_for <> runs_against) > 0
            THEN count(*) FILTER (WHERE runs_for > runs_against)::DOUBLE
                 / count(*) FILTER (WHERE runs_for <> runs_against) END AS win_pct
FROM {_SIDES_SQL} s
GROUP BY gametype, teamid
"""


def team_runs_scored_allowed(game: DataFrame) -> DataFrame:
    s = team_sides(game).groupBy("teamid").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("runs_for").cast("bigint").alias("runs_scored"),
        F.sum("runs_against").cast("bigint").alias("runs_allowed"),
    )
    return s.withColumn("run_diff", F.col("runs_scored") - F.col("runs_allowed"))


TEAM_RUNS_SCORED_ALLOWED_SQL = f"""
SELECT teamid, CAST(count(*) AS BIGINT) AS games,
       CAST(sum(runs_for) AS BIGINT) AS runs_scored,
       CAST(sum(runs_against) AS BIGINT) AS runs_allowed,
       CAST(sum(runs_for) - sum(runs_against) AS BIGINT) AS run_diff
FROM {_SIDES_SQL} s GROUP BY teamid
"""


def head_to_head_records(game: DataFrame) -> DataFrame:
    return team_sides(game).groupBy("teamid", "opponentid").agg(
        F.count(F.lit(1)).alias("games"),
        _count(_win()).alias("wins"),
        _count(_loss()).alias("losses"),
        _count(_tie()).alias("ties"),
    )


HEAD_TO_HEAD_RECORDS_SQL = f"""
SELECT teamid, opponentid, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE runs_for > runs_against) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE runs_for < runs_against) AS BIGINT) AS losses,
       CAST(count(*) FILTER (WHERE runs_for = runs_against) AS BIGINT) AS ties
FROM {_SIDES_SQL} s GROUP BY teamid, opponentid
"""


def one_run_game_records(game: DataFrame) -> DataFrame:
    s = team_sides(game).where(F.abs(F.col("runs_for") - F.col("runs_against")) == 1)
    return s.groupBy("teamid").agg(
        _count(_win()).alias("one_run_wins"), _count(_loss()).alias("one_run_losses")
    )


ONE_RUN_GAME_RECORDS_SQL = f"""
SELECT teamid,
       CAST(count(*) FILTER (WHERE runs_for > runs_against) AS BIGINT) AS one_run_wins,
       CAST(count(*) FILTER (WHERE runs_for < runs_against) AS BIGINT) AS one_run_losses
FROM {_SIDES_SQL} s WHERE abs(runs_for - runs_against) = 1 GROUP BY teamid
"""


def shutouts(game: DataFrame) -> DataFrame:
    s = team_sides(game).groupBy("teamid").agg(
        _count(_win() & (F.col("runs_against") == 0)).alias("shutout_wins"),
        _count(_loss() & (F.col("runs_for") == 0)).alias("shutout_losses"),
    )
    return s.where((F.col("shutout_wins") > 0) | (F.col("shutout_losses") > 0))


SHUTOUTS_SQL = f"""
SELECT * FROM (
  SELECT teamid,
         CAST(count(*) FILTER (WHERE runs_for > runs_against AND runs_against = 0) AS BIGINT) AS shutout_wins,
         CAST(count(*) FILTER (WHERE runs_for < runs_against AND runs_for = 0) AS BIGINT) AS shutout_losses
  FROM {_SIDES_SQL} s GROUP BY teamid) t
WHERE shutout_wins > 0 OR shutout_losses > 0
"""


def venue_game_counts(game: DataFrame) -> DataFrame:
    scored = both_scored()
    return game.groupBy("venueid", "venuename").agg(
        F.count(F.lit(1)).alias("games"),
        _count(scored).alias("scored_games"),
        F.sum(F.when(scored, F.col("awayteamscore") + F.col("hometeamscore"))).cast("bigint").alias("runs"),
    )


VENUE_GAME_COUNTS_SQL = """
SELECT venueid, venuename, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL) AS BIGINT)
           AS scored_games,
       CAST(sum(awayteamscore + hometeamscore) AS BIGINT) AS runs
FROM game GROUP BY venueid, venuename
"""


def daily_game_counts(game: DataFrame) -> DataFrame:
    state = F.col("codedgamestate")
    return game.groupBy("officialdate", "gametype").agg(
        F.count(F.lit(1)).alias("games"),
        _count(state.isin("F", "O")).alias("final_games"),
        _count(state == "D").alias("postponed_games"),
    )


DAILY_GAME_COUNTS_SQL = """
SELECT officialdate, gametype, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE codedgamestate IN ('F', 'O')) AS BIGINT) AS final_games,
       CAST(count(*) FILTER (WHERE codedgamestate = 'D') AS BIGINT) AS postponed_games
FROM game GROUP BY officialdate, gametype
"""


def team_game_log(game: DataFrame) -> DataFrame:
    """Each team's games in date order with its running win-loss-tie record."""
    sides = team_sides(game.where(F.col("gamedate").isNotNull()), ["gamedate"])
    outcome = F.when(_win(), "W").when(_loss(), "L").otherwise("T")
    counted = running_totals(
        sides, "teamid", "gamedate", "gamepk", {"game_no": F.lit(1), "wins": _win(), "losses": _loss(), "ties": _tie()}
    )
    return counted.select(
        "teamid", "gamepk", "game_no", "gamedate", "opponentid", outcome.alias("outcome"), "runs_for", "runs_against",
        "wins", "losses", "ties",
    )


TEAM_GAME_LOG_SQL = f"""
SELECT teamid, gamepk,
       CAST(row_number() OVER w AS BIGINT) AS game_no, gamedate, opponentid,
       CASE WHEN runs_for > runs_against THEN 'W' WHEN runs_for < runs_against THEN 'L' ELSE 'T' END
           AS outcome,
       runs_for, runs_against,
       CAST(sum(CASE WHEN runs_for > runs_against THEN 1 ELSE 0 END) OVER w AS BIGINT) AS wins,
       CAST(sum(CASE WHEN runs_for < runs_against THEN 1 ELSE 0 END) OVER w AS BIGINT) AS losses,
       CAST(sum(CASE WHEN runs_for = runs_against THEN 1 ELSE 0 END) OVER w AS BIGINT) AS ties
FROM {_SIDES_SQL} s
WHERE gamedate IS NOT NULL
WINDOW w AS (PARTITION BY teamid ORDER BY gamedate, gamepk
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def team_win_streaks(game: DataFrame) -> DataFrame:
    """Each team's longest run of consecutive wins and the game that ended it.

    Gaps and islands: a running count of non-wins numbers each streak; the
    streak's length and last game come from an aggregate per (team, streak).
    """
    sides = team_sides(game.where(F.col("gamedate").isNotNull()), ["gamedate"])
    marked = running_totals(sides, "teamid", "gamedate", "gamepk", {"streak_id": ~_win()}).withColumn("win", _win())
    streaks = marked.where("win").groupBy("teamid", "streak_id").agg(
        F.count(F.lit(1)).alias("length"),
        F.max_by("gamepk", F.struct("gamedate", "gamepk")).alias("end_gamepk"),
    )
    best = streaks.groupBy("teamid").agg(
        F.max_by(
            F.struct("length", "end_gamepk"), F.struct(F.col("length"), -F.col("streak_id"))
        ).alias("b")
    )
    teams = sides.select("teamid").distinct()
    return teams.join(best, teams["teamid"].eqNullSafe(best["teamid"]), "left").select(
        teams["teamid"],
        F.coalesce(F.col("b.length"), F.lit(0)).cast("bigint").alias("longest_streak"),
        F.col("b.end_gamepk").alias("streak_end_gamepk"),
    )


TEAM_WIN_STREAKS_SQL = f"""
WITH s AS (
  SELECT teamid, gamepk, gamedate, runs_for > runs_against AS win,
         sum(CASE WHEN runs_for > runs_against THEN 0 ELSE 1 END)
           OVER (PARTITION BY teamid ORDER BY gamedate, gamepk
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak_id
  FROM {_SIDES_SQL} x WHERE gamedate IS NOT NULL),
st AS (
  SELECT teamid, streak_id, count(*) AS length, arg_max(gamepk, (gamedate, gamepk)) AS end_gamepk
  FROM s WHERE win GROUP BY teamid, streak_id),
best AS (
  SELECT teamid, arg_max(length, (length, -streak_id)) AS length,
         arg_max(end_gamepk, (length, -streak_id)) AS end_gamepk
  FROM st GROUP BY teamid)
SELECT t.teamid, CAST(coalesce(b.length, 0) AS BIGINT) AS longest_streak,
       b.end_gamepk AS streak_end_gamepk
FROM (SELECT DISTINCT teamid FROM s) t LEFT JOIN best b ON t.teamid IS NOT DISTINCT FROM b.teamid
"""


def runs_per_half_inning_distribution(linescore: DataFrame) -> DataFrame:
    """Half-innings per runs value and their share of all half-innings."""
    per_value = linescore.groupBy("runs").agg(F.count(F.lit(1)).alias("half_innings"))
    # The total is one number; it comes back to the driver as a literal.
    total = linescore.count()
    share = F.col("half_innings") / F.lit(total) if total else F.lit(None).cast("double")
    return per_value.select("runs", "half_innings", share.alias("share"))


RUNS_PER_HALF_INNING_DISTRIBUTION_SQL = """
SELECT runs, CAST(count(*) AS BIGINT) AS half_innings,
       count(*)::DOUBLE / (SELECT count(*) FROM linescore) AS share
FROM linescore GROUP BY runs
"""


def runs_by_inning(linescore: DataFrame) -> DataFrame:
    runs = F.col("runs")
    out = linescore.groupBy("inning", "half").agg(
        F.count(F.lit(1)).alias("half_innings"),
        F.count(runs).alias("scored_rows"),
        F.sum(runs).cast("bigint").alias("runs"),
    )
    return out.withColumn(
        "avg_runs",
        F.when(F.col("scored_rows") > 0, F.col("runs") / F.col("scored_rows")).cast("double"),
    )


RUNS_BY_INNING_SQL = """
SELECT inning, half, CAST(count(*) AS BIGINT) AS half_innings,
       CAST(count(runs) AS BIGINT) AS scored_rows, CAST(sum(runs) AS BIGINT) AS runs,
       CASE WHEN count(runs) > 0 THEN sum(runs)::DOUBLE / count(runs) END AS avg_runs
FROM linescore GROUP BY inning, half
"""


def win_expectancy_by_state(linescore: DataFrame, game: DataFrame) -> DataFrame:
    """Empirical chance that the batting side wins, by inning, half and lead."""
    g = game.where(is_decided()).select("gamepk", "awayteamscore", "hometeamscore")
    half = F.col("half")
    won = ((half == 0) & (F.col("awayteamscore") > F.col("hometeamscore"))) | (
        (half == 1) & (F.col("hometeamscore") > F.col("awayteamscore"))
    )
    out = (
        linescore.select("gamepk", "inning", "half", "battingteam_score_diff")
        .join(g, "gamepk", "inner")
        .groupBy("inning", "half", "battingteam_score_diff")
        .agg(F.count(F.lit(1)).alias("states"), _count(won).alias("wins"))
    )
    return out.withColumn("win_rate", (F.col("wins") / F.col("states")).cast("double"))


WIN_EXPECTANCY_BY_STATE_SQL = """
SELECT l.inning, l.half, l.battingteam_score_diff, CAST(count(*) AS BIGINT) AS states,
       CAST(count(*) FILTER (WHERE (l.half = 0 AND g.awayteamscore > g.hometeamscore)
                            OR (l.half = 1 AND g.hometeamscore > g.awayteamscore)) AS BIGINT) AS wins,
       count(*) FILTER (WHERE (l.half = 0 AND g.awayteamscore > g.hometeamscore)
                         OR (l.half = 1 AND g.hometeamscore > g.awayteamscore))::DOUBLE / count(*)
           AS win_rate
FROM linescore l JOIN game g ON l.gamepk = g.gamepk
WHERE g.awayteamscore IS NOT NULL AND g.hometeamscore IS NOT NULL
  AND g.awayteamscore <> g.hometeamscore
GROUP BY 1, 2, 3
"""


def walk_off_wins(linescore: DataFrame, game: DataFrame) -> DataFrame:
    """Home wins whose last half-inning was the home side batting while trailing or level."""
    last = linescore.groupBy("gamepk").agg(
        F.max_by(
            F.struct("inning", "half", "battingteam_score_diff"), F.struct("inning", "half")
        ).alias("last")
    )
    home_wins = game.where(
        both_scored() & (F.col("hometeamscore") > F.col("awayteamscore"))
    ).select("gamepk", "hometeamid")
    return (
        home_wins.join(last, "gamepk", "inner")
        .where((F.col("last.half") == 1) & (F.col("last.battingteam_score_diff") <= 0))
        .select(
            "gamepk", "hometeamid", F.col("last.inning").alias("inning"),
            F.col("last.battingteam_score_diff").alias("deficit"),
        )
    )


WALK_OFF_WINS_SQL = """
WITH last AS (
  SELECT gamepk, arg_max(inning, (inning, half)) AS inning, arg_max(half, (inning, half)) AS half,
         arg_max(battingteam_score_diff, (inning, half)) AS diff
  FROM linescore GROUP BY gamepk)
SELECT g.gamepk, g.hometeamid, l.inning, l.diff AS deficit
FROM game g JOIN last l ON g.gamepk = l.gamepk
WHERE g.hometeamscore > g.awayteamscore AND l.half = 1 AND l.diff <= 0
"""


def lead_changes_per_game(linescore: DataFrame, game: DataFrame) -> DataFrame:
    """Times the lead changed hands per game, from the leads before each half-inning.

    The home lead before each half-inning and the final home lead form a
    sequence per game; a lead counts as changed where its sign differs from the
    last one that was not zero.
    """
    lead = F.when(F.col("half") == 1, F.col("battingteam_score_diff")).otherwise(-F.col("battingteam_score_diff"))
    ahead = F.nullif(F.signum(lead), F.lit(0.0))
    before = Window.partitionBy("gamepk").orderBy("inning", "half").rowsBetween(Window.unboundedPreceding, -1)
    halves = linescore.select("gamepk", "inning", "half", ahead.alias("ahead"))
    games = halves.withColumn("changed", F.col("ahead") != F.last("ahead", ignorenulls=True).over(before)).groupBy("gamepk").agg(
        _count(F.col("changed")).alias("changes"),
        F.max_by("ahead", F.when(F.col("ahead").isNotNull(), F.struct("inning", "half"))).alias("ahead"),
    )
    final = game.where(both_scored()).select("gamepk", F.signum(F.col("hometeamscore") - F.col("awayteamscore")).alias("final"))
    last_change = F.coalesce((F.col("final") != 0) & (F.col("final") != F.col("ahead")), F.lit(False))
    return games.join(final, "gamepk", "left").select("gamepk", (F.col("changes") + last_change.cast("int")).cast("bigint").alias("lead_changes"))


LEAD_CHANGES_PER_GAME_SQL = """
WITH seq AS (
  SELECT gamepk, inning, half,
         CASE WHEN half = 1 THEN battingteam_score_diff ELSE -battingteam_score_diff END AS lead
  FROM linescore
  UNION ALL
  SELECT gamepk, 2147483647, 0, hometeamscore - awayteamscore
  FROM game WHERE awayteamscore IS NOT NULL AND hometeamscore IS NOT NULL
    AND gamepk IN (SELECT gamepk FROM linescore)),
nz AS (
  SELECT gamepk, sign(lead) <> lag(sign(lead)) OVER (PARTITION BY gamepk ORDER BY inning, half) AS changed
  FROM seq WHERE lead <> 0)
SELECT g.gamepk, CAST(coalesce(c.n, 0) AS BIGINT) AS lead_changes
FROM (SELECT DISTINCT gamepk FROM linescore) g
LEFT JOIN (SELECT gamepk, count(*) FILTER (WHERE changed) AS n FROM nz GROUP BY gamepk) c
  ON g.gamepk IS NOT DISTINCT FROM c.gamepk
"""


def extra_inning_games(linescore: DataFrame, game: DataFrame) -> DataFrame:
    innings = linescore.groupBy("gamepk").agg(F.max("inning").alias("innings"))
    return (
        game.where(F.col("scheduledinnings").isNotNull())
        .select("gamepk", "gametype", "scheduledinnings")
        .join(innings, "gamepk", "inner")
        .where(F.col("innings") > F.col("scheduledinnings"))
    )


EXTRA_INNING_GAMES_SQL = """
SELECT g.gamepk, g.gametype, g.scheduledinnings, i.innings
FROM game g JOIN (SELECT gamepk, max(inning) AS innings FROM linescore GROUP BY gamepk) i
  ON g.gamepk = i.gamepk
WHERE g.scheduledinnings IS NOT NULL AND i.innings > g.scheduledinnings
"""


def score_reconciliation(linescore: DataFrame, game: DataFrame) -> DataFrame:
    """Games whose half-inning runs do not add up to a stored final score."""
    runs = F.coalesce(F.col("runs"), F.lit(0))
    sums = linescore.groupBy("gamepk").agg(
        F.sum(F.when(F.col("half") == 0, runs).otherwise(0)).cast("bigint").alias("away_runs"),
        F.sum(F.when(F.col("half") == 1, runs).otherwise(0)).cast("bigint").alias("home_runs"),
    )
    return (
        game.where(both_scored())
        .select("gamepk", "awayteamscore", "hometeamscore")
        .join(sums, "gamepk", "inner")
        .where(
            (F.col("away_runs") != F.col("awayteamscore"))
            | (F.col("home_runs") != F.col("hometeamscore"))
        )
        .select("gamepk", "awayteamscore", "away_runs", "hometeamscore", "home_runs")
    )


SCORE_RECONCILIATION_SQL = """
SELECT g.gamepk, g.awayteamscore, s.away_runs, g.hometeamscore, s.home_runs
FROM game g JOIN (
  SELECT gamepk,
         CAST(sum(CASE WHEN half = 0 THEN coalesce(runs, 0) ELSE 0 END) AS BIGINT) AS away_runs,
         CAST(sum(CASE WHEN half = 1 THEN coalesce(runs, 0) ELSE 0 END) AS BIGINT) AS home_runs
  FROM linescore GROUP BY gamepk) s ON g.gamepk = s.gamepk
WHERE g.awayteamscore IS NOT NULL AND g.hometeamscore IS NOT NULL
  AND (s.away_runs <> g.awayteamscore OR s.home_runs <> g.hometeamscore)
"""


def orphan_detail_rows(game: DataFrame, linescore: DataFrame, runner_play: DataFrame) -> DataFrame:
    """Games with linescore or runner_play rows but no game row."""
    keys = game.select("gamepk")
    parts = []
    for name, df in (("linescore", linescore), ("runner_play", runner_play)):
        counts = df.groupBy("gamepk").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counts.join(keys, "gamepk", "left_anti").select(
                F.lit(name).alias("table_name"), "gamepk", "row_count"
            )
        )
    return parts[0].unionByName(parts[1])


ORPHAN_DETAIL_ROWS_SQL = """
SELECT 'linescore' AS table_name, gamepk, CAST(count(*) AS BIGINT) AS row_count
FROM linescore WHERE gamepk NOT IN (SELECT gamepk FROM game) GROUP BY gamepk
UNION ALL
SELECT 'runner_play', gamepk, CAST(count(*) AS BIGINT)
FROM runner_play WHERE gamepk NOT IN (SELECT gamepk FROM game) GROUP BY gamepk
"""


def team_run_differential_trend(game: DataFrame, games: int = 10, stretch: int = 1000) -> DataFrame:
    """Each team's run differential over its last ``games`` games, after every game.

    No task holds more than about ``stretch`` games of a team.
    """
    sides = team_sides(game.where(F.col("gamedate").isNotNull()), ["gamedate"])
    numbered = running_totals(sides, "teamid", "gamedate", "gamepk", {"game_no": F.lit(1)})
    # A game also lies in the next stretch if a game there looks back on it.
    stretch = max(stretch, games)
    own, last = (F.floor((F.col("game_no") + ahead) / stretch) for ahead in (-1, games - 2))
    spread = numbered.withColumns({"own": own, "part": F.explode(F.array_distinct(F.array(own, last)))})
    recent = Window.partitionBy("teamid", "part").orderBy("game_no").rowsBetween(-(games - 1), Window.currentRow)
    diff = F.col("runs_for") - F.col("runs_against")
    trend = spread.withColumns({"recent_run_diff": F.sum(diff).over(recent).cast("bigint"), "recent_games": F.count(F.lit(1)).over(recent)})
    return trend.where("own = part").select(
        "teamid", "gamepk", "gamedate", "game_no", diff.alias("run_diff"), "recent_run_diff", "recent_games"
    )


TEAM_RUN_DIFFERENTIAL_TREND_SQL = f"""
SELECT teamid, gamepk, gamedate, CAST(row_number() OVER w AS BIGINT) AS game_no,
       runs_for - runs_against AS run_diff,
       CAST(sum(runs_for - runs_against) OVER r AS BIGINT) AS recent_run_diff,
       CAST(count(*) OVER r AS BIGINT) AS recent_games
FROM {_SIDES_SQL} s
WHERE gamedate IS NOT NULL
WINDOW w AS (PARTITION BY teamid ORDER BY gamedate, gamepk),
       r AS (PARTITION BY teamid ORDER BY gamedate, gamepk ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""
