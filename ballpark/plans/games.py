"""Reports with one row per game: printable line scores and turning points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.functions.baseball import is_decided, winner_batting
from ballpark.plans.teams import win_expectancy_by_state


def _line(half: int) -> Column:
    """Runs of one side for every inning that either side has, 'x' where unknown or not played."""

    def runs_in(inning: Column) -> Column:
        own = F.filter("halves", lambda h: (h["inning"] == inning) & (h["half"] == half))
        return F.coalesce(F.get(own, F.lit(0))["runs"].cast("string"), F.lit("x"))

    innings = F.array_sort(F.array_distinct(F.transform("halves", lambda h: h["inning"])))
    return F.array_join(F.transform(innings, runs_in), " ")


def game_box_scores(game: DataFrame, linescore: DataFrame) -> DataFrame:
    """One line score per game that has half-innings.

    Runs are the scores stored with the game; hits, errors and runners left on
    base are summed over the side's half-innings.
    """
    sums = [
        F.sum(F.when(F.col("half") == half, F.coalesce(c, F.lit(0))).otherwise(0)).alias(f"{side}_{c}")
        for c in ("hits", "errors", "leftonbase")
        for half, side in enumerate(("away", "home"))
    ]
    # A game has a few dozen half-innings at most, so its array stays small.
    halves = linescore.groupBy("gamepk").agg(F.collect_list(F.struct("inning", "half", "runs")).alias("halves"), *sums)
    return game.join(halves, "gamepk").select(
        "gamepk", "officialdate", "awayteamname", "hometeamname",
        _line(0).alias("away_line"), _line(1).alias("home_line"),
        F.col("awayteamscore").alias("away_runs"), F.col("hometeamscore").alias("home_runs"),
        "away_hits", "home_hits", "away_errors", "home_errors", "away_leftonbase", "home_leftonbase",
    )


GAME_BOX_SCORES_SQL = """
WITH inning AS (
  SELECT gamepk, inning,
         coalesce(CAST(max(runs) FILTER (WHERE half = 0) AS VARCHAR), 'x') AS away,
         coalesce(CAST(max(runs) FILTER (WHERE half = 1) AS VARCHAR), 'x') AS home
  FROM linescore GROUP BY gamepk, inning),
line AS (
  SELECT gamepk, string_agg(away, ' ' ORDER BY inning) AS away_line, string_agg(home, ' ' ORDER BY inning) AS home_line
  FROM inning GROUP BY gamepk),
total AS (
  SELECT gamepk, half, sum(hits) AS hits, sum(errors) AS errors, sum(leftonbase) AS leftonbase
  FROM linescore GROUP BY gamepk, half)
SELECT g.gamepk, officialdate, awayteamname, hometeamname, away_line, home_line,
       awayteamscore AS away_runs, hometeamscore AS home_runs,
       CAST(coalesce(a.hits, 0) AS BIGINT) AS away_hits, CAST(coalesce(h.hits, 0) AS BIGINT) AS home_hits,
       CAST(coalesce(a.errors, 0) AS BIGINT) AS away_errors, CAST(coalesce(h.errors, 0) AS BIGINT) AS home_errors,
       CAST(coalesce(a.leftonbase, 0) AS BIGINT) AS away_leftonbase, CAST(coalesce(h.leftonbase, 0) AS BIGINT) AS home_leftonbase
FROM game g JOIN line ON line.gamepk = g.gamepk
LEFT JOIN total a ON a.gamepk = g.gamepk AND a.half = 0
LEFT JOIN total h ON h.gamepk = g.gamepk AND h.half = 1
"""


def game_turning_points(linescore: DataFrame, game: DataFrame) -> DataFrame:
    """The half-inning of every decided game that raised the winner's chance the most.

    Chances are the shares of games won from the same inning, half and lead.
    The winner's chance after the last half-inning is one.
    """
    state = ["inning", "half", "battingteam_score_diff"]
    rates = win_expectancy_by_state(linescore, game).select(*state, "win_rate")
    winner = F.when(F.col("awayteamscore") > F.col("hometeamscore"), F.col("awayteamid")).otherwise(F.col("hometeamid"))
    won = game.where(is_decided()).select("gamepk", "awayteamscore", "hometeamscore", winner.alias("winnerid"))
    halves = linescore.select("gamepk", *state).join(won, "gamepk").join(rates, state)
    chance = F.when(winner_batting(), F.col("win_rate")).otherwise(1 - F.col("win_rate"))
    after = F.coalesce(F.lead("chance").over(Window.partitionBy("gamepk").orderBy("inning", "half")), F.lit(1.0))
    swings = halves.withColumn("chance", chance).withColumn("swing", F.round(after - F.col("chance"), 6))
    # Among equal swings the earliest half-inning is the greatest struct.
    place = F.struct("swing", -F.col("inning"), -F.col("half"))
    best = swings.groupBy("gamepk").agg(F.max_by(F.struct("winnerid", "inning", "half", "chance", "swing"), place).alias("best"))
    return best.select("gamepk", "best.winnerid", "best.inning", "best.half", F.col("best.chance").alias("chance_before"), "best.swing")


def game_scoring_plays(runner_play: DataFrame, play_situation: DataFrame) -> DataFrame:
    """The scoring summary of every game: each play that brought runs, who scored, and the score after it.

    A run is a runner safe at home on a play whose half-inning's side is known;
    the top half scores for the away side.  Runners of a play are joined before
    its situation is looked up, so the larger table shuffles as one row per play.
    """
    play = ["gamepk", "atbatindex", "playindex"]
    runs = runner_play.where(~F.col("is_out") & (F.col("endbase") == "HM")).groupBy(*play).agg(
        F.count("*").alias("runs"),
        # A play has four runners at most.
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("runnerid", "runnerfullname"))), lambda r: r["runnerfullname"]), ", ").alias("scorers"),
    )
    sides = play_situation.where("half IN (0, 1)").select(*play, "inning", "half")
    in_order = Window.partitionBy("gamepk").orderBy("atbatindex", "playindex")
    score = [F.sum(F.when(F.col("half") == half, F.col("runs")).otherwise(0)).over(in_order) for half in (0, 1)]
    scored = runs.join(sides, play).withColumns({"away_score": score[0], "home_score": score[1]})
    lead = F.when(F.col("half") == 0, F.col("away_score") - F.col("home_score")).otherwise(F.col("home_score") - F.col("away_score"))
    return scored.select(
        *play, "inning", "half", "runs", "scorers", "away_score", "home_score",
        ((lead > 0) & (lead - F.col("runs") <= 0)).alias("takes_lead"),
    )


GAME_SCORING_PLAYS_SQL = """
WITH play AS (
  SELECT gamepk, atbatindex, playindex, any_value(inning) AS inning, any_value(half) AS half, count(*) AS runs,
         string_agg(runnerfullname, ', ' ORDER BY runnerid) AS scorers
  FROM runner_play JOIN play_situation USING (gamepk, atbatindex, playindex)
  WHERE NOT is_out AND endbase = 'HM' AND half IN (0, 1)
  GROUP BY gamepk, atbatindex, playindex),
total AS (
  SELECT *, CAST(sum(runs * (1 - half)) OVER w AS BIGINT) AS away_score, CAST(sum(runs * half) OVER w AS BIGINT) AS home_score
  FROM play WINDOW w AS (PARTITION BY gamepk ORDER BY atbatindex, playindex))
SELECT *, CASE half WHEN 0 THEN away_score > home_score AND away_score - runs <= home_score
                    ELSE home_score > away_score AND home_score - runs <= away_score END AS takes_lead
FROM total
"""
