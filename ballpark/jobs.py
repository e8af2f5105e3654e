"""Entry points: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the tables as ``<name>.parquet``.  Queries that load or
merge tables write their results as new snapshots under the cluster's shared
folder (``spark.checkpoint.dir``) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballpark.operators import quality
from ballpark.operators.fold import fold_runner_segments
from ballpark.operators.runs import feed_runs as _feed_runs
from ballpark.operators.scoring import running_score
from ballpark.plans import feed_reports, games, leaderboards, loads, run_ratings, runners, situations, teams
from ballpark.plans.archive import BLOCK_ROWS
from ballpark.sources.tables import feed_member_listing as _feed_member_listing
from ballpark.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# Leaderboards --------------------------------------------------------------

def top_teams_by_wins(spark, tables_dir):
    """Five teams with the most regular-season wins; ties and unscored games count for 'TIE'."""
    (game,) = _t(spark, tables_dir, "game")
    return leaderboards.top_teams_by_wins(game)


def top_teams_by_wins_no_ties(spark, tables_dir):
    """Five teams with the most regular-season wins, tied and unscored games left out."""
    (game,) = _t(spark, tables_dir, "game")
    return leaderboards.top_teams_by_wins(game, include_ties=False)


def stolen_base_leaders(spark, tables_dir):
    """Runners with at least 35 regular-season stolen bases, most first."""
    rp, game = _t(spark, tables_dir, "runner_play", "game")
    return leaderboards.stolen_base_leaders(rp, game)


def extra_bases_taken(spark, tables_dir):
    """Ten runners with the most extra bases taken safely on singles and doubles."""
    (rp,) = _t(spark, tables_dir, "runner_play")
    return leaderboards.extra_bases_taken(rp)


def largest_comeback(spark, tables_dir):
    """The game in which an eventual winner trailed by the most runs."""
    ls, game = _t(spark, tables_dir, "linescore", "game")
    return leaderboards.largest_comeback(ls, game)


def game_deficits(spark, tables_dir):
    """Per decided game, the winner's lowest lead before any of its half-innings."""
    ls, game = _t(spark, tables_dir, "linescore", "game")
    return leaderboards.game_deficits(ls, game)


def most_comeback_wins(spark, tables_dir):
    """Five teams with the most wins after coming to bat trailing."""
    ls, game = _t(spark, tables_dir, "linescore", "game")
    return leaderboards.most_comeback_wins(ls, game)


def most_aggressive_runners(spark, tables_dir):
    """Ten runners with the most aggressive baserunning actions, safe or out."""
    (rp,) = _t(spark, tables_dir, "runner_play")
    return leaderboards.most_aggressive_runners(rp)


def comeback_wins_by_deficit(spark, tables_dir):
    """Number of comeback wins per size of deficit."""
    ls, game = _t(spark, tables_dir, "linescore", "game")
    return leaderboards.comeback_wins_by_deficit(ls, game)


def game_winner_labels(spark, tables_dir):
    """Every game with its winner's name, or 'TIE'."""
    (game,) = _t(spark, tables_dir, "game")
    return leaderboards.game_winner_labels(game)


def runner_play_flags(spark, tables_dir):
    """Baserunning predicates recomputed for every runner_play row."""
    (rp,) = _t(spark, tables_dir, "runner_play")
    return leaderboards.runner_play_flags(rp)


# Teams and games -----------------------------------------------------------

def team_standings(spark, tables_dir):
    """Wins, losses, ties and win share per team and game type."""
    (game,) = _t(spark, tables_dir, "game")
    return teams.team_standings(game)


def team_runs_scored_allowed(spark, tables_dir):
    """Runs scored and allowed and run differential per team."""
    (game,) = _t(spark, tables_dir, "game")
    return teams.team_runs_scored_allowed(game)


def head_to_head_records(spark, tables_dir):
    """Win-loss-tie record of every team against every opponent."""
    (game,) = _t(spark, tables_dir, "game")
    return teams.head_to_head_records(game)


def one_run_game_records(spark, tables_dir):
    """Each team's wins and losses in one-run games."""
    (game,) = _t(spark, tables_dir, "game")
    return teams.one_run_game_records(game)


def shutouts(spark, tables_dir):
    """Each team's shutout wins and losses."""
    (game,) = _t(spark, tables_dir, "game")
    return teams.shutouts(game)


def venue_game_counts(spark, tables_dir):
    """Games and runs per venue."""
    (game,) = _t(spark, tables_dir, "game")
    return teams.venue_game_counts(game)


def daily_game_counts(spark, tables_dir):
    """Games per official date and game type, final and postponed."""
    (game,) = _t(spark, tables_dir, "game")
    return teams.daily_game_counts(game)


def team_game_log(spark, tables_dir):
    """Each team's games in order with its running record."""
    (game,) = _t(spark, tables_dir, "game")
    return teams.team_game_log(game)


def team_win_streaks(spark, tables_dir):
    """Each team's longest winning streak and the game that ended it."""
    (game,) = _t(spark, tables_dir, "game")
    return teams.team_win_streaks(game)


def runs_per_half_inning_distribution(spark, tables_dir):
    """Half-innings per number of runs scored, with their share."""
    (ls,) = _t(spark, tables_dir, "linescore")
    return teams.runs_per_half_inning_distribution(ls)


def runs_by_inning(spark, tables_dir):
    """Run scoring per inning and half."""
    (ls,) = _t(spark, tables_dir, "linescore")
    return teams.runs_by_inning(ls)


def win_expectancy_by_state(spark, tables_dir):
    """Observed chance that the batting side wins, by inning, half and lead."""
    ls, game = _t(spark, tables_dir, "linescore", "game")
    return teams.win_expectancy_by_state(ls, game)


def walk_off_wins(spark, tables_dir):
    """Home wins decided in the home side's last turn at bat while trailing or level."""
    ls, game = _t(spark, tables_dir, "linescore", "game")
    return teams.walk_off_wins(ls, game)


def lead_changes_per_game(spark, tables_dir):
    """Times the lead changed hands in each game."""
    ls, game = _t(spark, tables_dir, "linescore", "game")
    return teams.lead_changes_per_game(ls, game)


def extra_inning_games(spark, tables_dir):
    """Games that went past their scheduled innings."""
    ls, game = _t(spark, tables_dir, "linescore", "game")
    return teams.extra_inning_games(ls, game)


def score_reconciliation(spark, tables_dir):
    """Games whose half-inning runs do not add up to the final score."""
    ls, game = _t(spark, tables_dir, "linescore", "game")
    return teams.score_reconciliation(ls, game)


def orphan_detail_rows(spark, tables_dir):
    """Games with linescore or runner_play rows but no game row."""
    game, ls, rp = _t(spark, tables_dir, "game", "linescore", "runner_play")
    return teams.orphan_detail_rows(game, ls, rp)


# Runners -------------------------------------------------------------------

def runner_baserunning_summary(spark, tables_dir):
    """One baserunning line per runner id."""
    (rp,) = _t(spark, tables_dir, "runner_play")
    return runners.runner_baserunning_summary(rp)


def stolen_base_success_rates(spark, tables_dir):
    """Steal attempts and success rate per runner."""
    (rp,) = _t(spark, tables_dir, "runner_play")
    return runners.stolen_base_success_rates(rp)


def first_to_third_rates(spark, tables_dir):
    """How often each runner on first reached third or home on a single."""
    (rp,) = _t(spark, tables_dir, "runner_play")
    return runners.first_to_third_rates(rp)


def scoring_from_second_rates(spark, tables_dir):
    """How often each runner on second scored on a single."""
    (rp,) = _t(spark, tables_dir, "runner_play")
    return runners.scoring_from_second_rates(rp)


def runner_name_variants(spark, tables_dir):
    """Runner ids stored under more than one spelling."""
    (rp,) = _t(spark, tables_dir, "runner_play")
    return runners.runner_name_variants(rp)


def canonical_runner_names(spark, tables_dir):
    """The most frequent spelling of each runner's name."""
    (rp,) = _t(spark, tables_dir, "runner_play")
    return runners.canonical_runner_names(rp)


def approx_distinct_runners(spark, tables_dir):
    """Estimated distinct runners per game type."""
    rp, game = _t(spark, tables_dir, "runner_play", "game")
    return runners.approx_distinct_runners(rp, game)


# Feeds: reading, ordering, folding -----------------------------------------

def feed_member_listing(spark, tables_dir):
    """Archive members each feed's load reads, in order."""
    (ff,) = _t(spark, tables_dir, "feed_files")
    return _feed_member_listing(ff)


def conform_feed_columns(spark, tables_dir):
    """Linescores feed rows aligned to the linescore table's columns and types."""
    (lf,) = _t(spark, tables_dir, "linescore_feed")
    return loads.conform_to_linescore(lf)


def latest_game_versions(spark, tables_dir):
    """Latest version of every game in the games feed, without gating."""
    (gf,) = _t(spark, tables_dir, "game_feed")
    return loads.latest_game_versions(gf)


def first_arrival_linescores(spark, tables_dir):
    """First-arriving feed row of every half-inning, with its copies."""
    (lf,) = _t(spark, tables_dir, "linescore_feed")
    return loads.first_arrival_linescores(lf)


def feed_runs(spark, tables_dir):
    """Run number, position and length of every runners feed row."""
    (rf,) = _t(spark, tables_dir, "runner_feed")
    return _feed_runs(rf, block_rows=BLOCK_ROWS)


def half_inning_running_score(spark, tables_dir):
    """Batting side's score and lead before every linescores feed row."""
    (lf,) = _t(spark, tables_dir, "linescore_feed")
    return running_score(lf)


def runner_segment_fold(spark, tables_dir):
    """Runner movement segments folded into one row per run."""
    (rf,) = _t(spark, tables_dir, "runner_feed")
    return fold_runner_segments(rf, block_rows=BLOCK_ROWS)


def runner_plays_home_normalized(spark, tables_dir):
    """The segment fold with later outs at home recorded as 'HM'."""
    (rf,) = _t(spark, tables_dir, "runner_feed")
    return fold_runner_segments(rf, normalize_home=True, block_rows=BLOCK_ROWS)


# Feeds: quality ------------------------------------------------------------

def feed_type_violations(spark, tables_dir):
    """Every feed value that fails its type or a required-value rule."""
    gf, lf, rf = _t(spark, tables_dir, "game_feed", "linescore_feed", "runner_feed")
    return quality.feed_type_violations(gf, lf, rf)


def inning_sequence_violations(spark, tables_dir):
    """Linescores rows failing the game-start and inning-order checks."""
    (lf,) = _t(spark, tables_dir, "linescore_feed")
    return quality.inning_sequence_violations(lf, quality.linescore_feed_violations(lf))


def strict_inning_violations(spark, tables_dir):
    """Inning-order problems including repeats and missing bottom halves."""
    (lf,) = _t(spark, tables_dir, "linescore_feed")
    return quality.strict_inning_violations(lf, quality.linescore_feed_violations(lf))


def file_acceptance_report(spark, tables_dir):
    """Per feed member: rows, bad rows and whether the load accepts it."""
    ff, gf, lf, rf = _t(spark, tables_dir, "feed_files", "game_feed", "linescore_feed", "runner_feed")
    return quality.file_acceptance_report(ff, gf, lf, rf)


def feed_quality_summary(spark, tables_dir):
    """Files, rows and rejections per feed."""
    return feed_reports.feed_quality_summary(file_acceptance_report(spark, tables_dir))


def required_field_violations(spark, tables_dir):
    """NULL counts in required columns."""
    gf, game, ls, rp = _t(spark, tables_dir, "game_feed", "game", "linescore", "runner_play")
    return quality.required_field_violations(gf, game, ls, rp)


def duplicate_key_violations(spark, tables_dir):
    """Feed keys that occur in more than one row."""
    gf, lf = _t(spark, tables_dir, "game_feed", "linescore_feed")
    return feed_reports.duplicate_key_violations(gf, lf)


def duplicate_feed_rows(spark, tables_dir):
    """Lines repeated verbatim inside one feed file."""
    gf, lf = _t(spark, tables_dir, "game_feed", "linescore_feed")
    return quality.duplicate_feed_rows(gf, lf)


def playid_format_check(spark, tables_dir):
    """Runner feed play ids that are not canonical lower-case UUIDs."""
    (rf,) = _t(spark, tables_dir, "runner_feed")
    return quality.playid_format_check(rf)


def game_version_history(spark, tables_dir):
    """How many versions each game had and whether they changed it."""
    (gf,) = _t(spark, tables_dir, "game_feed")
    return feed_reports.game_version_history(gf)


def feed_arrival_lag(spark, tables_dir):
    """Hours between a game's start and its first linescores."""
    ff, gf, lf = _t(spark, tables_dir, "feed_files", "game_feed", "linescore_feed")
    return feed_reports.feed_arrival_lag(ff, gf, lf)


def ignored_same_date_corrections(spark, tables_dir):
    """Game versions ignored only because their date equals the winner's."""
    ff, gf = _t(spark, tables_dir, "feed_files", "game_feed")
    return feed_reports.ignored_same_date_corrections(ff, gf)


# Loads ---------------------------------------------------------------------

def _feeds(spark, tables_dir):
    return _t(spark, tables_dir, "feed_files", "game_feed", "linescore_feed", "runner_feed")


def _load_one(spark, tables_dir, feed, job, skip_bad=False, stored_table=None):
    from ballpark.plans import archive
    from ballpark.sources.tables import new_job_dir

    ff, gf, lf, rf = _feeds(spark, tables_dir)
    feed_table = {"games": gf, "linescores": lf, "runners": rf}[feed]
    stored = read_table(spark, tables_dir, stored_table) if stored_table else None
    out_dir = new_job_dir(spark, job)
    archive.load_feed(spark, feed, ff, feed_table, out_dir, skip_bad=skip_bad, stored=stored)
    spec = archive.FEED_LOADS[feed]
    return archive.current_table(spark, out_dir, spec.table, spec.schema)


def load_games(spark, tables_dir):
    """Load the games members into a new game table."""
    return _load_one(spark, tables_dir, "games", "load_games")


def load_linescores(spark, tables_dir):
    """Load the linescores members into a new linescore table."""
    return _load_one(spark, tables_dir, "linescores", "load_linescores")


def load_runner_plays(spark, tables_dir):
    """Load the runners members into a new runner_play table."""
    return _load_one(spark, tables_dir, "runners", "load_runner_plays")


def load_linescores_skip_bad_files(spark, tables_dir):
    """Load linescores, skipping each bad file on its own."""
    return _load_one(spark, tables_dir, "linescores", "load_linescores_skip_bad", skip_bad=True)


def merge_games_into_table(spark, tables_dir):
    """Merge the games feed into the stored game table."""
    return _load_one(spark, tables_dir, "games", "merge_games", stored_table="game")


def append_linescores_to_table(spark, tables_dir):
    """Add the linescores feed's unseen half-innings to the stored table."""
    return _load_one(spark, tables_dir, "linescores", "append_linescores", stored_table="linescore")


def append_runner_plays_to_table(spark, tables_dir):
    """Add the runners feed's unseen runner plays to the stored table."""
    return _load_one(spark, tables_dir, "runners", "append_runner_plays", stored_table="runner_play")


def load_archive(spark, tables_dir):
    """Load all three feeds into new tables and return the file report."""
    from ballpark.plans import archive
    from ballpark.sources.tables import new_job_dir

    return archive.load_archive(spark, *_feeds(spark, tables_dir), new_job_dir(spark, "load_archive"))


def load_archive_in_runs(spark, tables_dir, files_per_commit=8, commits_per_run=3):
    """Load the archives in bounded runs that each resume where the last one stopped.

    Every run makes at most ``commits_per_run`` commits, as a scheduler with a
    time budget would; runs repeat until a run finds nothing left to commit.  A
    commit takes ``files_per_commit`` files, or a twelfth of all if that is more,
    so that large loads need no more runs.  The tables end as one uninterrupted load.
    """
    from ballpark.plans import archive
    from ballpark.sources.store import open_store
    from ballpark.sources.tables import new_job_dir

    feeds = _feeds(spark, tables_dir)
    out_dir = new_job_dir(spark, "load_archive_in_runs")
    files_per_commit = max(files_per_commit, -(-feeds[0].count() // 12))

    def state():
        return [open_store(spark, f"{out_dir}/{s.table}").commit for s in archive.FEED_LOADS.values()]

    while True:
        before = state()
        report = archive.load_archive(
            spark, *feeds, out_dir, files_per_commit=files_per_commit, max_commits=commits_per_run
        )
        if state() == before:
            return report


def season_leaderboards(spark, tables_dir):
    """Load the archives and return all six leaderboards."""
    from ballpark.plans import archive
    from ballpark.sources.tables import new_job_dir

    out_dir = new_job_dir(spark, "season_leaderboards")
    archive.load_archive(spark, *_feeds(spark, tables_dir), out_dir)
    t = archive.loaded_tables(spark, out_dir)
    return leaderboards.season_boards(t["game"], t["linescore"], t["runner_play"])


def leaderboard_changes_after_load(spark, tables_dir):
    """What loading the feeds into the stored tables changes on the six leaderboards."""
    stored = _t(spark, tables_dir, "game", "linescore", "runner_play")
    loads = (merge_games_into_table, append_linescores_to_table, append_runner_plays_to_table)
    updated = [load(spark, tables_dir) for load in loads]
    return leaderboards.board_changes(leaderboards.season_boards(*stored), leaderboards.season_boards(*updated))


# Approximate answers -------------------------------------------------------

def approx_top_aggressive_runners(spark, tables_dir):
    """Runners with over 1% of aggressive actions, counts within 0.1%."""
    from ballpark.plans import approx

    (rp,) = _t(spark, tables_dir, "runner_play")
    return approx.approx_top_aggressive_runners(rp)


def approx_deficit_quantiles(spark, tables_dir):
    """Approximate quantiles of the winners' deficits."""
    from ballpark.plans import approx

    ls, game = _t(spark, tables_dir, "linescore", "game")
    return approx.approx_deficit_quantiles(ls, game)


# Models --------------------------------------------------------------------

def win_probability_model(spark, tables_dir):
    """Modelled chance that the batting side wins, for every observed game state."""
    from ballpark.plans import models

    ls, game = _t(spark, tables_dir, "linescore", "game")
    return models.fit_win_probability(ls, game).scored


def steal_success_model(spark, tables_dir):
    """Modelled success chance of every steal attempt."""
    from ballpark.plans import models

    rp, game = _t(spark, tables_dir, "runner_play", "game")
    return models.fit_steal_success(rp, game).scored


def game_outcome_prediction(spark, tables_dir):
    """Home-win chance of every decided game from both teams' records before it."""
    from ballpark.plans import models

    (game,) = _t(spark, tables_dir, "game")
    return models.fit_game_outcome(game).scored


def runner_profile_clusters(spark, tables_dir):
    """Each runner's baserunning rates and profile cluster."""
    from ballpark.plans import models

    (rp,) = _t(spark, tables_dir, "runner_play")
    return models.fit_runner_profiles(rp).scored


# Ratings -------------------------------------------------------------------

def team_pagerank(spark, tables_dir):
    """PageRank of teams over who beat whom."""
    from ballpark.plans import ratings

    (game,) = _t(spark, tables_dir, "game")
    return ratings.team_pagerank(game)


def team_elo_ratings(spark, tables_dir):
    """Elo ratings after every scored game in order."""
    from ballpark.plans import ratings

    (game,) = _t(spark, tables_dir, "game")
    return ratings.team_elo_ratings(game)


def team_run_differential_trend(spark, tables_dir):
    """Each team's run differential over its last ten games."""
    (game,) = _t(spark, tables_dir, "game")
    return teams.team_run_differential_trend(game)


def runs_charged_by_pitcher(spark, tables_dir):
    """Runs, earned runs and RBI runs per responsible pitcher."""
    ff, rf = _t(spark, tables_dir, "feed_files", "runner_feed")
    return runners.runs_charged_by_pitcher(ff, rf)


# Situations ----------------------------------------------------------------

def run_expectancy_matrix(spark, tables_dir):
    """Average runs to the end of the half-inning from each state of outs and bases."""
    rp, situation = _t(spark, tables_dir, "runner_play", "play_situation")
    return situations.run_expectancy_matrix(rp, situation)


def steal_run_values(spark, tables_dir):
    """What each runner's steal attempts were worth in runs."""
    rp, situation = _t(spark, tables_dir, "runner_play", "play_situation")
    return situations.steal_run_values(rp, situation)


def runner_advancement_by_out_state(spark, tables_dir):
    """How often runners try for an extra base and make it, by outs."""
    rp, situation = _t(spark, tables_dir, "runner_play", "play_situation")
    return situations.runner_advancement_by_out_state(rp, situation)


def game_turning_points(spark, tables_dir):
    """The half-inning of each decided game that helped the winner most."""
    ls, game = _t(spark, tables_dir, "linescore", "game")
    return games.game_turning_points(ls, game)


def game_box_scores(spark, tables_dir):
    """One printable line score per game."""
    game, ls = _t(spark, tables_dir, "game", "linescore")
    return games.game_box_scores(game, ls)


def game_scoring_plays(spark, tables_dir):
    """Every play that brought runs, who scored, and the score after it."""
    return games.game_scoring_plays(*_t(spark, tables_dir, "runner_play", "play_situation"))


def schedule_adjusted_run_ratings(spark, tables_dir):
    """Scoring, run prevention and venue effects, adjusted for one another and for playing at home."""
    (game,) = _t(spark, tables_dir, "game")
    return run_ratings.schedule_adjusted_run_ratings(game)
