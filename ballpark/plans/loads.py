"""Loading the feeds into the typed ``game``, ``linescore`` and ``runner_play`` tables.

Each load selects its feed's archive members by name suffix, gates files (the
first bad file and every later file are not loaded), transforms the loaded
rows and resolves repeated keys:

* games: the latest version of each game wins (by ``gamedate``);
* linescores: scores before each half-inning are computed inside each file,
  then the first arrival of each half-inning key wins;
* runners: movement segments fold into one row per runner and play, then the
  first arrival of each key wins.

The functions return DataFrames; :mod:`ballpark.sources.sinks` writes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.functions.parsing import parse_date, parse_int, parse_timestamp
from ballpark.operators import quality
from ballpark.operators.fold import fold_runs
from ballpark.operators.scoring import running_score
from ballpark.operators.versions import (
    first_arrivals,
    insert_if_absent,
    latest_versions,
    upsert_latest,
    with_arrival,
)
from ballpark.schemas import (
    GAME_COLUMNS,
    GAME_KEY,
    LINESCORE_COLUMNS,
    LINESCORE_KEY,
    LINESCORE_SCHEMA,
    RUNNER_PLAY_COLUMNS,
    RUNNER_PLAY_KEY,
)
from ballpark.sources.tables import feed_rows

# games feed columns parsed as 32-bit integers.
_GAME_INTS = {
    "sportid", "awayteamid", "awayteamscore", "hometeamid", "hometeamscore", "venueid",
    "scheduledinnings",
}


def typed_game_columns():
    """Expressions that parse the 16 positional games fields into the game types."""
    cols = []
    for c in GAME_COLUMNS:
        if c == "gamepk":
            cols.append(parse_int(c, wide=True).alias(c))
        elif c == "gamedate":
            cols.append(parse_timestamp(c).alias(c))
        elif c == "officialdate":
            cols.append(parse_date(c).alias(c))
        elif c in _GAME_INTS:
            cols.append(parse_int(c).alias(c))
        else:
            cols.append(F.col(c))
    return cols


def typed_game_rows(game_feed: DataFrame) -> DataFrame:
    """Games feed rows parsed into the game column types, with their position."""
    return game_feed.select("file_seq", "row_idx", *typed_game_columns())


def typed_games_from_files(game_rows: DataFrame) -> DataFrame:
    """Typed games rows of the files in which every value parses (a file is kept or dropped whole)."""
    bad = quality.game_feed_violations(game_rows, require_key=False).select("file_seq").distinct()
    return typed_game_rows(game_rows.join(bad, "file_seq", "left_anti"))


def clean_game_rows(game_feed: DataFrame) -> DataFrame:
    """Parsed games rows with no value that fails its type (and a present key)."""
    failed = F.greatest(*(F.coalesce(bad, F.lit(False)) for _, bad in quality.game_checks()))
    return typed_game_rows(game_feed.where(~failed))


def latest_game_versions(game_feed: DataFrame) -> DataFrame:
    """One latest version per game over every parseable games feed row (no gating)."""
    rows = with_arrival(clean_game_rows(game_feed), 1)
    return latest_versions(rows, GAME_KEY, "gamedate", GAME_COLUMNS)


def load_games(
    feed_files: DataFrame, game_feed: DataFrame, stored: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Games members -> game table (latest version per game) and the file report.

    With ``stored``, the stored rows count as each key's first arrival: a
    stored game is replaced only by a version with a strictly later date.
    """
    rows = feed_rows(game_feed, feed_files, "games")
    report = quality.games_report(feed_files, rows)
    return merge_games(stored, quality.loaded_rows(rows, report, "games")), report


def merge_games(
    stored: DataFrame | None, loaded: DataFrame, only_new: bool = False
) -> DataFrame:
    """Upsert accepted games feed rows into a stored game table (or into nothing).

    Versions replace stored rows, so the result is always the whole table.
    """
    return upsert_latest(stored, typed_game_rows(loaded), GAME_KEY, "gamedate", GAME_COLUMNS)


def conform_to_linescore(linescore_feed: DataFrame) -> DataFrame:
    """Feed rows aligned to the linescore table by case-insensitive column name.

    Values are cast to INT after trimming spaces; runs '' becomes NULL; table
    columns the feed lacks are NULL.  Rows with any other non-integer value
    are dropped.  ``file_seq`` and ``row_idx`` pass through.
    """
    by_lower = {c.lower(): c for c in linescore_feed.columns}
    cols, bad = [], F.lit(False)
    types = {f.name: f.dataType.simpleString() for f in LINESCORE_SCHEMA.fields}
    for name in LINESCORE_COLUMNS:
        src = by_lower.get(name)
        if src is None:
            cols.append(F.lit(None).cast(types[name]).alias(name))
            continue
        parsed = parse_int(src, wide=(types[name] == "bigint"))
        raw = F.col(src)
        if name == "runs":
            bad = bad | (raw.isNotNull() & (raw != "") & parsed.isNull())
        else:
            bad = bad | parsed.isNull()
        cols.append(parsed.alias(name))
    return linescore_feed.where(~bad).select("file_seq", "row_idx", *cols)


def scored_linescore_rows(linescore_feed: DataFrame) -> DataFrame:
    """Feed rows in table shape, with the score and lead before each half-inning."""
    scored = running_score(linescore_feed, keep=["battingteamid", "hits", "errors", "leftonbase"])
    return scored.select(
        "file_seq", "row_idx", "gamepk", "inning", "half",
        parse_int("battingteamid").alias("battingteamid"), "runs",
        parse_int("hits").alias("hits"), parse_int("errors").alias("errors"),
        parse_int("leftonbase").alias("leftonbase"),
        "battingteam_score", "battingteam_score_diff",
    )


def load_linescores(
    feed_files: DataFrame,
    linescore_feed: DataFrame,
    stored: DataFrame | None = None,
    skip_bad: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Linescores members -> linescore table and the file report.

    Scores restart in each file (computed before duplicates are dropped, so a
    repeated half-inning still raises later scores of its game); then the
    first arrival of each (gamepk, inning, half) wins.  ``skip_bad`` skips
    each bad file on its own instead of stopping at the first.
    """
    rows = feed_rows(linescore_feed, feed_files, "linescores")
    report = quality.linescores_report(feed_files, rows, skip_bad)
    return merge_linescores(stored, quality.loaded_rows(rows, report, "linescores")), report


def merge_linescores(
    stored: DataFrame | None, loaded: DataFrame, only_new: bool = False
) -> DataFrame:
    """Score accepted linescores feed rows per file and add the unseen half-innings."""
    return insert_if_absent(
        stored, scored_linescore_rows(loaded), LINESCORE_KEY, LINESCORE_COLUMNS,
        only_new=only_new,
    )


def first_arrival_linescores(linescore_feed: DataFrame) -> DataFrame:
    """Per half-inning key, the first-arriving feed row, its runs and its copies."""
    rows = linescore_feed.select(
        "file_seq", "row_idx",
        parse_int("gamePk", wide=True).alias("gamepk"),
        parse_int("inning").alias("inning"),
        parse_int("half").alias("half"),
        parse_int("runs").alias("runs"),
    ).where(F.col("gamepk").isNotNull() & F.col("inning").isNotNull() & F.col("half").isNotNull())
    out = first_arrivals(
        with_arrival(rows, 1), LINESCORE_KEY, LINESCORE_KEY + ["file_seq", "row_idx", "runs"], copies="copies"
    )
    return out


def load_runner_plays(
    feed_files: DataFrame, runner_feed: DataFrame, stored: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Runners members -> runner_play table and the file report.

    Each run of segments in a loaded file folds into one row; then the first
    arriving run of each (gamepk, atbatindex, playindex, runnerid) wins, which
    drops later non-adjacent runs of a key and games sent again.
    """
    rows = feed_rows(runner_feed, feed_files, "runners")
    report = quality.runners_report(feed_files, rows)
    return merge_runner_plays(stored, quality.loaded_rows(rows, report, "runners")), report


def merge_runner_plays(
    stored: DataFrame | None, loaded: DataFrame, only_new: bool = False
) -> DataFrame:
    """Fold accepted runners feed rows per file and add the unseen runner plays.

    A run's arrival is its file and first row.
    """
    folded = fold_runs(loaded).withColumnRenamed("run_no", "row_idx")
    return insert_if_absent(stored, folded, RUNNER_PLAY_KEY, RUNNER_PLAY_COLUMNS, only_new=only_new)


# The same queries in SQL, used to check them -------------------------------

def _typed_games_sql(source: str) -> str:
    from ballpark.functions.parsing import sql_date, sql_int, sql_timestamp

    cols = []
    for c in GAME_COLUMNS:
        if c == "gamepk":
            cols.append(f"{sql_int(c, True)} AS {c}")
        elif c == "gamedate":
            cols.append(f"{sql_timestamp(c)} AS {c}")
        elif c == "officialdate":
            cols.append(f"{sql_date(c)} AS {c}")
        elif c in _GAME_INTS:
            cols.append(f"{sql_int(c)} AS {c}")
        else:
            cols.append(c)
    return f"SELECT file_seq, row_idx, {', '.join(cols)} FROM {source}"


def _game_rule_sql(rows: str) -> str:
    """Winner per gamepk: a NULL-dated first arrival wins, else the latest date, earliest arrival."""
    struct = ", ".join(f"{c} := {c}" for c in GAME_COLUMNS if c != "gamepk")
    return f"""
SELECT gamepk, unnest(w) FROM (
  SELECT gamepk,
         CASE WHEN arg_min(gamedate IS NULL, (file_seq, row_idx))
              THEN arg_min(struct_pack({struct}), (file_seq, row_idx))
              ELSE arg_max(struct_pack({struct}), (gamedate, -file_seq, -row_idx))
                   FILTER (WHERE gamedate IS NOT NULL) END AS w
  FROM ({rows}) r GROUP BY gamepk) x"""


def _games_bad_rows_sql() -> str:
    from ballpark.operators.quality import _games_violations_sql

    return f"SELECT DISTINCT file_seq, row_idx FROM ({_games_violations_sql()}) v"


LATEST_GAME_VERSIONS_SQL = _game_rule_sql(
    _typed_games_sql("game_feed") + f" WHERE (file_seq, row_idx) NOT IN ({_games_bad_rows_sql()})"
)


def _load_games_sql() -> str:
    from ballpark.sources.tables import MEMBER_FEED_SQL

    return _game_rule_sql(f"""
WITH m AS (SELECT file_seq FROM ({MEMBER_FEED_SQL}) x WHERE feed = 'games'),
bad AS (SELECT DISTINCT file_seq FROM ({_games_bad_rows_sql()}) b WHERE file_seq IN (SELECT file_seq FROM m)),
g AS (SELECT min(file_seq) AS first_bad FROM bad)
{_typed_games_sql('game_feed')}
WHERE file_seq IN (SELECT file_seq FROM m)
  AND ((SELECT first_bad FROM g) IS NULL OR file_seq < (SELECT first_bad FROM g))""")


LOAD_GAMES_SQL = _load_games_sql()


def _conform_sql() -> str:
    from ballpark.functions.parsing import sql_int

    ints = {c: sql_int(src, c == "gamepk") for c, src in (
        ("gamepk", "gamePk"), ("inning", "inning"), ("half", "half"), ("battingteamid", "battingteamid"),
        ("runs", "runs"), ("hits", "hits"), ("errors", "errors"), ("leftonbase", "leftonbase"))}
    keep = " AND ".join(
        f"{expr} IS NOT NULL" for c, expr in ints.items() if c != "runs"
    ) + f" AND (runs IS NULL OR runs = '' OR {ints['runs']} IS NOT NULL)"
    cols = ", ".join(f"{expr} AS {c}" for c, expr in ints.items())
    return (
        f"SELECT file_seq, row_idx, {cols}, CAST(NULL AS INTEGER) AS battingteam_score, "
        f"CAST(NULL AS INTEGER) AS battingteam_score_diff FROM linescore_feed WHERE {keep}"
    )


CONFORM_FEED_COLUMNS_SQL = _conform_sql()


def _first_arrival_sql() -> str:
    from ballpark.functions.parsing import sql_int

    return f"""
SELECT gamepk, inning, half, min(file_seq) AS file_seq,
       arg_min(row_idx, (file_seq, row_idx)) AS row_idx,
       arg_min(struct_pack(r := runs), (file_seq, row_idx)).r AS runs,
       CAST(count(*) AS BIGINT) AS copies
FROM (SELECT file_seq, row_idx, {sql_int('gamePk', True)} AS gamepk, {sql_int('inning')} AS inning,
             {sql_int('half')} AS half, {sql_int('runs')} AS runs FROM linescore_feed) t
WHERE gamepk IS NOT NULL AND inning IS NOT NULL AND half IS NOT NULL
GROUP BY gamepk, inning, half"""


FIRST_ARRIVAL_LINESCORES_SQL = _first_arrival_sql()


def _load_linescores_sql(skip_bad: bool) -> str:
    from ballpark.functions.parsing import sql_int
    from ballpark.operators.quality import _report_sql
    from ballpark.operators.scoring import HALF_INNING_RUNNING_SCORE_SQL

    return f"""
WITH rep AS ({_report_sql(skip_bad)}),
loaded AS (SELECT file_seq FROM rep WHERE feed = 'linescores' AND status = 'loaded'),
sc AS ({HALF_INNING_RUNNING_SCORE_SQL}),
rows_ AS (
  SELECT f.file_seq, f.row_idx, s.gamepk, s.inning, s.half, {sql_int('f.battingteamid')} AS battingteamid,
         s.runs, {sql_int('f.hits')} AS hits, {sql_int('f.errors')} AS errors,
         {sql_int('f.leftonbase')} AS leftonbase, s.battingteam_score, s.battingteam_score_diff
  FROM linescore_feed f JOIN sc s ON f.file_seq = s.file_seq AND f.row_idx = s.row_idx
  WHERE f.file_seq IN (SELECT file_seq FROM loaded))
SELECT gamepk, inning, half, unnest(w) FROM (
  SELECT gamepk, inning, half,
         arg_min(struct_pack(battingteamid := battingteamid, runs := runs, hits := hits, errors := errors,
                             leftonbase := leftonbase, battingteam_score := battingteam_score,
                             battingteam_score_diff := battingteam_score_diff),
                 (file_seq, row_idx)) AS w
  FROM rows_ GROUP BY gamepk, inning, half) x"""


LOAD_LINESCORES_SQL = _load_linescores_sql(False)
LOAD_LINESCORES_SKIP_BAD_FILES_SQL = _load_linescores_sql(True)


def _merge_games_sql() -> str:
    from ballpark.sources.tables import MEMBER_FEED_SQL

    stored_cols = ", ".join(GAME_COLUMNS)
    return _game_rule_sql(f"""
WITH m AS (SELECT file_seq FROM ({MEMBER_FEED_SQL}) x WHERE feed = 'games'),
bad AS (SELECT DISTINCT file_seq FROM ({_games_bad_rows_sql()}) b WHERE file_seq IN (SELECT file_seq FROM m)),
g AS (SELECT min(file_seq) AS first_bad FROM bad)
SELECT CAST(-1 AS BIGINT) AS file_seq, CAST(-1 AS BIGINT) AS row_idx, {stored_cols} FROM game
UNION ALL
{_typed_games_sql('game_feed')}
WHERE file_seq IN (SELECT file_seq FROM m)
  AND ((SELECT first_bad FROM g) IS NULL OR file_seq < (SELECT first_bad FROM g))""")


MERGE_GAMES_INTO_TABLE_SQL = _merge_games_sql()

APPEND_LINESCORES_TO_TABLE_SQL = f"""
SELECT * FROM linescore
UNION ALL
SELECT * FROM ({LOAD_LINESCORES_SQL}) n
WHERE NOT EXISTS (SELECT 1 FROM linescore s
                  WHERE s.gamepk = n.gamepk AND s.inning = n.inning AND s.half = n.half)
"""


def _ignored_same_date_sql() -> str:
    from ballpark.sources.tables import MEMBER_FEED_SQL

    rows = (
        _typed_games_sql("game_feed")
        + f" WHERE file_seq IN (SELECT file_seq FROM ({MEMBER_FEED_SQL}) x WHERE feed = 'games')"
        + f" AND (file_seq, row_idx) NOT IN ({_games_bad_rows_sql()})"
    )
    diffs = ", ".join(
        f"CASE WHEN r.{c} IS DISTINCT FROM w.{c} THEN '{c}' END" for c in GAME_COLUMNS if c != "gamepk"
    )
    return f"""
WITH r AS ({rows}),
w AS ({_game_rule_sql(rows)})
SELECT file_seq, row_idx, gamepk, changed_columns FROM (
  SELECT r.file_seq, r.row_idx, r.gamepk, concat_ws(',', {diffs}) AS changed_columns
  FROM r JOIN w ON r.gamepk = w.gamepk
  WHERE r.gamedate IS NOT NULL AND r.gamedate = w.gamedate) x
WHERE changed_columns <> ''"""


IGNORED_SAME_DATE_CORRECTIONS_SQL = _ignored_same_date_sql()


def _load_runner_plays_sql() -> str:
    from ballpark.operators.fold import runner_fold_sql
    from ballpark.operators.quality import _report_sql

    source = (
        f"(SELECT * FROM runner_feed WHERE file_seq IN (SELECT file_seq FROM ({_report_sql()}) r "
        f"WHERE feed = 'runners' AND status = 'loaded'))"
    )
    values = [c for c in RUNNER_PLAY_COLUMNS if c not in RUNNER_PLAY_KEY]
    struct = ", ".join(f"{c} := {c}" for c in values)
    return f"""
SELECT gamepk, atbatindex, playindex, runnerid, unnest(w) FROM (
  SELECT gamepk, atbatindex, playindex, runnerid,
         arg_min(struct_pack({struct}), (file_seq, run_no)) AS w
  FROM ({runner_fold_sql(source=source)}) f
  GROUP BY gamepk, atbatindex, playindex, runnerid) x"""


LOAD_RUNNER_PLAYS_SQL = _load_runner_plays_sql()

APPEND_RUNNER_PLAYS_TO_TABLE_SQL = f"""
SELECT * FROM runner_play
UNION ALL
SELECT * FROM ({LOAD_RUNNER_PLAYS_SQL}) n
WHERE NOT EXISTS (SELECT 1 FROM runner_play s
                  WHERE s.gamepk = n.gamepk AND s.atbatindex = n.atbatindex
                    AND s.playindex = n.playindex AND s.runnerid = n.runnerid)
"""
