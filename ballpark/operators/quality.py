"""Data-quality checks over the feeds and the per-file load gate.

Each check returns a DataFrame of violations rather than raising, so that a
load can decide per file and a report can list every problem.  The gate keeps
a feed's files before its first bad file.  It reads each feed once: every row
is marked bad or not as it is scanned, and one aggregate counts rows and bad
rows per file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.functions.parsing import (
    fails,
    is_uuid,
    null_to_empty,
    parse_date,
    parse_int,
    parse_timestamp,
)
from ballpark.operators.runs import with_previous_row
from ballpark.sources.tables import feed_member_listing

VIOLATION_COLUMNS = ["feed", "file_seq", "row_idx", "column_name", "raw_value"]

# games feed: integer columns besides the key (32-bit), NULL allowed.
GAME_INT_COLUMNS = [
    "sportid", "awayteamid", "awayteamscore", "hometeamid", "hometeamscore", "venueid",
    "scheduledinnings",
]
# linescores feed: integer columns that must be present ('' fails).
LINESCORE_REQUIRED_INTS = ["gamePk", "inning", "half", "battingteamid", "hits", "errors", "leftonbase"]
# runners feed: integer key columns; gamePk and runnerid are 64-bit.
RUNNER_INT_COLUMNS = {"gamePk": True, "atBatIndex": False, "playIndex": False, "runnerid": True}


def _checks_to_rows(df: DataFrame, feed: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """Explode (column name, failed?) pairs into one row per failing value."""
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), failed.alias("failed"), F.col(name).alias("raw_value"))
            for name, failed in checks
        ]
    )
    return (
        df.select("file_seq", "row_idx", F.explode(F.filter(pairs, lambda p: p["failed"])).alias("c"))
        .select(
            F.lit(feed).alias("feed"), "file_seq", "row_idx",
            F.col("c.column_name").alias("column_name"), F.col("c.raw_value").alias("raw_value"),
        )
    )


def game_checks(require_key: bool = True) -> list[tuple[str, Column]]:
    """Per typed games column, whether its text fails; with ``require_key`` a NULL key fails too."""
    key_bad = fails("gamepk", parse_int("gamepk", wide=True))
    if require_key:
        key_bad = F.col("gamepk").isNull() | key_bad
    return [
        ("gamepk", key_bad),
        ("gamedate", fails("gamedate", parse_timestamp("gamedate"))),
        ("officialdate", fails("officialdate", parse_date("officialdate"))),
        *((c, fails(c, parse_int(c))) for c in GAME_INT_COLUMNS),
    ]


def game_feed_violations(game_feed: DataFrame, require_key: bool = True) -> DataFrame:
    """Games feed values that fail their type; with ``require_key`` a NULL key fails too."""
    checks = sorted(game_checks(require_key), key=lambda nc: game_feed.columns.index(nc[0]))
    return _checks_to_rows(game_feed, "games", checks)


def linescore_checks() -> list[tuple[str, Column]]:
    checks = []
    for c in LINESCORE_FEED_ORDER:
        if c == "runs":
            checks.append(("runs", (null_to_empty("runs") != "") & parse_int("runs").isNull()))
        elif c == "half":
            checks.append(("half", F.coalesce(~parse_int("half").isin(0, 1), F.lit(True))))
        else:
            checks.append((c, parse_int(c, wide=(c == "gamePk")).isNull()))
    return checks


def linescore_feed_violations(linescore_feed: DataFrame) -> DataFrame:
    return _checks_to_rows(linescore_feed, "linescores", linescore_checks())


LINESCORE_FEED_ORDER = ["gamePk", "inning", "half", "battingteamid", "runs", "hits", "errors", "leftonbase"]


def runner_checks() -> list[tuple[str, Column]]:
    play_id = null_to_empty("playId")
    return [
        *((c, parse_int(c, wide=wide).isNull()) for c, wide in RUNNER_INT_COLUMNS.items()),
        ("playId", (play_id != "") & ~is_uuid(play_id)),
    ]


def runner_feed_violations(runner_feed: DataFrame) -> DataFrame:
    return _checks_to_rows(runner_feed, "runners", runner_checks())


def feed_type_violations(
    game_feed: DataFrame, linescore_feed: DataFrame, runner_feed: DataFrame
) -> DataFrame:
    """Every feed value that fails its column type or a required-value rule."""
    return reduce(
        DataFrame.unionByName,
        [
            game_feed_violations(game_feed),
            linescore_feed_violations(linescore_feed),
            runner_feed_violations(runner_feed),
        ],
    )


def _inning_steps(linescore_feed: DataFrame) -> DataFrame:
    """Every feed row with its inning and half, and those of the previous row of the same game."""
    before = F.col("previous_row")
    same_game = before.isNotNull() & F.col("gamePk").eqNullSafe(before["gamePk"])
    rows = with_previous_row(linescore_feed, ["gamePk", "inning", "half"])
    return rows.withColumns(
        {
            "run_first": ~same_game,
            "prev_inning": F.when(same_game, parse_int(before["inning"])),
            "prev_half": F.when(same_game, parse_int(before["half"])),
            "inning": parse_int("inning"),
            "half": parse_int("half"),
        }
    )


def _clean_inning_steps(linescore_feed: DataFrame, type_violations: DataFrame) -> DataFrame:
    """The steps of the files without a type violation."""
    bad_files = type_violations.where(F.col("feed") == "linescores").select("file_seq").distinct()
    clean = linescore_feed.select("file_seq", "row_idx", "gamePk", "inning", "half").join(bad_files, "file_seq", "left_anti")
    return _inning_steps(clean).withColumnRenamed("gamePk", "gamepk")


def _loader_kind() -> Column:
    inning, half, prev = F.col("inning"), F.col("half"), F.col("prev_inning")
    return (
        F.when(F.col("run_first") & ~((inning == 1) & (half == 0)), F.lit("start"))
        .when(
            ~F.col("run_first")
            & (((half == 0) & (inning != prev + 1)) | ((half == 1) & (inning != prev))),
            F.lit("order"),
        )
    )


INNING_VIOLATION_COLUMNS = ["file_seq", "row_idx", "gamepk", "inning", "half", "kind"]


def inning_sequence_violations(linescore_feed: DataFrame, type_violations: DataFrame) -> DataFrame:
    """Rows failing the loader's checks: a game run must open at inning 1 top
    ('start'), a top half must follow the previous row's inning + 1 and a
    bottom half the same inning ('order').  Only the previous row is compared.
    """
    steps = _clean_inning_steps(linescore_feed, type_violations)
    return steps.withColumn("kind", _loader_kind()).where(F.col("kind").isNotNull()).select(
        *INNING_VIOLATION_COLUMNS
    )


def strict_inning_violations(linescore_feed: DataFrame, type_violations: DataFrame) -> DataFrame:
    """The loader's violations plus the repeats and missing bottom halves it lets through."""
    steps = _clean_inning_steps(linescore_feed, type_violations)
    inning, half = F.col("inning"), F.col("half")
    kind = (
        _loader_kind()
        .when((inning == F.col("prev_inning")) & (half == F.col("prev_half")), F.lit("repeat"))
        .when((half == 0) & (F.col("prev_half") == 0), F.lit("missing_bottom"))
    )
    return steps.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        *INNING_VIOLATION_COLUMNS
    )


REPORT_COLUMNS = ["file_seq", "member_name", "feed", "row_count", "bad_rows", "status"]


def _any_fails(checks: list[tuple[str, Column]]) -> Column:
    return F.coalesce(reduce(Column.__or__, (failed for _, failed in checks)), F.lit(False))


def feed_report(
    feed_files: DataFrame, feed: str, feed_rows: DataFrame, type_bad: Column, order_bad: Column | None = None
) -> DataFrame:
    """Per member of one feed: its row count and its bad rows, a repeated ``row_idx`` counted once.

    ``type_bad`` and ``order_bad`` say of a feed row whether it fails the type
    checks or breaks the row order.  Order is judged only in files whose types
    are all right.
    """
    marked = feed_rows.select(
        "file_seq", "row_idx", type_bad.alias("type_bad"),
        (F.lit(False) if order_bad is None else order_bad).alias("order_bad"),
    )
    # Good rows of a file fall into one group, which every task reduces to a count before the shuffle.
    is_bad = F.col("type_bad") | F.col("order_bad")
    per_row = marked.groupBy("file_seq", is_bad.alias("bad"), F.when(is_bad, F.col("row_idx")).alias("bad_row")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("type_bad").cast("long")).alias("types"),
        F.max(F.col("order_bad").cast("long")).alias("orders"),
    )
    counts = per_row.groupBy("file_seq").agg(
        F.sum("n").alias("row_count"), F.sum("types").alias("types"), F.sum("orders").alias("orders")
    )
    bad_rows = F.when(F.col("types") > 0, F.col("types")).otherwise(F.col("orders"))
    members = feed_member_listing(feed_files).where(F.col("feed") == feed)
    return members.join(counts, "file_seq", "left").select(
        "file_seq", "member_name", "feed",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(bad_rows, F.lit(0)).cast("bigint").alias("bad_rows"),
    )


def games_report(feed_files: DataFrame, game_feed: DataFrame, skip_bad: bool = False) -> DataFrame:
    return with_gate_status(feed_report(feed_files, "games", game_feed, _any_fails(game_checks())), skip_bad)


def linescores_report(
    feed_files: DataFrame, linescore_feed: DataFrame, skip_bad: bool = False
) -> DataFrame:
    typed = linescore_feed.withColumn("type_bad", _any_fails(linescore_checks()))
    report = feed_report(feed_files, "linescores", _inning_steps(typed), F.col("type_bad"), _loader_kind().isNotNull())
    return with_gate_status(report, skip_bad)


def runners_report(feed_files: DataFrame, runner_feed: DataFrame, skip_bad: bool = False) -> DataFrame:
    return with_gate_status(feed_report(feed_files, "runners", runner_feed, _any_fails(runner_checks())), skip_bad)


def file_acceptance_report(
    feed_files: DataFrame,
    game_feed: DataFrame,
    linescore_feed: DataFrame,
    runner_feed: DataFrame,
    skip_bad: bool = False,
) -> DataFrame:
    """Per feed member: rows, bad rows and whether the load accepts it.

    Within a feed in ``file_seq`` order, files before the first bad file are
    'loaded', that file 'rejected' and every later file 'not_reached'.  With
    ``skip_bad`` each bad file is 'rejected' on its own and the rest loaded.
    Each feed is gated on its own.
    """
    return reduce(
        DataFrame.unionByName,
        [
            games_report(feed_files, game_feed, skip_bad),
            linescores_report(feed_files, linescore_feed, skip_bad),
            runners_report(feed_files, runner_feed, skip_bad),
        ],
    )


def with_gate_status(files: DataFrame, skip_bad: bool = False) -> DataFrame:
    """Add ``status`` to per-file rows carrying ``feed``, ``file_seq`` and ``bad_rows``."""
    is_bad = F.col("bad_rows") > 0
    if skip_bad:
        status = F.when(is_bad, F.lit("rejected")).otherwise(F.lit("loaded"))
        return files.withColumn("status", status).select(*files.columns, "status")
    # One row per file, so this window holds file names and counts, never feed rows.
    first_bad = F.min(F.when(is_bad, F.col("file_seq"))).over(Window.partitionBy("feed"))
    gated = files.withColumn("first_bad", first_bad)
    fb = F.col("first_bad")
    status = (
        F.when(fb.isNull() | (F.col("file_seq") < fb), F.lit("loaded"))
        .when(F.col("file_seq") == fb, F.lit("rejected"))
        .otherwise(F.lit("not_reached"))
    )
    return gated.select(*files.columns, status.alias("status"))


def loaded_rows(feed_rows: DataFrame, report: DataFrame, feed: str) -> DataFrame:
    """Feed rows of the files the report marks 'loaded' for the given feed."""
    loaded = report.where((F.col("feed") == feed) & (F.col("status") == "loaded")).select("file_seq")
    return feed_rows.join(loaded, "file_seq", "left_semi")


def duplicate_feed_rows(game_feed: DataFrame, linescore_feed: DataFrame) -> DataFrame:
    """Lines repeated verbatim inside one file (all columns but ``row_idx``)."""
    out = []
    for feed, df in (("games", game_feed), ("linescores", linescore_feed)):
        cols = [c for c in df.columns if c != "row_idx"]
        # groupBy treats NULLs as equal, which is what "verbatim" needs here.
        g = df.groupBy(*cols).agg(
            F.min("row_idx").alias("first_row_idx"), F.count(F.lit(1)).alias("copies")
        )
        out.append(
            g.where(F.col("copies") >= 2).select(
                F.lit(feed).alias("feed"), "file_seq", "first_row_idx", "copies"
            )
        )
    return out[0].unionByName(out[1])


def playid_format_check(runner_feed: DataFrame) -> DataFrame:
    """Play ids that are not canonical lower-case UUIDs ('upper_case' or 'invalid')."""
    from ballpark.functions.parsing import LOWER_UUID_PATTERN

    pid = F.col("playId")
    bad = pid.isNotNull() & (pid != "") & ~pid.rlike(LOWER_UUID_PATTERN)
    kind = F.when(is_uuid(pid), F.lit("upper_case")).otherwise(F.lit("invalid"))
    return runner_feed.where(bad).select("file_seq", "row_idx", "playId", kind.alias("kind"))


def required_field_violations(
    game_feed: DataFrame, game: DataFrame, linescore: DataFrame, runner_play: DataFrame
) -> DataFrame:
    """NULL counts per required column; one pass (one aggregate) per table."""
    from ballpark.schemas import REQUIRED_COLUMNS

    tables = [("game_feed", game_feed, ["gamepk"])] + [
        (name, df, REQUIRED_COLUMNS[name])
        for name, df in (("game", game), ("linescore", linescore), ("runner_play", runner_play))
    ]
    parts = []
    for name, df, cols in tables:
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
            ).alias("s")
        )
        parts.append(
            stacked.select(
                F.lit(name).alias("table_name"), F.col("s.column_name").alias("column_name"),
                F.col("s.null_rows").alias("null_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts).where(F.col("null_rows") > 0)


# The same queries in SQL, used to check them -------------------------------
# The same checks stated over the feed tables registered under their names.

def _violation_sql(feed: str, table: str, column: str, failed: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, file_seq, row_idx, '{column}' AS column_name, "
        f"{column} AS raw_value FROM {table} WHERE {failed}"
    )


def _games_violations_sql() -> str:
    from ballpark.functions.parsing import sql_date, sql_fails, sql_int, sql_timestamp

    parts = []
    for c in ["gamepk", "gamedate", "officialdate", "sportid", "awayteamid", "awayteamscore",
              "hometeamid", "hometeamscore", "venueid", "scheduledinnings"]:
        if c == "gamepk":
            failed = f"(gamepk IS NULL OR {sql_fails(c, sql_int(c, True))})"
        elif c == "gamedate":
            failed = sql_fails(c, sql_timestamp(c))
        elif c == "officialdate":
            failed = sql_fails(c, sql_date(c))
        else:
            failed = sql_fails(c, sql_int(c))
        parts.append(_violation_sql("games", "game_feed", c, failed))
    return "\nUNION ALL\n".join(parts)


def _linescores_violations_sql() -> str:
    from ballpark.functions.parsing import sql_int

    parts = []
    for c in LINESCORE_FEED_ORDER:
        if c == "runs":
            failed = f"(coalesce(runs, '') <> '' AND {sql_int('runs')} IS NULL)"
        elif c == "half":
            failed = f"coalesce({sql_int('half')} NOT IN (0, 1), true)"
        else:
            failed = f"{sql_int(c, c == 'gamePk')} IS NULL"
        parts.append(_violation_sql("linescores", "linescore_feed", c, failed))
    return "\nUNION ALL\n".join(parts)


def _runners_violations_sql() -> str:
    from ballpark.functions.parsing import sql_int

    parts = [
        _violation_sql("runners", "runner_feed", c, f"{sql_int(c, wide)} IS NULL")
        for c, wide in RUNNER_INT_COLUMNS.items()
    ]
    parts.append(_violation_sql(
        "runners", "runner_feed", "playId",
        "(coalesce(playId, '') <> '' AND NOT regexp_full_match(playId, "
        "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))",
    ))
    return "\nUNION ALL\n".join(parts)


FEED_TYPE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [_games_violations_sql(), _linescores_violations_sql(), _runners_violations_sql()]
)


def _inning_steps_sql() -> str:
    from ballpark.functions.parsing import sql_int

    return f"""
WITH bad AS (SELECT DISTINCT file_seq FROM ({_linescores_violations_sql()}) v),
r AS (
  SELECT file_seq, row_idx, gamePk, {sql_int('inning')} AS inning, {sql_int('half')} AS half,
         CASE WHEN lag(row_idx) OVER w IS NULL OR gamePk IS DISTINCT FROM lag(gamePk) OVER w
              THEN 1 ELSE 0 END AS st
  FROM linescore_feed WHERE file_seq NOT IN (SELECT file_seq FROM bad)
  WINDOW w AS (PARTITION BY file_seq ORDER BY row_idx)),
g AS (SELECT *, sum(st) OVER (PARTITION BY file_seq ORDER BY row_idx ROWS UNBOUNDED PRECEDING) AS game_run
      FROM r),
s AS (SELECT *, lag(inning) OVER v AS prev_inning, lag(half) OVER v AS prev_half,
             row_number() OVER v = 1 AS run_first
      FROM g WINDOW v AS (PARTITION BY file_seq, game_run ORDER BY row_idx)),
k AS (SELECT file_seq, row_idx, gamePk AS gamepk, inning, half,
        CASE WHEN run_first AND NOT (inning = 1 AND half = 0) THEN 'start'
             WHEN NOT run_first AND ((half = 0 AND inning <> prev_inning + 1)
                                     OR (half = 1 AND inning <> prev_inning)) THEN 'order'
             {{extra}} END AS kind
      FROM s)
SELECT * FROM k WHERE kind IS NOT NULL"""


INNING_SEQUENCE_VIOLATIONS_SQL = _inning_steps_sql().replace("{extra}", "")
STRICT_INNING_VIOLATIONS_SQL = _inning_steps_sql().replace(
    "{extra}",
    "WHEN inning = prev_inning AND half = prev_half THEN 'repeat' "
    "WHEN half = 0 AND prev_half = 0 THEN 'missing_bottom'",
)


def _report_sql(skip_bad: bool = False) -> str:
    """Per-member report; bad rows of a feed come from that feed's own checks."""
    from ballpark.sources.tables import MEMBER_FEED_SQL

    inning = INNING_SEQUENCE_VIOLATIONS_SQL
    status = (
        "CASE WHEN bad_rows > 0 THEN 'rejected' ELSE 'loaded' END" if skip_bad else
        "CASE WHEN first_bad IS NULL OR file_seq < first_bad THEN 'loaded' "
        "WHEN file_seq = first_bad THEN 'rejected' ELSE 'not_reached' END"
    )
    return f"""
WITH m AS ({MEMBER_FEED_SQL}),
rows_ AS (
  SELECT 'games' AS feed, file_seq, row_idx FROM game_feed
  UNION ALL SELECT 'linescores', file_seq, row_idx FROM linescore_feed
  UNION ALL SELECT 'runners', file_seq, row_idx FROM runner_feed),
bad AS (
  SELECT DISTINCT feed, file_seq, row_idx FROM (
    SELECT feed, file_seq, row_idx FROM ({FEED_TYPE_VIOLATIONS_SQL}) t
    UNION ALL SELECT 'linescores', file_seq, row_idx FROM ({inning}) i) b),
files AS (
  SELECT m.file_seq, m.member_name, m.feed,
         CAST((SELECT count(*) FROM rows_ r WHERE r.feed = m.feed AND r.file_seq = m.file_seq) AS BIGINT)
             AS row_count,
         CAST((SELECT count(*) FROM bad b WHERE b.feed = m.feed AND b.file_seq = m.file_seq) AS BIGINT)
             AS bad_rows
  FROM m),
gate AS (SELECT feed, min(file_seq) FILTER (WHERE bad_rows > 0) AS first_bad FROM files GROUP BY feed)
SELECT f.file_seq, f.member_name, f.feed, f.row_count, f.bad_rows,
       {status.replace('first_bad', 'g.first_bad').replace('file_seq', 'f.file_seq').replace('bad_rows', 'f.bad_rows')}
           AS status
FROM files f JOIN gate g ON f.feed = g.feed"""


FILE_ACCEPTANCE_REPORT_SQL = _report_sql()

DUPLICATE_FEED_ROWS_SQL = """
SELECT 'games' AS feed, file_seq, min(row_idx) AS first_row_idx, CAST(count(*) AS BIGINT) AS copies
FROM game_feed
GROUP BY file_seq, gamepk, gamedate, officialdate, sportid, gametype, codedgamestate, detailedstate,
         awayteamid, awayteamname, awayteamscore, hometeamid, hometeamname, hometeamscore, venueid,
         venuename, scheduledinnings
HAVING count(*) >= 2
UNION ALL
SELECT 'linescores', file_seq, min(row_idx), CAST(count(*) AS BIGINT)
FROM linescore_feed
GROUP BY file_seq, gamePk, inning, half, battingteamid, runs, hits, errors, leftonbase
HAVING count(*) >= 2
"""

PLAYID_FORMAT_CHECK_SQL = """
SELECT file_seq, row_idx, playId,
       CASE WHEN regexp_full_match(playId,
                 '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
            THEN 'upper_case' ELSE 'invalid' END AS kind
FROM runner_feed
WHERE playId IS NOT NULL AND playId <> ''
  AND NOT regexp_full_match(playId, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
"""


def _required_sql() -> str:
    from ballpark.schemas import REQUIRED_COLUMNS

    tables = [("game_feed", ["gamepk"])] + [(t, REQUIRED_COLUMNS[t]) for t in ("game", "linescore", "runner_play")]
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT)"
        f" AS null_rows FROM {t}"
        for t, cols in tables for c in cols
    ]
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") x WHERE null_rows > 0"


REQUIRED_FIELD_VIOLATIONS_SQL = _required_sql()
