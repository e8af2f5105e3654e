"""Fold runner movement segments into one row per runner and play.

A runner's movement on a play arrives as one or more adjacent segments.  The
loader's rules are sequential -- each segment updates a carried state -- but
every rule can be rewritten as a windowed aggregate over the run, so the fold
needs no arrays, no Python and no per-run buffer:

* ``endbase``: the first segment, an out and a score each *reset* it; any
  other (safe, non-scoring) segment raises it to the greater of its ``end``
  and the carried base.  Hence the base after a segment is the running
  maximum, in binary string order, within its reset group.
* ``reachedbase``: a safe segment sets it to the new ``endbase``; an out keeps
  the carried value (NULL after a first-segment out).  Hence it is the
  ``endbase`` after the last safe segment, or NULL.
* ``movementreason``: each segment replaces it, except a safe non-scoring
  segment that ends below the carried base.  Hence it comes from the last
  segment that is not such a keeper.
* ``eventtype``: kept when the preceding segment's raw ``start`` sorts below
  this one's, else replaced.  Hence it comes from the last segment whose
  predecessor's start does not sort below its own.
* ``is_out`` is any segment out; ``startbase`` the first segment's origin
  (``B`` for the batter); ``playid`` and the name the last segment's.

All windows partition by ``(file_seq, run_no)``, which the per-file run
numbering already clusters and sorts, and the final aggregation groups by the
same keys: one shuffle and two sorts in total.

A load needs runs told apart and in order, not numbered.  So ``fold_runs`` brings
the rows together by runner and play instead, which serves the fold and also
the search for the first arrival of each runner and play.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballpark.functions.baseball import is_first_to_third, is_risp, is_second_to_home
from ballpark.functions.parsing import empty_to_null, null_to_empty, parse_flag, parse_int
from ballpark.operators.runs import number_runs, run_order, with_run_start

RUNNER_KEY_TEXT = ["gamePk", "atBatIndex", "playIndex", "runnerid"]

_SEGMENT_COLUMNS = [
    "file_seq", "row_idx", *RUNNER_KEY_TEXT, "playId", "runnerfullname",
    "originBase", "start", "end", "outBase", "isOut", "eventType", "movementReason",
]

FOLD_COLUMNS = [
    "file_seq", "run_no", "gamepk", "atbatindex", "playindex", "runnerid", "playid",
    "runnerfullname", "startbase", "endbase", "reachedbase", "is_out", "eventtype",
    "movementreason", "is_risp", "is_firsttothird", "is_secondtohome",
]


def fold_runner_segments(
    runner_feed: DataFrame, normalize_home: bool = False, block_rows: int | None = None
) -> DataFrame:
    """One row per run of segments, keyed by ``(file_seq, run_no)``.

    ``normalize_home=True`` records an out at home on a later segment as
    ``HM`` (the loader's own rule leaves it as ``4B``).  ``block_rows`` numbers
    runs in blocks, for files too large for one task (see
    :func:`ballpark.operators.runs.number_runs`).
    """
    seg = number_runs(runner_feed.select(*_SEGMENT_COLUMNS), RUNNER_KEY_TEXT, block_rows=block_rows)
    # Every segment of a run has the same key text, so keys are parsed once per run.
    return _with_flags(_fold(seg, [], normalize_home), _parsed_keys("key_"))


def fold_runs(runner_feed: DataFrame) -> DataFrame:
    """The fold for loads: ``run_no`` is the ``row_idx`` at which the run begins.

    The rows are shuffled once, by runner and play, and lie ready for a ``groupBy``
    or a join on ``gamepk, atbatindex, playindex, runnerid``.  ``row_idx`` must
    count a file's rows without gaps.
    """
    parsed = [f"{k}_parsed" for k in RUNNER_KEY_TEXT]
    seg = runner_feed.select(*_SEGMENT_COLUMNS, *(c.alias(k) for c, k in zip(_parsed_keys(), parsed))).repartition(*parsed)
    folded = _fold(with_run_start(seg, [*parsed, *RUNNER_KEY_TEXT]), parsed, normalize_home=False)
    return _with_flags(folded, [F.col(k) for k in parsed])


def _parsed_keys(prefix: str = "") -> list[Column]:
    """The key text as integers, in the order of ``RUNNER_KEY_TEXT``."""
    return [parse_int(prefix + k, wide=k in ("gamePk", "runnerid")) for k in RUNNER_KEY_TEXT]


def _with_flags(folded: DataFrame, keys: list[Column]) -> DataFrame:
    named = folded.select("*", *(c.alias(k.lower()) for c, k in zip(keys, RUNNER_KEY_TEXT)))
    return named.select(
        *[c for c in FOLD_COLUMNS if c not in ("is_risp", "is_firsttothird", "is_secondtohome")],
        is_risp().alias("is_risp"),
        is_first_to_third().alias("is_firsttothird"),
        is_second_to_home().alias("is_secondtohome"),
    )


def _fold(seg: DataFrame, keys: list[str], normalize_home: bool) -> DataFrame:
    """One row per run of the segments; ``keys`` are the columns by which they lie together."""
    order = run_order(keys)
    origin, start, end, out_base = (null_to_empty(c) for c in ("originBase", "start", "end", "outBase"))
    out = parse_flag("isOut")
    first = F.row_number().over(order) == 1
    scored = end == "score"
    home_out = F.when(out_base == "4B", F.lit("HM")).otherwise(out_base)
    later_out = home_out if normalize_home else out_base
    reset = first | out | scored
    reset_value = (
        F.when(out & first, home_out)
        .when(out, later_out)
        .when(scored, F.lit("HM"))
        .otherwise(end)
    )
    seg = seg.select(
        "file_seq", "run_no", "row_idx", *keys, *RUNNER_KEY_TEXT,
        F.lower(empty_to_null("playId")).alias("playid"),
        null_to_empty("runnerfullname").alias("runnerfullname"),
        F.when(origin == "", F.lit("B")).otherwise(origin).alias("origin"),
        start.alias("start"), end.alias("end"), out.alias("out"), scored.alias("scored"),
        F.when(reset, reset_value).otherwise(end).alias("base_value"),
        F.sum(reset.cast("int"))
        .over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("reset_grp"),
        null_to_empty("eventType").alias("event_type"),
        null_to_empty("movementReason").alias("movement_reason"),
        first.alias("first"),
    )
    # Running maximum within the current reset group, over the run's own window:
    # the group number only grows along the run, so the greatest (group, value)
    # pair so far is the current group's greatest value.
    seg = seg.withColumn(
        "base_after",
        F.max(F.struct("reset_grp", "base_value"))
        .over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))["base_value"],
    )
    prev_base = F.lag("base_after").over(order)
    keeper = ~F.col("first") & ~F.col("out") & ~F.col("scored") & (F.col("end") < prev_base)
    carried_event = ~F.col("first") & (F.lag("start").over(order) < F.col("start"))
    seg = seg.withColumn("reason_pos", F.when(~keeper, F.col("row_idx"))).withColumn(
        "event_pos", F.when(~carried_event, F.col("row_idx"))
    )
    return seg.groupBy("file_seq", *keys, "run_no").agg(
        *[F.first(k).alias(f"key_{k}") for k in RUNNER_KEY_TEXT],
        F.max_by("playid", "row_idx").alias("playid"),
        F.max_by("runnerfullname", "row_idx").alias("runnerfullname"),
        F.min_by("origin", "row_idx").alias("startbase"),
        F.max_by("base_after", "row_idx").alias("endbase"),
        F.max_by("base_after", F.when(~F.col("out"), F.col("row_idx"))).alias("reachedbase"),
        F.max(F.col("out")).alias("is_out"),
        F.max_by("event_type", "event_pos").alias("eventtype"),
        F.max_by("movement_reason", "reason_pos").alias("movementreason"),
    )


# The same queries in SQL, used to check them -------------------------------
# The fold stated as a sequential reduce over each run's ordered segments.

def runner_fold_sql(normalize_home: bool = False, source: str = "runner_feed") -> str:
    from ballpark.functions.parsing import sql_int

    later_out = "CASE WHEN cur.ob = '4B' THEN 'HM' ELSE cur.ob END" if normalize_home else "cur.ob"
    return f"""
WITH seg AS (
  SELECT file_seq, row_idx, gamePk, atBatIndex, playIndex, runnerid,
         coalesce(originBase, '') AS origin, coalesce(start, '') AS st, coalesce("end", '') AS en,
         coalesce(outBase, '') AS ob, coalesce(isOut = 'True', false) AS so,
         coalesce(eventType, '') AS et, coalesce(movementReason, '') AS mr,
         CASE WHEN playId <> '' THEN lower(playId) END AS pid, coalesce(runnerfullname, '') AS nm,
         CASE WHEN lag(row_idx) OVER w IS NULL
                OR gamePk IS DISTINCT FROM lag(gamePk) OVER w
                OR atBatIndex IS DISTINCT FROM lag(atBatIndex) OVER w
                OR playIndex IS DISTINCT FROM lag(playIndex) OVER w
                OR runnerid IS DISTINCT FROM lag(runnerid) OVER w THEN 1 ELSE 0 END AS brk
  FROM {source} WINDOW w AS (PARTITION BY file_seq ORDER BY row_idx)),
runs AS (
  SELECT *, sum(brk) OVER (PARTITION BY file_seq ORDER BY row_idx ROWS UNBOUNDED PRECEDING) AS run_no
  FROM seg),
states AS (
  SELECT file_seq, run_no, row_idx, gamePk, atBatIndex, playIndex, runnerid,
         struct_pack(
           sb := CASE WHEN origin = '' THEN 'B' ELSE origin END,
           eb := CASE WHEN so THEN (CASE WHEN ob = '4B' THEN 'HM' ELSE ob END)
                      WHEN en = 'score' THEN 'HM' ELSE en END,
           rb := CASE WHEN so THEN NULL WHEN en = 'score' THEN 'HM' ELSE en END,
           o := so, e := et, m := mr,
           st := st, en := en, ob := ob, so := so, et := et, mr := mr, pid := pid, nm := nm) AS s
  FROM runs),
folded AS (
  SELECT file_seq, run_no, first(gamePk) AS gamePk, first(atBatIndex) AS atBatIndex,
         first(playIndex) AS playIndex, first(runnerid) AS runnerid,
         list_reduce(list(s ORDER BY row_idx), lambda acc, cur: struct_pack(
           sb := acc.sb,
           eb := CASE WHEN cur.so THEN {later_out} WHEN cur.en = 'score' THEN 'HM'
                      ELSE greatest(cur.en, acc.eb) END,
           rb := CASE WHEN cur.so THEN acc.rb WHEN cur.en = 'score' THEN 'HM'
                      ELSE greatest(cur.en, acc.eb) END,
           o := cur.so OR acc.o,
           e := CASE WHEN acc.st < cur.st THEN acc.e ELSE cur.et END,
           m := CASE WHEN NOT cur.so AND cur.en <> 'score' AND cur.en < acc.eb THEN acc.m ELSE cur.mr END,
           st := cur.st, en := cur.en, ob := cur.ob, so := cur.so, et := cur.et, mr := cur.mr,
           pid := cur.pid, nm := cur.nm)) AS f
  FROM states GROUP BY file_seq, run_no)
SELECT file_seq, CAST(run_no AS BIGINT) AS run_no,
       {sql_int('gamePk', True)} AS gamepk, {sql_int('atBatIndex')} AS atbatindex,
       {sql_int('playIndex')} AS playindex, {sql_int('runnerid', True)} AS runnerid,
       f.pid AS playid, f.nm AS runnerfullname, f.sb AS startbase, f.eb AS endbase, f.rb AS reachedbase,
       f.o AS is_out, f.e AS eventtype, f.m AS movementreason,
       f.sb IN ('2B', '3B') AS is_risp,
       coalesce(f.sb = '1B' AND f.eb = '3B' AND f.e <> 'home_run', false) AS is_firsttothird,
       coalesce(f.sb = '2B' AND f.eb = 'HM' AND f.e <> 'home_run', false) AS is_secondtohome
FROM folded"""


RUNNER_SEGMENT_FOLD_SQL = runner_fold_sql()
RUNNER_PLAYS_HOME_NORMALIZED_SQL = runner_fold_sql(normalize_home=True)
