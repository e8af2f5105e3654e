"""Changes to the game table as made-up games files stream in, over a restart."""

import uuid

from ballpark.schemas import GAME_COLUMNS, GAME_FEED_SCHEMA
from ballpark.streaming.changes import game_changes


def _deliver(spark, folder, file_seq, games):
    """One feed file with rows (gamepk, date, away score)."""
    rows = []
    for i, (pk, date, score) in enumerate(games):
        values = dict.fromkeys(GAME_COLUMNS) | {"gamepk": pk, "gamedate": date, "awayteamscore": score, "hometeamscore": "1"}
        rows.append((file_seq, i, *values.values()))
    spark.createDataFrame(rows, GAME_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_changes_go_on_after_a_restart_and_end_at_a_bad_file(spark):
    root = f"{spark.conf.get('spark.checkpoint.dir')}/changes-{uuid.uuid4().hex[:8]}"
    files = spark.createDataFrame([(i, "x.zip", f"{i}/games.csv") for i in range(9)], "file_seq long, archive string, member_name string")
    day = "2031-06-0{} 10:00:00".format
    run = lambda: sorted(
        (r.file_seq, r.gamepk, r.change, r.old_gamedate and r.old_gamedate.day, r.old_awayteamscore, r.new_gamedate and r.new_gamedate.day, r.new_awayteamscore)
        for r in game_changes(spark, f"{root}/in", GAME_FEED_SCHEMA, files, root).collect()
    )
    _deliver(spark, f"{root}/in", 0, [("1", day(2), "5"), ("1", day(3), None), ("1", day(3), "7"), ("2", None, "4"), ("3", day(1), "0")])
    _deliver(spark, f"{root}/in", 1, [("1", day(3), "9"), ("2", day(9), "9"), ("3", day(2), "0"), ("3", day(4), "2")])
    first = [(0, 1, "added", None, None, 3, None), (0, 2, "added", None, None, None, 4), (0, 3, "added", None, None, 1, 0), (1, 3, "replaced", 1, 0, 4, 2)]
    assert run() == first
    assert run() == first  # nothing new arrived

    _deliver(spark, f"{root}/in", 2, [("1", day(5), "8"), ("4", day(5), "1")])
    _deliver(spark, f"{root}/in", 3, [("1", day(6), "TBD")])
    _deliver(spark, f"{root}/in", 4, [("1", day(7), "3")])
    second = sorted([*first, (2, 1, "replaced", 3, None, 5, 8), (2, 4, "added", None, None, 5, 1)])
    assert run() == second
    _deliver(spark, f"{root}/in", 5, [("5", day(7), "3")])
    assert run() == second  # the bad file ended the feed
