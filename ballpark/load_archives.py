"""Add ZIP archives to lasting tables from the command line.

    python -m ballpark.load_archives STORE_DIR ARCHIVE [ARCHIVE ...] [--shared-dir DIR] [--boards]

Creates the game, linescore and runner_play tables below STORE_DIR or adds to
those that are there, and prints what became of every file.  With --boards, it
also prints the season leaderboards, counting only what the load changed.
"""

from __future__ import annotations

import argparse

from ballpark.plans.daily import load_archives
from ballpark.plans.kept_boards import current_boards
from ballpark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ballpark.load_archives", description=__doc__.splitlines()[0])
    parser.add_argument("store_dir")
    parser.add_argument("archives", nargs="+", help="ZIP files, oldest first")
    parser.add_argument("--shared-dir", help="shared folder for intermediate tables; default: STORE_DIR/_work")
    parser.add_argument("--boards", action="store_true", help="print the season leaderboards after the load")
    args = parser.parse_args(argv)
    spark = build_session(args.shared_dir or f"{args.store_dir}/_work")
    report = load_archives(spark, args.archives, args.store_dir)
    for row in report.orderBy("file_seq").toLocalIterator():
        print(row.archive, row.member_name, row.status, f"{row.rows_added} added", f"{row.rows_replaced} replaced", row.reason or "", sep="\t")
    if args.boards:
        for row in current_boards(spark, args.store_dir).orderBy("board", "place").toLocalIterator():
            print(row.board, row.place, row.entity_name, row.amount, sep="\t")


if __name__ == "__main__":
    main()
