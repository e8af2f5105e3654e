"""Shared helpers: comparing Spark results with the same queries in SQL run by DuckDB."""

import math

import duckdb

TABLES = ["feed_files", "game_feed", "linescore_feed", "runner_feed", "game", "linescore", "runner_play", "play_situation"]


def normalise(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def rows_of(records):
    return sorted((tuple(normalise(x) for x in r) for r in records), key=repr)


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def sql_rows(con, sql):
    cur = con.execute(sql)
    return [d[0] for d in cur.description], rows_of(cur.fetchall())
