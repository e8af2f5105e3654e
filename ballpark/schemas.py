"""Table and feed schemas, keys and the event vocabularies of the queries."""

from __future__ import annotations

from pyspark.sql import types as T

# Typed tables --------------------------------------------------------------

GAME_SCHEMA = T.StructType(
    [
        T.StructField("gamepk", T.LongType()),
        T.StructField("gamedate", T.TimestampNTZType()),
        T.StructField("officialdate", T.DateType()),
        T.StructField("sportid", T.IntegerType()),
        T.StructField("gametype", T.StringType()),
        T.StructField("codedgamestate", T.StringType()),
        T.StructField("detailedstate", T.StringType()),
        T.StructField("awayteamid", T.IntegerType()),
        T.StructField("awayteamname", T.StringType()),
        T.StructField("awayteamscore", T.IntegerType()),
        T.StructField("hometeamid", T.IntegerType()),
        T.StructField("hometeamname", T.StringType()),
        T.StructField("hometeamscore", T.IntegerType()),
        T.StructField("venueid", T.IntegerType()),
        T.StructField("venuename", T.StringType()),
        T.StructField("scheduledinnings", T.IntegerType()),
    ]
)
GAME_COLUMNS = [f.name for f in GAME_SCHEMA.fields]
GAME_KEY = ["gamepk"]

LINESCORE_SCHEMA = T.StructType(
    [
        T.StructField("gamepk", T.LongType()),
        T.StructField("inning", T.IntegerType()),
        T.StructField("half", T.IntegerType()),
        T.StructField("battingteamid", T.IntegerType()),
        T.StructField("runs", T.IntegerType()),
        T.StructField("hits", T.IntegerType()),
        T.StructField("errors", T.IntegerType()),
        T.StructField("leftonbase", T.IntegerType()),
        T.StructField("battingteam_score", T.IntegerType()),
        T.StructField("battingteam_score_diff", T.IntegerType()),
    ]
)
LINESCORE_COLUMNS = [f.name for f in LINESCORE_SCHEMA.fields]
LINESCORE_KEY = ["gamepk", "inning", "half"]

RUNNER_PLAY_SCHEMA = T.StructType(
    [
        T.StructField("gamepk", T.LongType()),
        T.StructField("atbatindex", T.IntegerType()),
        T.StructField("playindex", T.IntegerType()),
        T.StructField("runnerid", T.LongType()),
        T.StructField("playid", T.StringType()),
        T.StructField("runnerfullname", T.StringType()),
        T.StructField("startbase", T.StringType()),
        T.StructField("endbase", T.StringType()),
        T.StructField("reachedbase", T.StringType()),
        T.StructField("is_out", T.BooleanType()),
        T.StructField("eventtype", T.StringType()),
        T.StructField("movementreason", T.StringType()),
        T.StructField("is_risp", T.BooleanType()),
        T.StructField("is_firsttothird", T.BooleanType()),
        T.StructField("is_secondtohome", T.BooleanType()),
    ]
)
RUNNER_PLAY_COLUMNS = [f.name for f in RUNNER_PLAY_SCHEMA.fields]
RUNNER_PLAY_KEY = ["gamepk", "atbatindex", "playindex", "runnerid"]

# Columns a table declares NOT NULL (including its key columns).
REQUIRED_COLUMNS = {
    "game": ["gamepk"],
    "linescore": ["gamepk", "inning", "half"],
    "runner_play": [
        "gamepk", "atbatindex", "playindex", "runnerid", "runnerfullname", "startbase",
        "is_out", "eventtype", "is_risp", "is_firsttothird", "is_secondtohome",
    ],
}

# Feeds: CSV rows as text, plus their position in the archives ---------------

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_seq", T.LongType()),
        T.StructField("archive", T.StringType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

POSITION_FIELDS = [T.StructField("file_seq", T.LongType()), T.StructField("row_idx", T.LongType())]

# The games CSV carries the 16 game columns in table order (bound by position).
GAME_FEED_COLUMNS = list(GAME_COLUMNS)
LINESCORE_FEED_COLUMNS = [
    "gamePk", "inning", "half", "battingteamid", "runs", "hits", "errors", "leftonbase",
]
RUNNER_FEED_COLUMNS = [
    "gamePk", "atBatIndex", "playIndex", "runnerid", "playId", "runnerfullname",
    "originBase", "start", "end", "outBase", "isOut", "outNumber", "eventType", "event",
    "movementReason", "isScoringEvent", "rbi", "earned", "teamUnearned",
    "responsiblepitcherid",
]


def feed_schema(columns: list[str]) -> T.StructType:
    """Feed table schema: position columns, then every CSV column as text."""
    return T.StructType(POSITION_FIELDS + [T.StructField(c, T.StringType()) for c in columns])


GAME_FEED_SCHEMA = feed_schema(GAME_FEED_COLUMNS)
LINESCORE_FEED_SCHEMA = feed_schema(LINESCORE_FEED_COLUMNS)
RUNNER_FEED_SCHEMA = feed_schema(RUNNER_FEED_COLUMNS)

TABLE_SCHEMAS = {
    "game": GAME_SCHEMA,
    "linescore": LINESCORE_SCHEMA,
    "runner_play": RUNNER_PLAY_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    "game_feed": GAME_FEED_SCHEMA,
    "linescore_feed": LINESCORE_FEED_SCHEMA,
    "runner_feed": RUNNER_FEED_SCHEMA,
}

# Feeds by name: member-name suffix that selects a feed's archive members.
FEED_SUFFIXES = {"games": "games.csv", "linescores": "linescores.csv", "runners": "runners.csv"}

# Event vocabularies --------------------------------------------------------

# Successful steals.
STOLEN_BASE_EVENTS = ["stolen_base_2b", "stolen_base_3b", "stolen_base_home"]
# Caught stealing, with or without a pickoff.
CAUGHT_STEALING_EVENTS = [
    "caught_stealing_2b", "caught_stealing_3b", "caught_stealing_home",
    "pickoff_caught_stealing_2b", "pickoff_caught_stealing_3b", "pickoff_caught_stealing_home",
]
# Plain pickoffs.
PICKOFF_EVENTS = ["pickoff_1b", "pickoff_2b", "pickoff_3b"]
# Steal, caught-stealing and pickoff events that count as aggressive baserunning.
AGGRESSIVE_EVENTS = [
    "stolen_base_2b", "stolen_base_3b", "stolen_base_home",
    "caught_stealing_2b", "caught_stealing_3b", "caught_stealing_home",
    "pickoff_1b", "pickoff_2b", "pickoff_3b",
    "pickoff_caught_stealing_2b", "pickoff_caught_stealing_3b", "pickoff_caught_stealing_home",
]
