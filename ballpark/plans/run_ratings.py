"""Run ratings of teams and venues, each adjusted for the others and for playing at home.

Every scored game gives two results, the runs of either side.  A result is
modelled as an average, plus what the batting team, the fielding team and the
venue add, plus an advantage for the home side.  The additions are shrunk
towards zero by their squares (ridge regression), which leaves one solution.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.functions.baseball import both_scored

KINDS = ("batting", "fielding", "venue")


def _results(game: DataFrame) -> DataFrame:
    """Both sides of every scored game: the ids that take part, whether at home, and the runs."""
    side = lambda bats, fields, home: F.struct(
        F.col(f"{bats}teamid").alias("batting"), F.col(f"{fields}teamid").alias("fielding"), F.col("venueid").alias("venue"),
        F.lit(home).alias("home"), F.col(f"{bats}teamscore").cast("long").alias("runs"),
    )
    return game.where(both_scored()).select(F.inline(F.array(side("away", "home", 0), side("home", "away", 1))))


def schedule_adjusted_run_ratings(game: DataFrame) -> DataFrame:
    """Runs that a side scores on average with this batting team, this fielding team or at this venue, all else average.

    Teams and venues go by id alone, a NULL id being one more.  Spark adds up
    how often each two of them meet; the driver receives one number per such
    pair, as many as there are teams and venues squared, whatever the games.
    """
    # Games between the same teams at the same venue differ only in their runs.
    met = _results(game).groupBy(*KINDS, "home").agg(F.count("*").alias("n"), F.sum("runs").alias("runs"))
    terms = F.array(
        *(F.struct(F.lit(k).alias("kind"), F.col(k).cast("long").alias("id")) for k in KINDS),
        F.struct(F.lit("average").alias("kind"), F.lit(None).cast("long").alias("id")),
    )
    terms = F.when(F.col("home") == 1, F.array_append(terms, F.struct(F.lit("home").alias("kind"), F.lit(None).cast("long").alias("id")))).otherwise(terms)
    pairs = met.select("n", "runs", F.explode(terms).alias("a"), terms.alias("terms")).select("n", "runs", "a", F.explode("terms").alias("b"))
    sums = pairs.groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("runs").alias("runs")).collect()

    schema = "kind string, id int, results bigint, runs double"
    unknowns = {key: i for i, key in enumerate(sorted({tuple(r["a"]) for r in sums}, key=repr))}
    if not unknowns:
        return game.sparkSession.createDataFrame([], schema)
    left, right = np.zeros((len(unknowns), len(unknowns))), np.zeros(len(unknowns))
    for r in sums:
        i, j = unknowns[tuple(r["a"])], unknowns[tuple(r["b"])]
        left[i, j] = r["n"]
        if i == j:
            right[i] = r["runs"]
    counts = left.diagonal().astype(int)
    left += np.diag([float(kind in KINDS) for kind, _ in unknowns])
    found = np.linalg.solve(left, right)
    average = found[unknowns["average", None]] + found[unknowns["home", None]] / 2
    rows = [(kind, key, int(counts[i]), float(average + found[i])) for (kind, key), i in unknowns.items() if kind in KINDS]
    return game.sparkSession.createDataFrame(rows, schema)
