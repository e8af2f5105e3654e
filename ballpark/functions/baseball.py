"""Baseball predicates and labels as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballpark.schemas import AGGRESSIVE_EVENTS


def winner_label(
    away_score: str = "awayteamscore",
    home_score: str = "hometeamscore",
    away_name: str = "awayteamname",
    home_name: str = "hometeamname",
) -> Column:
    """Name of the higher-scoring side, else 'TIE' (also when a score is NULL)."""
    a, h = F.col(away_score), F.col(home_score)
    return (
        F.when(a > h, F.col(away_name))
        .when(h > a, F.col(home_name))
        .otherwise(F.lit("TIE"))
    )


def is_decided() -> Column:
    """Both scores present and different."""
    a, h = F.col("awayteamscore"), F.col("hometeamscore")
    return a.isNotNull() & h.isNotNull() & (a != h)


def both_scored() -> Column:
    return F.col("awayteamscore").isNotNull() & F.col("hometeamscore").isNotNull()


def winner_batting(half: str = "half") -> Column:
    """The half-inning belongs to the eventual winner; false for ties and NULL scores."""
    a, h, half_c = F.col("awayteamscore"), F.col("hometeamscore"), F.col(half)
    return F.coalesce(((half_c == 0) & (a > h)) | ((half_c == 1) & (h > a)), F.lit(False))


def batting_side(half: str, away: str, home: str) -> Column:
    """Value of the batting side: away in the top half (0), home in the bottom (1)."""
    return F.when(F.col(half) == 0, F.col(away)).otherwise(F.col(home))


def extra_base_attempt(
    eventtype: str = "eventtype", startbase: str = "startbase", endbase: str = "endbase"
) -> Column:
    """Runner tried for an extra base on a hit, safe or out.

    On a single: first to third, first to home, or second to home.
    On a double: first to home.
    """
    et, sb, eb = F.col(eventtype), F.col(startbase), F.col(endbase)
    on_single = (et == "single") & (
        ((sb == "1B") & eb.isin("3B", "HM")) | ((sb == "2B") & (eb == "HM"))
    )
    on_double = (et == "double") & (sb == "1B") & (eb == "HM")
    return F.coalesce(on_single | on_double, F.lit(False))


def aggressive_action(
    eventtype: str = "eventtype", startbase: str = "startbase", endbase: str = "endbase"
) -> Column:
    """An extra-base attempt, a steal attempt or being picked off."""
    return extra_base_attempt(eventtype, startbase, endbase) | F.coalesce(
        F.col(eventtype).isin(AGGRESSIVE_EVENTS), F.lit(False)
    )


def is_risp(startbase: str = "startbase") -> Column:
    """Runner starts in scoring position."""
    return F.coalesce(F.col(startbase).isin("2B", "3B"), F.lit(False))


def is_first_to_third(
    eventtype: str = "eventtype", startbase: str = "startbase", endbase: str = "endbase"
) -> Column:
    """Started on first and ended on third, not on a home run (safe or out)."""
    return F.coalesce(
        (F.col(startbase) == "1B") & (F.col(endbase) == "3B") & (F.col(eventtype) != "home_run"),
        F.lit(False),
    )


def is_second_to_home(
    eventtype: str = "eventtype", startbase: str = "startbase", endbase: str = "endbase"
) -> Column:
    """Started on second and ended at home, not on a home run (safe or out)."""
    return F.coalesce(
        (F.col(startbase) == "2B") & (F.col(endbase) == "HM") & (F.col(eventtype) != "home_run"),
        F.lit(False),
    )
