"""Keyword and campaign labelling rules, as ``CASE WHEN`` chains.

The thresholds are business rules for sponsored-product advertising:
search volume decides how many keywords share a campaign, organic rank
decides whether to defend a position or to push for one.  Every rule is
first-match and every threshold is a parameter with the usual default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerlens.functions.parse import norm

# Label texts shown to sellers.
HIGH, DECENT, POOR = "High", "Decent", "Poor"
INEXISTENT, PREMIUM, STRIKEZONE, LOW = "Inexistent", "Premium", "Strikezone", "Low"
ONE_KW, FIVE_KW, TEN_KW, ALL_KW = "1 KW", "5 KW", "10 KW", "All KW"
STAY_ON_TOP_LOW_ACOS = "Stay on Top: Low ACOS"
BOOST_OR_MAINTAIN = "Boost: High ACOS / Maintenance: Low ACOS"
MINIMIZE_ACOS = "Minimize ACOS"
STAY_ON_TOP, BOOST, MAINTENANCE = "Stay on Top", "Boost", "Maintenance"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def volume_class(sv: Column | str, high: int = 2000, decent: int = 250) -> Column:
    sv = _col(sv)
    return F.when(sv >= high, HIGH).when(sv >= decent, DECENT).otherwise(POOR)


def rank_class(rank: Column | str, premium_max: int = 19, strikezone_max: int = 50) -> Column:
    """Rank 0 means tracked but unranked."""
    rank = _col(rank)
    return (
        F.when(rank == 0, INEXISTENT)
        .when(rank <= premium_max, PREMIUM)
        .when(rank <= strikezone_max, STRIKEZONE)
        .otherwise(LOW)
    )


def recommended_structure(sv: Column | str) -> Column:
    sv = _col(sv)
    return (
        F.when(sv >= 2000, ONE_KW)
        .when(sv >= 1000, FIVE_KW)
        .when(sv >= 250, TEN_KW)
        .otherwise(ALL_KW)
    )


def recommended_objective(structure: Column | str, rank_cls: Column | str) -> Column:
    structure, rank_cls = _col(structure), _col(rank_cls)
    return F.when(
        structure.isin(ONE_KW, FIVE_KW),
        F.when(rank_cls == PREMIUM, STAY_ON_TOP_LOW_ACOS).otherwise(BOOST_OR_MAINTAIN),
    ).otherwise(MINIMIZE_ACOS)


def relative_rank_class(sv: Column | str, competitors: Column | str, position: Column | str) -> Column:
    """``Bad`` when a busy keyword has many ranking competitors and we sit third or lower."""
    return F.when(
        (_col(sv) > 800) & (_col(competitors) >= 4) & (_col(position) >= 3), "Bad"
    ).otherwise("Good")


def campaign_structure(name: Column | str, targeting: Column | str) -> Column:
    """Structure read from a campaign name; ``15 KW`` deliberately matches ``5 KW``."""
    n = norm(name)
    return (
        F.when(F.contains(n, norm(targeting)), ONE_KW)
        .when(F.contains(n, F.lit("5kw")), FIVE_KW)
        .when(F.contains(n, F.lit("10kw")), TEN_KW)
        .otherwise("-")
    )


def campaign_objective(name: Column | str) -> Column:
    n = norm(name)
    return (
        F.when(F.contains(n, F.lit("stayontop")), STAY_ON_TOP)
        .when(F.contains(n, F.lit("boost")), BOOST)
        .when(F.contains(n, F.lit("maintenance")), MAINTENANCE)
        .otherwise("-")
    )


def campaign_target_acos(name: Column | str) -> Column:
    """Leading digits of the two characters after the first ``acos`` (``ACOS 100`` is 10); 0 if none."""
    digits = F.regexp_extract(norm(name), r"acos([0-9]{0,2})", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(0))
