"""Deals whose dates or financials contradict each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.config import Windows

MILESTONES = ("SoldDate", "StartDate", "Pct50CompleteDate", "Pct100CompleteDate")


def _latest_before(dates: list[Column]) -> list[Column]:
    """For each date but the first, the latest of those set before it; null if none is."""
    return [dates[0], *(F.greatest(*dates[:i]) for i in range(2, len(dates)))]


def lifecycle_rules() -> dict[str, Column]:
    """Name of each rule, and the condition under which a deal breaks it."""
    dates = [F.col(c) for c in MILESTONES]
    in_order = [F.col("CreatedDate"), *dates]
    either = lambda conditions: reduce(lambda a, b: a | b, conditions)
    only_one = lambda a, b: F.col(a).isNull() != F.col(b).isNull()
    return {
        "sold and lost": F.col("SoldDate").isNotNull() & F.col("ClosedLostDate").isNotNull(),
        "milestone skipped": either(b.isNotNull() & a.isNull() for a, b in zip(dates, dates[1:], strict=False)),
        "dates out of order": either(F.coalesce(d < latest, F.lit(False)) for d, latest in zip(in_order[1:], _latest_before(in_order), strict=True)),
        "fees": only_one("SoldDate", "NetFees"),
        "margin": only_one("Pct100CompleteDate", "MarginPct"),
        "margin scale": F.coalesce(F.col("MarginPct") > 1, F.lit(False)),
    }


def lifecycle_violations(fact: DataFrame, windows: Windows) -> DataFrame:
    """One row per deal and rule it breaks, and whether the deal trains the model.

    All rules are checked in one pass over the fact, without a shuffle.
    """
    trains = F.coalesce(F.col("ResolutionDate").between(F.lit(windows.training_start), F.lit(windows.training_end)), F.lit(False))
    broken = F.array_compact(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in lifecycle_rules().items()]))
    return fact.select("OpportunityID", F.explode(broken).alias("Rule"), trains.alias("InTraining"))
