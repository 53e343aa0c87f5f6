"""Why the value of the current pipeline changed between two extracts, deal by deal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.operators.scoring import fee_estimate


def _side(fact: DataFrame, matched: DataFrame, side: str) -> DataFrame:
    """Rows of one snapshot: every deal of the fact, and again with its value if it is current."""
    known = fact.select("OpportunityID", F.lit(True).alias(f"{side}_exists"), F.col("NetFees").isNotNull().alias(f"{side}_known"))
    current = matched.where("DatasetType = 'Current'").select(
        "OpportunityID", F.lit(True).alias(f"{side}_current"), fee_estimate().cast("decimal(18,2)").alias(f"{side}_fees")
    )
    return known.unionByName(current, allowMissingColumns=True)


def forecast_bridge(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Deals, fees before and after, and the change per cause.

    ``old`` and ``new`` are each a fact and its matched candidates. Both snapshots meet in one
    aggregate by deal, so the facts are shuffled once, with four small columns each. A deal that is current in both
    counts as 'Estimated' while its fees are unknown, as 'Fees now known' when they have
    just become known, else as 'Actual fees'; unchanged values count too.
    """
    rows = _side(*old, "old").unionByName(_side(*new, "new"), allowMissingColumns=True)
    deals = rows.groupBy("OpportunityID").agg(*[F.max(c).alias(c) for c in rows.columns if c != "OpportunityID"])

    def yes(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(False))

    cause = (
        F.when(~yes("new_current"), "Left")
        .when(~yes("old_exists"), "New deal")
        .when(~yes("old_current"), "Entered")
        .when(~yes("new_known"), "Estimated")
        .when(~yes("old_known"), "Fees now known")
        .otherwise("Actual fees")
    )
    fees = {f"{name}Fees": F.coalesce(F.sum(f"{side}_fees"), F.lit(0)).cast("decimal(38,2)") for name, side in (("Old", "old"), ("New", "new"))}
    return (
        deals.where(yes("old_current") | yes("new_current"))
        .groupBy(cause.alias("Cause"))
        .agg(F.count("*").alias("Deals"), *[c.alias(n) for n, c in fees.items()])
        .withColumn("FeeChange", (F.col("NewFees") - F.col("OldFees")).cast("decimal(38,2)"))
    )
