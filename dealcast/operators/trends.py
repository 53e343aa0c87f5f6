"""Win rates of all segments at every extract, without a build for each.

A version of a deal counts towards the rates of some neighbouring extracts: from the one
that carried it until the next version, and only while the moving training window holds
its resolution date. It enters as one event where such a run of extracts starts and
another where it ends. Sums of events up to an extract are its observations and wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealcast.config import HIERARCHY, KEY_COLUMNS
from dealcast.functions.columns import mean_half_up
from dealcast.operators.analysis import origin_calendar
from dealcast.operators.extracts import accepted_rows
from dealcast.operators.fact import derive_fact


def win_rate_trend(extracts: DataFrame, dims: DataFrame, batches: DataFrame) -> DataFrame:
    """Win rate and observations of each segment at each extract, rejected extracts included.

    The fact stays as it was after a rejected extract, but the training window moves.
    The calendar has one row per extract and travels as one broadcast row.
    """
    calendar = origin_calendar(batches).join(batches.select(F.col("LoadBatch").alias("Origin"), "ExtractDate"), "Origin")
    calendar = calendar.agg(F.array_sort(F.collect_list(F.struct("Origin", "ExtractDate", "TrainingStart", "TrainingEnd"))).alias("origins"))
    following = F.lead("LoadBatch").over(Window.partitionBy("OpportunityID").orderBy("LoadBatch"))
    versions = derive_fact(accepted_rows(extracts).withColumn("_next", following), dims, keep=("LoadBatch", "_next"))

    def counts(origin: Column) -> Column:
        latest = (origin["Origin"] >= F.col("LoadBatch")) & (F.col("_next").isNull() | (origin["Origin"] < F.col("_next")))
        trained = F.col("ResolutionDate").between(origin["TrainingStart"], origin["TrainingEnd"])
        return F.coalesce(latest & trained, F.lit(False)).cast("int")

    counted = versions.where("ResolutionDate is not null").join(F.broadcast(calendar)).select(
        *KEY_COLUMNS, F.col("SoldDate").isNotNull().cast("int").alias("won"), F.transform("origins", counts).alias("now")
    )
    before = F.concat(F.array(F.lit(0)), F.col("now"))
    changes = F.zip_with("now", F.slice(before, 1, F.size("now")), lambda now, then: now - then)
    events = counted.select(*KEY_COLUMNS, "won", F.posexplode(changes).alias("place", "change")).where("change <> 0")

    # One event without effect, so that the segment of all deals exists in any case.
    none = calendar.select(*[F.lit(None).cast("bigint").alias(k) for k in KEY_COLUMNS], F.lit(0).alias("won"), F.lit(0).alias("place"), F.lit(0).alias("change"))
    level = F.bit_count(F.grouping_id()).cast("int").alias("GranularityLevel")
    sets = [["place", *KEY_COLUMNS[:kept]] for kept in range(len(KEY_COLUMNS) + 1)]
    moved = F.struct("place", F.sum("change").alias("n"), F.sum(F.col("change") * F.col("won")).alias("wins"))
    segments = (
        events.unionByName(none)
        .groupingSets(sets, "place", *KEY_COLUMNS)
        .agg(level, moved.alias("moved"))
        .groupBy("GranularityLevel", *KEY_COLUMNS)
        .agg(F.collect_list("moved").alias("moved"))
    )

    def up_to(place: Column, what: str) -> Column:
        return F.aggregate(F.filter("moved", lambda m: m["place"] <= place), F.lit(0).cast("bigint"), lambda total, m: total + m[what])

    at_origins = F.transform(
        "origins",
        lambda o, i: F.struct(
            o["Origin"].alias("LoadBatch"), o["ExtractDate"].alias("ExtractDate"), up_to(i, "n").alias("n"), up_to(i, "wins").alias("wins")
        ),
    )
    rows = segments.join(F.broadcast(calendar)).select("GranularityLevel", *KEY_COLUMNS, F.inline(at_origins))
    return rows.where((F.col("n") > 0) | (F.col("GranularityLevel") == len(HIERARCHY))).select(
        "LoadBatch",
        "ExtractDate",
        "GranularityLevel",
        *KEY_COLUMNS,
        mean_half_up(F.col("wins"), F.col("n"), 0).alias("WinRate"),
        F.col("n").alias("ObservationCount"),
    )
