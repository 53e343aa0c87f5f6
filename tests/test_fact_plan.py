"""The fact build over a few made-up extract rows: which rows differ, and what Spark moves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dealcast.operators import extracts as ex
from dealcast.operators.fact import build_fact, fact_snapshots
from dealcast.operators.tables import cluster_table
from dealcast.schemas import DIM_MEMBERS, EXTRACTS

DIMENSIONS = ["ServiceLine", "ClientType", "Industry", "NewVsExisting", "LeadSource"]
DAY = dt.date(2026, 1, 2)


def row(name, batch, sold=None, lost=None):
    return (name, "Tax", None, None, None, None, None, sold, lost, None, None, None, None, None, dt.datetime(2026, 1, batch), batch)


def test_a_date_in_another_column_makes_another_row(spark):
    rows = [row("a", 1, sold=DAY), row("a", 1, lost=DAY), row("a", 2, sold=DAY), row("a", 2, sold=DAY)]
    found = ex.rows_per_deal(spark.createDataFrame(rows, EXTRACTS)).collect()
    assert sorted((r["LoadBatch"], r["Rows"], r["DistinctRows"]) for r in found) == [(1, 2, 2), (2, 2, 1)]


def test_extracts_are_decided_with_one_aggregate_per_deal(spark):
    # Made-up rows: extract 1 has two versions of deal "a" in three rows, extract 2 only repeats an identical row.
    rows = [row("a", 1), row("a", 1), row("a", 1, sold=DAY), row("b", 1), row("a", 2), row("a", 2), row("b", 2)]
    extracts = spark.createDataFrame(rows, EXTRACTS)
    accepted = ex.accepted_batches(extracts)
    assert [r["LoadBatch"] for r in accepted.collect()] == [2]
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2  # one by deal, one by extract

    calendar = spark.createDataFrame([(1,), (2,), (3,)], "LoadBatch long")
    rejected_only = ex.quarantine_extracts(extracts.where("LoadBatch = 1"), calendar, ex.extract_counts(extracts))
    for found in (ex.quarantine_extracts(extracts, calendar), rejected_only):
        counted = sorted((r["LoadBatch"], r["Accepted"], r["Rows"], r["DistinctRows"], r["RepeatedIds"]) for r in found.collect())
        assert counted == [(1, False, 4, 3, 1), (2, True, 3, 2, 0), (3, True, 0, 0, 0)]


def test_the_fact_is_built_without_sorting_rows(spark):
    dims = spark.createDataFrame([(d, k, n, None) for d in DIMENSIONS for k, n in enumerate(["Tax", "Unknown"], 1)], DIM_MEMBERS)
    fact = build_fact(spark.createDataFrame([row("a", 1), row("a", 2, sold=DAY), row("b", 1)], EXTRACTS), dims)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert sorted((r["OpportunityID"], r["SoldDate"]) for r in fact.collect()) == [("a", DAY), ("b", None)]


def made_up_dims(spark, first=1):
    return spark.createDataFrame([(d, k, n, None) for d in DIMENSIONS for k, n in enumerate(["Tax", "Unknown"], first)], DIM_MEMBERS)


def test_snapshots_equal_single_builds_and_shuffle_rows_once(spark):
    rows = [row("a", 1), row("b", 1, lost=DAY), row("a", 2, sold=DAY), row("c", 3), row("a", 3), row("d", 2), row("d", 2, sold=DAY)]
    extracts, dims = spark.createDataFrame(rows, EXTRACTS), made_up_dims(spark)
    both = fact_snapshots(extracts, dims, (1, 3))
    for batch in (1, 3):
        found = both.where(both.ThroughBatch == batch).drop("ThroughBatch")
        assert sorted(map(str, found.collect())) == sorted(map(str, build_fact(extracts, dims, batch).collect()))
    plan = both._jdf.queryExecution().executedPlan().toString()
    # One shuffle of row hashes by deal, one of conformed rows.
    assert plan.count("Exchange hashpartitioning(OpportunityID") == 2


def test_keys_of_any_size_survive_the_build(spark):
    extracts = spark.createDataFrame([row("a", 1)], EXTRACTS)
    for first in (-5, 0, 1, 2**40):
        kept = build_fact(extracts, made_up_dims(spark, first)).first()
        assert (kept["ServiceLineKey"], kept["LeadSourceKey"]) == (first, first + 1)


def test_a_build_shuffles_each_deal_once_and_sorts_its_files_by_date(spark, tmp_path):
    rows = spark.range(3000).select(F.col("id"), F.date_add(F.lit(DAY), (F.col("id") * 7 % 1000).cast("int")).alias("ResolutionDate"))
    laid_out = cluster_table(rows.repartition(3, "id"), ("ResolutionDate",), in_place=True)
    assert laid_out._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    laid_out.write.parquet(f"{tmp_path}/rows")
    for part in tmp_path.glob("rows/*.parquet"):
        dates = [r[0] for r in spark.read.parquet(str(part)).select("ResolutionDate").collect()]
        assert dates == sorted(dates)


def test_small_tables_are_stored_in_few_files(spark, tmp_path):
    cluster_table(spark.range(50), ("id",)).write.parquet(f"{tmp_path}/rows")
    assert len(list(tmp_path.glob("rows/*.parquet"))) == 1
