"""Properties the jobs must keep whatever the data: splits, rollups, thresholds, merges, layout, streams, restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealcast_compare import spark_rows
from dealcast import queries as q
from dealcast.operators import extracts as ex
from dealcast.operators import fact as factops

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_training_and_candidates_partition_the_fact(spark, folder, request):
    root = request.getfixturevalue("sf001") if folder == "sf0.001" else request.getfixturevalue("odd")
    fact = q.build_fact(spark, root).select("OpportunityID")
    train = q.training_set(spark, root).select("OpportunityID")
    cands = q.scoring_candidates(spark, root).select("OpportunityID")
    assert train.count() + cands.count() == fact.count()
    assert train.join(cands, "OpportunityID").count() == 0
    assert fact.exceptAll(train.unionByName(cands)).count() == 0


def test_every_level_holds_every_observation(spark, sf001):
    """Each level partitions the training rows, so its counts add up to the level-5 count."""
    segs = q.fit_segments(spark, sf001)
    per_level = segs.groupBy("OutcomeName", "StatusKey", "GranularityLevel").agg(
        F.sum("ObservationCount").alias("n")
    )
    spread = per_level.groupBy("OutcomeName", "StatusKey").agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    assert spread.filter(F.col("lo") != F.col("hi")).count() == 0
    assert per_level.groupBy("OutcomeName", "StatusKey").count().filter("count != 6").count() == 0


def test_a_higher_threshold_never_picks_a_finer_segment(spark, sf001):
    def levels(min_obs):
        rows = q.stages(spark, sf001, min_obs=min_obs).backtest_rows
        return rows.select("OpportunityID", "OutcomeName", F.col("OutcomeLevel").alias(f"l{min_obs}"))

    both = levels(5).join(levels(30), ["OpportunityID", "OutcomeName"], "full_outer")
    finer = both.filter(F.col("l30") < F.col("l5"))
    gained = both.filter(F.col("l5").isNull() & F.col("l30").isNotNull())
    assert finer.count() == 0
    assert gained.count() == 0


def test_merging_an_applied_extract_again_changes_nothing(spark, sf001):
    s = q.stages(spark, sf001, materialize=False)
    accepted = [r["LoadBatch"] for r in ex.accepted_batches(s.inputs.extracts).collect()]
    batch = max(accepted)
    target = factops.build_fact(s.inputs.extracts, s.dims, batch)
    report = factops.merge_report(target, factops.extract_rows(s.inputs.extracts, batch)).first()
    assert report["Status"] == "Success"
    assert report["Inserted"] == 0
    assert report["Updated"] == report["RowsProcessed"]
    assert report["FactRows"] == target.count()


def test_results_do_not_depend_on_partitioning(spark, odd):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        few = spark_rows(q.score_jobs(spark, odd))
        spark.conf.set(key, "17")
        many = spark_rows(q.score_jobs(spark, odd))
    finally:
        spark.conf.set(key, before)
    assert few == many


def test_a_restarted_build_ends_as_an_uninterrupted_one(spark, sf001):
    whole = q.run_build(spark, sf001).drop("StatusMessage")
    restarted = q.restart_build(spark, sf001, stop_at="monthly")
    assert spark_rows(restarted) == spark_rows(whole)
    assert restarted.first()["Status"] == "Success"
