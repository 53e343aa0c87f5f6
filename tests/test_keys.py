"""Keys of stored rows: one to the number of rows, whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from dealcast.operators.keys import surrogate_keys
from dealcast.operators.extracts import rejected_rows
from dealcast.plans.build import BuildStore, read_published, run_build
from dealcast.plans.stages import Inputs


def test_keys_do_not_depend_on_partitioning(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("name"), (F.col("id") % 3).alias("part"))
    few, many = (surrogate_keys(rows.repartition(n), "Key", ("name", "part"), 16) for n in (2, 23))
    keys = {r["name"]: r["Key"] for r in few.collect()}
    assert sorted(keys.values()) == list(range(1, 1001))
    assert keys == {r["name"]: r["Key"] for r in many.collect()}
    assert few.columns == ["Key", "name", "part"]


def test_repeated_and_missing_identities_get_keys_of_their_own(spark):
    rows = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "name string")
    assert sorted(r["Key"] for r in surrogate_keys(rows, "Key", ("name",)).collect()) == [1, 2, 3, 4]
    assert surrogate_keys(rows.limit(0), "Key", ("name",)).count() == 0


def test_a_build_stores_keys_and_rejected_rows(spark, sf001, tmp_path):
    inputs, store = Inputs.read(spark, sf001), BuildStore(str(tmp_path))
    assert run_build(spark, inputs.extracts, inputs.dims, store.root, batches=inputs.batches).first()["Status"] == "Success"
    for table, key in {"monthly": "PipelineResultKey", "training_summary": "TrainingSummaryKey", "test_results": "TestResultKey"}.items():
        keys = sorted(r[0] for r in read_published(spark, store, table).select(key).collect())
        assert keys and keys == list(range(1, len(keys) + 1))
    stored = spark.read.parquet(f"{store.table_path(1, 'checks')}/rejected_rows")
    wanted = rejected_rows(inputs.extracts)
    assert stored.count() == wanted.count() > 0
    assert stored.select(wanted.columns).exceptAll(wanted).count() == 0
