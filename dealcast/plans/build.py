"""The whole build as a sequence of written stages, published through a run log.

Layout under a build root (a shared folder every executor can reach)::

    {root}/log/                      append-only run events (Running, then Success or Error)
    {root}/runs/run={K}/{table}/     outputs of run K, each row stamped with RunKey = K
    {root}/runs/run={K}/checks/      staging checks of run K (violations, quarantine, rejected rows)

Each stage is written and read back before the next one uses it, which cuts
lineage (a lost executor recomputes from the last written stage, not from
the raw extracts) and keeps every plan small. Readers resolve the latest
Success event and read that run's folder, so a run is visible only once all
of its outputs exist: a stopped or failed run never shows partial output and
the previous Success run stays readable meanwhile. One writer at a time is
assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from dealcast.config import BuildConfig
from dealcast.functions.columns import resolution_date
from dealcast.operators import backtest as bt
from dealcast.operators import extracts as ex
from dealcast.operators import fact as factops
from dealcast.operators import monthly as monthlyops
from dealcast.operators.keys import ROW_KEYS, surrogate_keys
from dealcast.operators import measures, quality, scoring, tables
from dealcast.operators import segments as seg
from dealcast.operators import summary as summaryops
from dealcast.schemas import (
    FACT,
    JOB_RESULTS,
    MONTHLY,
    OUTPUT_TABLES,
    RUN_LOG,
    SEGMENTS,
    TEST_RESULTS,
    TRAINING_SUMMARY,
)

STEPS = ("validate", "fact", "segments", "jobs", "monthly", "summary", "test_results", "publish")
RESULT_COLUMNS = (
    "Status", "StatusMessage", "MinJobsPerSegment", "TrainingStart", "TrainingEnd", "TestStart", "TestEnd",
    "RowsProcessed", "SegmentsBuilt", "JobResultsWritten",
)
EVENT_SCHEMA = StructType(
    list(RUN_LOG.fields) + [StructField("EventId", StringType()), StructField("EventTime", TimestampType())]
)


class StopBuild(RuntimeError):
    """Raised to stop a build at a named step (used to exercise restarts)."""


@dataclass(frozen=True)
class BuildStore:
    """Paths of one build root."""

    root: str

    @property
    def log_path(self) -> str:
        return f"{self.root.rstrip('/')}/log"

    def run_path(self, run_key: int) -> str:
        return f"{self.root.rstrip('/')}/runs/run={run_key}"

    def table_path(self, run_key: int, table: str) -> str:
        return f"{self.run_path(run_key)}/{table}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same build (a failed attempt's outputs)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_log_events(spark: SparkSession, store: BuildStore) -> DataFrame:
    if not path_exists(spark, store.log_path):
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.schema(EVENT_SCHEMA).parquet(store.log_path)


def run_log(spark: SparkSession, store: BuildStore) -> DataFrame:
    """One row per run: the state of its latest event."""
    events = read_log_events(spark, store)
    cols = [f.name for f in RUN_LOG.fields if f.name != "RunKey"]
    latest = events.groupBy("RunKey").agg(F.max_by(F.struct(*cols), "EventTime").alias("r"))
    return latest.select("RunKey", "r.*")


def append_event(spark: SparkSession, store: BuildStore, row: dict) -> None:
    """Append one event to the run log (a small append; earlier events are never rewritten)."""
    full = {f.name: row.get(f.name) for f in RUN_LOG.fields}
    full["EventId"] = uuid.uuid4().hex
    full["EventTime"] = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([full], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(store.log_path)


def next_run_key(spark: SparkSession, store: BuildStore) -> int:
    row = read_log_events(spark, store).agg(F.max("RunKey").alias("k")).first()
    return 1 if row is None or row["k"] is None else int(row["k"]) + 1


def latest_published(spark: SparkSession, store: BuildStore) -> tuple[int, str] | None:
    """Key and status of the newest run that finished, with or without warnings; None before the first."""
    finished = run_log(spark, store).where(F.col("Status").isin("Success", "Warning"))
    best = finished.agg(F.max_by(F.struct("RunKey", "Status"), "RunKey").alias("r")).select("r.*").first()
    return None if best["RunKey"] is None else (int(best["RunKey"]), best["Status"])


def latest_success_key(spark: SparkSession, store: BuildStore) -> int | None:
    best = latest_published(spark, store)
    return None if best is None else best[0]


# Folders of runs that this process wrote; no others are ever removed.
_OWN_RUNS: set[str] = set()


def retire_runs(spark: SparkSession, store: BuildStore, published: int) -> None:
    """Remove the folders of all runs before ``published`` that this process wrote.

    Readers have moved on to the published run. Runs that other processes wrote stay as they
    are, hidden by the log, for their owner to remove.
    """
    for key in range(1, published):
        if (path := store.run_path(key)) in _OWN_RUNS:
            remove_own_folder(spark, path)
            _OWN_RUNS.discard(path)


def read_published(spark: SparkSession, store: BuildStore, table: str) -> DataFrame | None:
    """The named output of the latest Success run, or None before the first success."""
    key = latest_success_key(spark, store)
    if key is None:
        return None
    return spark.read.parquet(store.table_path(key, table))


def _write_stage(df: DataFrame, path: str, run_key: int, cluster: tuple[str, ...] = (), in_place: bool = False) -> DataFrame:
    """Stamp ``df`` with the run key and its rows' own keys, write it and return the written table read back.

    ``cluster`` names the columns it is laid out by, ``in_place`` within each file only.
    """
    spark = df.sparkSession
    table = path.rsplit("/", 1)[1]
    if table in ROW_KEYS:
        df.write.mode("errorifexists").parquet(f"{path}_unnumbered")
        df = surrogate_keys(spark.read.schema(df.schema).parquet(f"{path}_unnumbered"), *ROW_KEYS[table])
    out = df.withColumn("RunKey", F.lit(run_key).cast("bigint"))
    if cluster:
        out = tables.cluster_table(out, cluster, in_place=in_place)
    out.write.mode("errorifexists").parquet(path, compression="zstd")
    return spark.read.parquet(path)


def status_message(cfg: BuildConfig) -> str:
    w = cfg.windows
    return (
        f"MinJobsPerSegment={cfg.min_obs}; Training {w.training_start} to {w.training_end}; "
        f"Test {w.test_start} to {w.test_end}"
    )


def _result_row(spark: SparkSession, row: dict) -> DataFrame:
    schema = StructType([RUN_LOG[c] for c in RESULT_COLUMNS])
    return spark.createDataFrame([tuple(row.get(c) for c in RESULT_COLUMNS)], schema)


def run_build(
    spark: SparkSession,
    extracts: DataFrame,
    dims: DataFrame,
    root: str,
    cfg: BuildConfig = BuildConfig(),
    batches: DataFrame | None = None,
    stop_at: str | None = None,
    warn_uncovered: bool = False,
) -> DataFrame:
    """Run one build and return its one-row outcome.

    Steps: validate the extracts (write the violations and the quarantine of
    rejected extracts), write the fact, the segments, the job results, the
    monthly rollup, the training summary and the test results, then publish
    by appending the Success (or Warning) event. On failure the attempt's own folder is
    removed, an Error event with the message is appended and the previous
    finished run stays the published one. After a success, earlier runs of this
    process are retired. ``stop_at`` names a step at which to stop abruptly, as
    a lost driver would, leaving the run as Running. With ``warn_uncovered`` a run
    whose estimates lack a qualifying segment is logged as Warning.
    """
    store = BuildStore(root)
    w = cfg.windows
    run_key = next_run_key(spark, store)
    base = {
        "RunKey": run_key,
        "RunTimestamp": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        "MinJobsPerSegment": cfg.min_obs,
        "TrainingStart": w.training_start,
        "TrainingEnd": w.training_end,
        "TestStart": w.test_start,
        "TestEnd": w.test_end,
    }
    append_event(spark, store, dict(base, Status="Running"))
    if not path_exists(spark, store.run_path(run_key)):
        _OWN_RUNS.add(store.run_path(run_key))

    def step(name: str) -> None:
        if stop_at == name:
            raise StopBuild(f"build stopped before step {name}")

    try:
        step("validate")
        checks = store.table_path(run_key, "checks")
        ex.column_violations(extracts).write.parquet(f"{checks}/column_violations")
        ex.extract_counts(extracts).write.parquet(f"{checks}/extract_counts")
        counts = spark.read.parquet(f"{checks}/extract_counts")
        calendar = counts.select("LoadBatch")
        if batches is not None:
            calendar = calendar.unionByName(batches.select("LoadBatch"))
        # Named in a filter (there is one row per extract), they let the scan skip the row groups of other extracts.
        named = F.col("LoadBatch").isin([r["LoadBatch"] for r in counts.where("RepeatedIds > 0").collect()])
        extracts.where(named).withColumn("Reason", F.lit("duplicate key")).write.parquet(f"{checks}/rejected_rows")
        rejected_rows = spark.read.parquet(f"{checks}/rejected_rows")
        ex.quarantine_extracts(rejected_rows, calendar.distinct(), counts).write.parquet(f"{checks}/quarantine")
        decisions = spark.read.parquet(f"{checks}/quarantine")
        loaded = decisions.where("Accepted")
        if cfg.through_batch is not None:
            loaded = loaded.where(F.col("LoadBatch") <= cfg.through_batch)
        rows_processed = loaded.agg(F.coalesce(F.sum("DistinctRows"), F.lit(0)).alias("n")).first()["n"]

        step("fact")
        latest = factops.latest_versions(extracts.join(F.broadcast(loaded.select("LoadBatch")), "LoadBatch"), dims, cfg.lenient_names)
        # Rows are already dealt out by deal, so only each file is sorted, before the other columns are derived.
        laid_out = tables.cluster_table(
            latest.withColumn("ResolutionDate", resolution_date()), tables.CLUSTER_COLUMNS["fact"][:1], in_place=True
        )
        fact = _write_stage(
            factops.derive_columns(laid_out), store.table_path(run_key, "fact"), run_key,
        ).select(*[f.name for f in FACT.fields])

        step("segments")
        segments = _write_stage(
            seg.fit_segments(seg.training_set(fact, w), dims, scoring.model_outcomes(cfg)),
            store.table_path(run_key, "segments"), run_key, tables.CLUSTER_COLUMNS["segments"],
        ).select(*[f.name for f in SEGMENTS.fields])

        step("jobs")
        matched = scoring.matched_candidates(fact, segments, dims, cfg)
        # Ranges over all files would score every deal twice: once to find them, once to write.
        jobs = _write_stage(
            scoring.job_estimates(matched, cfg), store.table_path(run_key, "job_results"), run_key,
            tables.CLUSTER_COLUMNS["job_results"][:2], in_place=True,
        ).select(*[f.name for f in JOB_RESULTS.fields])

        step("monthly")
        monthly = _write_stage(
            monthlyops.monthly_forecast(jobs), store.table_path(run_key, "monthly"), run_key,
            tables.CLUSTER_COLUMNS["monthly"],
        ).select(*[f.name for f in MONTHLY.fields])

        step("summary")
        summary = _write_stage(
            summaryops.training_summary(segments, dims), store.table_path(run_key, "training_summary"), run_key
        ).select(*[f.name for f in TRAINING_SUMMARY.fields])

        step("test_results")
        test_results = _write_stage(
            bt.backtest(fact, segments, dims, cfg), store.table_path(run_key, "test_results"), run_key
        ).select(*[f.name for f in TEST_RESULTS.fields])

        step("publish")
        outputs = {"fact": fact, "segments": segments, "job_results": jobs, "monthly": monthly,
                   "training_summary": summary, "test_results": test_results}
        counts = {r["TableName"]: int(r["RowCount"]) for r in quality.table_counts(outputs).collect()}
        uncovered = warn_uncovered and scoring.coverage_from_matched(matched, cfg).where("Uncovered > 0").count() > 0
        done = dict(
            base,
            Status="Warning" if uncovered else "Success",
            StatusMessage=status_message(cfg),
            RowsProcessed=rows_processed,
            SegmentsBuilt=counts["segments"],
            JobResultsWritten=counts["job_results"],
        )
        append_event(spark, store, done)
        retire_runs(spark, store, run_key)
        return _result_row(spark, done)
    except StopBuild:
        raise
    except Exception as err:
        if store.run_path(run_key) in _OWN_RUNS:
            remove_own_folder(spark, store.run_path(run_key))
        failed = dict(base, Status="Error", StatusMessage=f"{type(err).__name__}: {err}")
        append_event(spark, store, failed)
        return _result_row(spark, failed)


def restart_build(
    spark: SparkSession,
    extracts: DataFrame,
    dims: DataFrame,
    root: str,
    cfg: BuildConfig = BuildConfig(),
    batches: DataFrame | None = None,
) -> DataFrame:
    """Start a build again after an attempt stopped partway.

    Runs still marked Running (or Error) are left in the log as they are; their
    folders are never published, so readers keep seeing the latest finished run
    until this attempt publishes, which retires them. The new attempt writes every stage afresh
    under its own run key, so it publishes exactly what an uninterrupted
    build would.
    """
    return run_build(spark, extracts, dims, root, cfg, batches)


def refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """Every headline measure of the four report pages, from the published tables alone.

    No rows before a run has finished. ``RunStatus`` is the logged status of the run reported.
    """
    store = BuildStore(root)
    latest = latest_published(spark, store)
    if latest is None:
        return spark.createDataFrame([], "Page int, OutcomeName string, Measure string, Value double, RunStatus string")
    published = {name: spark.read.parquet(store.table_path(latest[0], name)) for name in OUTPUT_TABLES}
    pages = measures.page_measures(
        published["training_summary"], published["test_results"], published["job_results"], published["monthly"]
    )
    return pages.withColumn("RunStatus", F.lit(latest[1]))


def create_output_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the empty output tables (with RunKey) under ``{root}/tables`` where missing."""
    schemas = {
        name: StructType([
            *(StructField(key, LongType()) for key in ROW_KEYS.get(name, ())[:1]),
            *schema.fields,
            StructField("RunKey", LongType()),
        ])
        for name, schema in OUTPUT_TABLES.items()
    }
    return tables.create_tables(spark, f"{root.rstrip('/')}/tables", schemas)


def published_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of each output of the latest Success run, with its run key."""
    store = BuildStore(root)
    key = latest_success_key(spark, store)
    if key is None:
        return spark.createDataFrame([], "TableName string, RunKey bigint, RowCount bigint")
    parts = [
        spark.read.parquet(store.table_path(key, name))
        .groupBy("RunKey")
        .agg(F.count(F.lit(1)).cast("bigint").alias("RowCount"))
        .select(F.lit(name).alias("TableName"), "RunKey", "RowCount")
        for name in OUTPUT_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
