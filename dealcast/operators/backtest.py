"""Backtest: held-out predictions against actuals for Test deals.

Fee and margin predictions are the raw segment estimates, not the job
results, which already hold the actuals where known. Every row is described
by the record's NetFees segment (level, status and names, ``All`` where
dropped). The unpivot to one row per outcome is an ``inline`` of structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.config import HIERARCHY, KEY_COLUMNS, NAME_COLUMNS, TIMING_OUTCOMES, BuildConfig
from dealcast.operators.dimensions import decode_names
from dealcast.operators.scoring import match_column, matched_candidates
from dealcast.operators.summary import segment_label
from dealcast.schemas import TEST_RESULTS


def _est(outcome: str) -> Column:
    return F.col(match_column(outcome)).getField("est")


def _level(outcome: str) -> Column:
    return F.col(match_column(outcome)).getField("level")


def error_columns(pred: Column, actual: Column) -> list[Column]:
    """Signed, absolute, squared and percentage errors of ``pred`` against ``actual``."""
    err = (pred - actual).cast("decimal(18,6)")
    return [
        err.alias("Error"),
        F.abs(err).cast("decimal(18,6)").alias("AbsoluteError"),
        (err * err).cast("decimal(38,6)").alias("SquaredError"),
        F.when(actual != 0, (err.cast("decimal(38,6)") / actual.cast("decimal(38,6)")))
        .cast("decimal(18,6)")
        .alias("PercentageError"),
    ]


def _describe_fee_segment(test: DataFrame, dims: DataFrame) -> DataFrame:
    """Add the NetFees segment's level, key, status and category names."""
    lvl = _level("NetFees")
    masked = test.withColumn("GranularityLevel", lvl).withColumn(
        "SegmentKey", F.col(match_column("NetFees")).getField("key")
    )
    for i, k in enumerate(KEY_COLUMNS, start=1):
        masked = masked.withColumn(f"_seg_{k}", F.when(lvl < len(HIERARCHY) + 1 - i, F.col(k)))
    masked = masked.withColumn("_seg_status", F.when(lvl.isNotNull(), F.col("StatusKey")))
    seg = masked.select(
        *[c for c in masked.columns if c not in KEY_COLUMNS and not c.startswith("_seg_")],
        *[F.col(f"_seg_{k}").alias(k) for k in KEY_COLUMNS],
        F.col("_seg_status").alias("_seg_status"),
    )
    named = decode_names(seg, dims, status_col="_seg_status")
    found = F.col("GranularityLevel").isNotNull()
    for n in NAME_COLUMNS:
        named = named.withColumn(n, F.when(found, F.col(n)))
    return named.withColumn("SegmentLabel", F.when(found, segment_label())).withColumn(
        "CategoriesDropped", F.col("GranularityLevel")
    )


def backtest_rows(
    fact: DataFrame,
    segments: DataFrame,
    dims: DataFrame,
    cfg: BuildConfig,
    timing: bool = False,
    by: tuple[str, ...] = (),
    min_obs: int | Column | None = None,
    scenario_count: int = 1,
) -> DataFrame:
    """One row per Test deal and outcome with predicted and actual values.

    ``OutcomeLevel`` is the level of the segment used for that outcome;
    ``GranularityLevel`` that of the NetFees segment. With ``timing`` the three
    duration outcomes are backtested as well, from their ungated estimates.
    """
    if not by:
        # Only Test deals are scored here; a filter on their dates lets the scan skip all others.
        fact = fact.filter(F.col("ResolutionDate").between(cfg.windows.test_start, cfg.windows.test_end))
    matched = matched_candidates(fact, segments, dims, cfg, by, min_obs, scenario_count)
    return backtest_from_matched(matched, dims, timing, by)


def backtest_from_matched(
    matched: DataFrame, dims: DataFrame, timing: bool = False, by: tuple[str, ...] = ()
) -> DataFrame:
    """Backtest rows from candidates that already carry their finest matches."""
    test = _describe_fee_segment(matched.filter(F.col("DatasetType") == "Test"), dims)
    describe = ["SegmentKey", "GranularityLevel", "CategoriesDropped", "StatusName", *NAME_COLUMNS, "SegmentLabel"]
    return outcome_errors(test, [*by, "OpportunityID", *describe], timing)


def outcome_errors(test: DataFrame, keep: list[str], timing: bool = False) -> DataFrame:
    """One row per matched Test deal and outcome that has a prediction and an actual: both, the errors and ``keep``."""
    win_pred = _est("WinPct").cast("decimal(10,6)").cast("decimal(18,6)")
    win_actual = F.when(F.col("SoldDate").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("decimal(18,6)")
    parts = [
        ("WinPct", win_pred, win_actual),
        ("NetFees", _est("NetFees"), F.col("NetFees").cast("decimal(18,6)")),
        ("MarginPct", _est("MarginPct"), F.col("MarginPct").cast("decimal(18,6)")),
    ]
    if timing:
        parts += [(o, _est(o), F.col(o).cast("decimal(18,6)")) for o in TIMING_OUTCOMES]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("OutcomeName"),
                pred.cast("decimal(18,6)").alias("PredictedValue"),
                actual.alias("ActualValue"),
                _level(name).alias("OutcomeLevel"),
            )
            for name, pred, actual in parts
        ]
    )
    long = test.select(*keep, F.inline(rows))
    long = long.filter(F.col("PredictedValue").isNotNull() & F.col("ActualValue").isNotNull())
    return long.select("*", *error_columns(F.col("PredictedValue"), F.col("ActualValue")))


def backtest(fact: DataFrame, segments: DataFrame, dims: DataFrame, cfg: BuildConfig) -> DataFrame:
    """The test-results table: win, fees and margin for every Test deal."""
    rows = backtest_rows(fact, segments, dims, cfg)
    return rows.select(*[f.name for f in TEST_RESULTS.fields])


def backtest_timing(fact: DataFrame, segments: DataFrame, dims: DataFrame, cfg: BuildConfig) -> DataFrame:
    """Backtest of the three duration outcomes, each described by its own segment level."""
    rows = backtest_rows(fact, segments, dims, cfg, timing=True)
    rows = rows.filter(F.col("OutcomeName").isin(*TIMING_OUTCOMES))
    return rows.select(
        "OpportunityID",
        "OutcomeName",
        "PredictedValue",
        "ActualValue",
        "Error",
        "SquaredError",
        "PercentageError",
        F.col("OutcomeLevel").alias("GranularityLevel"),
    )
