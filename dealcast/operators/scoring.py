"""Scoring: give every non-training deal the finest qualifying segment per outcome.

A segment matches a record when each of its non-NULL keys equals the record's.
A ``key = k OR k IS NULL`` join would plan as a nested loop, so instead there
is one equi-join on status and the key prefix of each level. What a
record matches depends only on its status and keys, so this join runs over the
distinct combinations of them (few: the dimension sizes bound them), and the
finest match per outcome is a ``coalesce`` from level 0 to level 5. The records
then take their combination's matches in one broadcast join, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.config import (
    HIERARCHY,
    KEY_COLUMNS,
    OWN_STATUS_OUTCOMES,
    SELL_OUTCOME,
    STATUS_OPEN,
    STATUS_SOLD,
    STATUS_STARTED,
    BuildConfig,
)
from dealcast.operators.segments import (
    LEVELS,
    key_widths,
    match_key,
    model_row_bound,
    scoring_candidates,
    wide_model,
)
from dealcast.schemas import JOB_RESULTS

# Above this many model rows the per-level joins are left to the planner (AQE).
MAX_BROADCAST_SEGMENTS = 2_000_000


def match_column(outcome: str, level: int | None = None) -> str:
    return f"m_{outcome}" if level is None else f"m_{outcome}_{level}"


def model_outcomes(cfg: BuildConfig) -> tuple[str, ...]:
    return cfg.outcomes + ((SELL_OUTCOME,) if cfg.estimate_sell_date else ())


def combination(dims: DataFrame) -> Column:
    """A record's status and five keys packed into one long."""
    return match_key(key_widths(dims), F.col("StatusKey"), [F.col(k) for k in KEY_COLUMNS])


def _bounded(df: DataFrame, dims: DataFrame, scenario_count: int) -> DataFrame:
    """Broadcast ``df``, with at most a row per scenario, status and segment, if the dimension sizes allow."""
    return F.broadcast(df) if model_row_bound(dims) * 4 * scenario_count <= MAX_BROADCAST_SEGMENTS else df


def match_levels(
    records: DataFrame,
    segments: DataFrame,
    dims: DataFrame,
    outcomes: tuple[str, ...],
    min_obs: int | Column,
    global_fallback: bool = False,
    by: tuple[str, ...] = (),
    scenario_count: int = 1,
) -> DataFrame:
    """The distinct combinations in ``records``, with the qualifying matching segment (or NULL) per outcome and level.

    ``_combination`` packs status and keys; columns ``m_<outcome>_<level>`` are
    structs (level, est, n, key). Clearing the dropped keys of a combination gives
    its match key of each level; one equi-join on that key finds the matches of all levels. With
    ``by``, combinations match only segments of their own scenario.
    """
    widths = key_widths(dims)
    wide = wide_model(segments, outcomes, min_obs, widths, global_fallback, by)
    combinations = records.select(*by, combination(dims).alias("_combination")).distinct()
    keys = []
    for level in LEVELS:
        dropped = sum(widths[d] for d in HIERARCHY[len(HIERARCHY) - level :])
        keys.append(F.struct(F.lit(level).alias("_level"), F.shiftleft(F.shiftright("_combination", dropped), dropped).alias("_mk")))
    model = _bounded(wide.select(*by, "_mk", F.struct(*outcomes).alias("_match")), dims, scenario_count)
    found = combinations.select(*by, "_combination", F.inline(F.array(*keys))).join(model, [*by, "_mk"], "left")
    matches = found.groupBy(*by, "_combination").agg(F.map_from_entries(F.collect_list(F.struct("_level", "_match"))).alias("_by_level"))
    return matches.select(
        *by, "_combination", *[F.col("_by_level")[level][o].alias(match_column(o, level)) for level in LEVELS for o in outcomes]
    )


def with_matches(
    records: DataFrame, matches: DataFrame, dims: DataFrame, by: tuple[str, ...] = (), scenario_count: int = 1, how: str = "left"
) -> DataFrame:
    """``records`` with the columns that ``matches`` holds for their combination."""
    keys = ["_combination", *by]
    small = _bounded(matches, dims, scenario_count)
    return records.withColumn("_combination", combination(dims)).join(small, keys, how).drop("_combination")


def finest_matches(df: DataFrame, outcomes: tuple[str, ...]) -> DataFrame:
    """Collapse the per-level matches to the finest one per outcome (``m_<outcome>``)."""
    return df.withColumns(
        {match_column(o): F.coalesce(*[F.col(match_column(o, lv)) for lv in LEVELS]) for o in outcomes}
    )


def drop_levels(df: DataFrame, outcomes: tuple[str, ...]) -> DataFrame:
    return df.drop(*[match_column(o, lv) for o in outcomes for lv in LEVELS])


def matched_candidates(
    fact: DataFrame,
    segments: DataFrame,
    dims: DataFrame,
    cfg: BuildConfig,
    by: tuple[str, ...] = (),
    min_obs: int | Column | None = None,
    scenario_count: int = 1,
) -> DataFrame:
    """Scoring candidates with their finest qualifying match per outcome.

    With ``by``, ``fact`` carries one row per scenario and deal, with that
    scenario's window columns, and each scenario is scored by its own model.
    """
    outcomes = model_outcomes(cfg)
    cands = scoring_candidates(fact, None if by else cfg.windows)
    threshold = cfg.min_obs if min_obs is None else min_obs
    m = match_levels(cands, segments, dims, outcomes, threshold, cfg.global_fallback, by, scenario_count)
    return with_matches(cands, drop_levels(finest_matches(m, outcomes), outcomes), dims, by, scenario_count)


def _est(outcome: str) -> Column:
    return F.col(match_column(outcome)).getField("est")


def _days(value: Column) -> Column:
    # Lags truncate toward zero to whole days.
    return value.cast("int")


def fee_estimate() -> Column:
    """The fee of a matched candidate: its own where known, else that of its segment."""
    return F.coalesce(F.col("NetFees").cast("decimal(18,6)"), _est("NetFees"))


def job_estimates(scored: DataFrame, cfg: BuildConfig, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project matched candidates to the job-results columns and those in ``keep``, applying the gates.

    Win probability is given only to Open or Test rows; the start lag only to
    Sold/Not Started; the 50% and 100% lags only to Started. Fees and margin
    are the actual when known, else the estimate; margin dollars multiplies
    the two unrounded values and rounds to cents once.
    """
    status = F.col("StatusKey")
    win = F.when((status == STATUS_OPEN) | (F.col("DatasetType") == "Test"), _est("WinPct"))
    fees = fee_estimate()
    margin = F.coalesce(F.col("MarginPct").cast("decimal(18,6)"), _est("MarginPct"))
    start_lag = F.when(status == STATUS_SOLD, _est("DaysSellToStart"))
    half_lag = F.when(status == STATUS_STARTED, _est("DaysStartTo50Pct"))
    full_lag = F.when(status == STATUS_STARTED, _est("DaysStartTo100Pct"))
    if cfg.estimate_sell_date:
        sell = F.when(status == STATUS_OPEN, F.date_add("CreatedDate", _days(_est(SELL_OUTCOME))))
    else:
        sell = F.lit(None).cast("date")
    out = scored.select(
        "OpportunityID",
        F.col(match_column("NetFees")).getField("key").alias("SegmentKey"),
        win.cast("decimal(10,6)").alias("EstimatedWinPct"),
        fees.cast("decimal(18,2)").alias("EstimatedNetFees"),
        margin.cast("decimal(10,6)").alias("EstimatedMarginPct"),
        (fees * margin).cast("decimal(18,2)").alias("EstimatedMarginDollars"),
        sell.alias("EstimatedSellDate"),
        F.coalesce(F.col("StartDate"), F.date_add("SoldDate", _days(start_lag))).alias("EstimatedStartDate"),
        F.date_add("StartDate", _days(half_lag)).alias("EstimatedPct50Date"),
        F.date_add("StartDate", _days(full_lag)).alias("EstimatedPct100Date"),
        "DatasetType",
        *dict.fromkeys(("StatusKey", "Pct100CompleteDate", *keep)),
    )
    if cfg.live_pipeline:
        live = (
            (F.col("DatasetType") == "Test")
            | F.col("StatusKey").isin(STATUS_OPEN, STATUS_SOLD)
            | ((F.col("StatusKey") == STATUS_STARTED) & F.col("Pct100CompleteDate").isNull())
        )
        out = out.filter(live)
    return out.select(*[f.name for f in JOB_RESULTS.fields], *keep)


def sell_dates(matched: DataFrame, cfg: BuildConfig) -> DataFrame:
    """Estimated sell dates of open deals: CreatedDate plus the matched days to sale."""
    m = F.col(match_column(SELL_OUTCOME))
    return matched.filter(F.col("StatusKey") == STATUS_OPEN).select(
        "OpportunityID",
        F.date_add("CreatedDate", _days(m.getField("est"))).alias("EstimatedSellDate"),
        m.getField("level").alias("GranularityLevel"),
    )


def rank_matches(fact: DataFrame, segments: DataFrame, dims: DataFrame, cfg: BuildConfig) -> DataFrame:
    """Every qualifying segment matching each candidate per outcome, finest first.

    The per-level matches of one combination of status and keys are already side by
    side after the level joins, so ranking them numbers the non-NULL ones in level
    order. Each record then takes its combination's list: no window and no shuffle.
    """
    outcomes = model_outcomes(cfg)
    cands = scoring_candidates(fact, cfg.windows)
    m = match_levels(cands, segments, dims, outcomes, cfg.min_obs, cfg.global_fallback)

    def ranked(outcome: str) -> Column:
        found = F.filter(F.array(*[F.col(match_column(outcome, lv)) for lv in LEVELS]), lambda x: x.isNotNull())
        return F.transform(
            found,
            lambda x, i: F.struct(
                F.lit(outcome).alias("OutcomeName"),
                x["level"].alias("GranularityLevel"),
                (i + 1).cast("int").alias("MatchRank"),
                x["est"].alias("OutcomeEstimate"),
                x["n"].alias("ObservationCount"),
            ),
        )

    matches = m.select("_combination", F.concat(*map(ranked, outcomes)).alias("_matches"))
    deals = cands.select("OpportunityID", "StatusKey", *KEY_COLUMNS)
    return with_matches(deals, matches, dims, how="inner").select("OpportunityID", F.inline("_matches"))


def eligibility(cfg: BuildConfig) -> dict[str, Column]:
    """Per outcome, the rows that need its estimate.

    The gates decide win probability and the lags; fees and margin are needed
    only where the actual is missing.
    """
    status = F.col("StatusKey")
    gates = {
        "WinPct": (status == STATUS_OPEN) | (F.col("DatasetType") == "Test"),
        "NetFees": F.col("NetFees").isNull(),
        "MarginPct": F.col("MarginPct").isNull(),
        "DaysSellToStart": status == STATUS_SOLD,
        "DaysStartTo50Pct": status == STATUS_STARTED,
        "DaysStartTo100Pct": status == STATUS_STARTED,
    }
    if cfg.estimate_sell_date:
        gates[SELL_OUTCOME] = status == STATUS_OPEN
    return gates


def segment_support(matched: DataFrame, cfg: BuildConfig) -> DataFrame:
    """Observations and level behind each estimate that a scored deal needs; null where no segment qualifies."""
    gates = eligibility(cfg)
    each = F.array(
        *[
            F.struct(
                F.lit(o).alias("OutcomeName"),
                F.coalesce(gates[o], F.lit(False)).alias("needed"),
                F.col(match_column(o)).getField("n").alias("ObservationCount"),
                F.col(match_column(o)).getField("level").alias("GranularityLevel"),
            )
            for o in model_outcomes(cfg)
        ]
    )
    rows = matched.select("OpportunityID", "DatasetType", F.inline(each)).where("needed")
    return rows.select("OpportunityID", "OutcomeName", "DatasetType", "ObservationCount", "GranularityLevel")


def coverage_from_matched(matched: DataFrame, cfg: BuildConfig) -> DataFrame:
    """Per outcome: rows the gates allow, and those left without a qualifying segment.

    Fees and margin are not gated, so every row is eligible, but only rows
    lacking the actual count as uncovered. RunStatus is Warning on every row
    when any outcome is uncovered.
    """
    gates = eligibility(cfg)
    aggs = []
    for o in model_outcomes(cfg):
        elig = F.lit(True) if o in OWN_STATUS_OUTCOMES else gates[o]
        unc = gates[o] & F.col(match_column(o)).isNull()
        aggs.append(
            F.struct(
                F.lit(o).alias("OutcomeName"),
                F.count_if(elig).cast("bigint").alias("Eligible"),
                F.count_if(unc).cast("bigint").alias("Uncovered"),
            )
        )
    per = matched.agg(F.array(*aggs).alias("a"))
    warn = F.exists("a", lambda x: x.getField("Uncovered") > 0)
    return per.select(
        F.inline("a"), F.when(warn, F.lit("Warning")).otherwise(F.lit("Success")).alias("RunStatus")
    )
