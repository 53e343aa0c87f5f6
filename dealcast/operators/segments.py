"""Training split and the segment model.

The model is the mean and count of each outcome at every prefix of the
category hierarchy: one scan adds up the training rows of equal keys, and one
``rollup`` adds up these sums for every prefix. Its size is
bounded by the dimension sizes, not by the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.config import (
    ALL_STATUSES,
    HIERARCHY,
    KEY_COLUMNS,
    OUTCOME_TAGS,
    OUTCOMES,
    OWN_STATUS_OUTCOMES,
    SELL_OUTCOME,
    STATUS_OPEN,
    Windows,
)
from dealcast.functions.columns import mean_half_up
from dealcast.operators.dimensions import dimension_info
from dealcast.operators.fact import FACT_CTES
from dealcast.schemas import FLAG_COLUMNS

LEVELS = tuple(range(len(HIERARCHY) + 1))
# Every outcome the trainer knows, in the order used to number segment keys.
KNOWN_OUTCOMES = OUTCOMES + (SELL_OUTCOME,)
TAGS = dict(OUTCOME_TAGS, **{SELL_OUTCOME: (STATUS_OPEN,)})


# Per-row window bounds, used when each row carries its own scenario's windows.
WINDOW_BOUND_COLUMNS = ("TrainingStart", "TrainingEnd", "TestStart", "TestEnd")


def _bounds(windows: Windows | None) -> list[Column]:
    if windows is None:
        return [F.col(c) for c in WINDOW_BOUND_COLUMNS]
    return [F.lit(windows.training_start), F.lit(windows.training_end), F.lit(windows.test_start), F.lit(windows.test_end)]


def training_set(fact: DataFrame, windows: Windows | None) -> DataFrame:
    """Fact rows resolved inside the training window, both ends inclusive.

    With ``windows`` None the bounds are read from each row's window columns.
    """
    ts, te, _, _ = _bounds(windows)
    return fact.filter(F.col("ResolutionDate").between(ts, te))


def scoring_candidates(fact: DataFrame, windows: Windows | None) -> DataFrame:
    """Fact rows outside training (or unresolved), tagged Test or Current."""
    r = F.col("ResolutionDate")
    ts, te, ss, se = _bounds(windows)
    in_train = r.between(ts, te)
    in_test = r.between(ss, se)
    return fact.filter(r.isNull() | ~in_train).withColumn(
        "DatasetType", F.when(in_test, F.lit("Test")).otherwise(F.lit("Current"))
    )


@dataclass(frozen=True)
class Outcome:
    """An outcome: its value, the decimal scale of that value, and its status tags."""

    name: str
    value: Column
    scale: int
    tags: tuple[int, ...]


def outcome_specs(names: tuple[str, ...]) -> list[Outcome]:
    """Value expressions of the named outcomes over fact rows."""
    values = {
        "WinPct": (F.when(F.col("SoldDate").isNotNull(), F.lit(1)).otherwise(F.lit(0)), 0),
        "NetFees": (F.col("NetFees"), 2),
        "MarginPct": (F.col("MarginPct"), 6),
        "DaysSellToStart": (F.col("DaysSellToStart"), 0),
        "DaysStartTo50Pct": (F.col("DaysStartTo50Pct"), 0),
        "DaysStartTo100Pct": (F.col("DaysStartTo100Pct"), 0),
        SELL_OUTCOME: (F.datediff("SoldDate", "CreatedDate"), 0),
    }
    return [Outcome(n, values[n][0], values[n][1], TAGS[n]) for n in names]


def key_widths(dims: DataFrame) -> dict[str, int]:
    """Bits needed for each dimension's keys."""
    found = dimension_info(dims).max_key
    return {d: max(found.get(d, 1), 1).bit_length() for d in HIERARCHY + ("Status",)}


def match_key(widths: dict[str, int], status: Column, keys: list[Column | None]) -> Column:
    """Status and the five keys packed into one long; a dropped (NULL or None) key packs as 0.

    Member keys start at 1, so the zero pattern fixes the level and a record
    masked to level L packs exactly like the level-L segment it matches.
    """
    key = status.cast("bigint")
    for col, d in zip(keys, HIERARCHY):
        part = F.lit(0).cast("bigint") if col is None else F.coalesce(col.cast("bigint"), F.lit(0).cast("bigint"))
        key = F.shiftleft(key, widths[d]) + part
    return key


def segment_key(widths: dict[str, int], outcome: Column, status: Column, keys: list[Column]) -> Column:
    """A deterministic unique segment key: outcome, status and keys packed into bits.

    A dropped key packs as 0; member keys start at 1, so the level is implied.
    """
    total = 3 + widths["Status"] + sum(widths[d] for d in HIERARCHY)
    if total > 62:
        raise ValueError("dimension keys are too wide to pack into a segment key")
    idx = F.lit(0)
    for i, name in enumerate(KNOWN_OUTCOMES):
        idx = F.when(outcome == F.lit(name), F.lit(i + 1)).otherwise(idx)
    key = idx.cast("bigint")
    parts = [(status, widths["Status"])] + [(k, widths[d]) for k, d in zip(keys, HIERARCHY)]
    for col, bits in parts:
        key = F.shiftleft(key, bits) + F.coalesce(col.cast("bigint"), F.lit(0).cast("bigint"))
    return key


def fit_segments(
    train: DataFrame,
    dims: DataFrame,
    outcomes: tuple[str, ...] = OUTCOMES,
    by: tuple[str, ...] = (),
    scenarios: DataFrame | None = None,
) -> DataFrame:
    """Mean and count of every outcome at every hierarchy prefix, tagged by status.

    Levels 0-4 keep a group only when the outcome has an observation there;
    level 5 always has its row, with count 0 and a NULL mean on empty input.
    To guarantee that row, one empty observation (every outcome NULL, keys
    NULL) joins the rollup input: it adds nothing to any count, and the groups
    it alone forms at levels 0-4 have no observation and are dropped.

    ``by`` names scenario columns (an origin, say) that every grouping keeps,
    so several models are fitted in the same scan; ``scenarios`` then lists
    the scenario values, each of which gets its level-5 row.
    """
    specs = outcome_specs(outcomes)
    # Whole numbers are added up as longs, much faster than as wide decimals.
    cols = [F.col(c) for c in by] + [F.col(k) for k in KEY_COLUMNS] + [
        o.value.cast(f"decimal(38,{o.scale})" if o.scale else "bigint").alias(f"_v{i}") for i, o in enumerate(specs)
    ]
    rows = train.select(*cols)
    observed = scenarios.select(*by) if by else train.sparkSession.range(1)
    empty = observed.select(*by, *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns if c not in by])
    sums, counts = [f"_s{i}" for i in range(len(specs))], [f"_n{i}" for i in range(len(specs))]
    # Rows of equal keys are added up first, so only these few sums are repeated for each level.
    rows = rows.unionByName(empty).groupBy(*by, *KEY_COLUMNS).agg(
        *[F.sum(f"_v{i}").alias(s) for i, s in enumerate(sums)], *[F.count(f"_v{i}").alias(n) for i, n in enumerate(counts)]
    )
    aggs = [F.sum(c).alias(c) for c in sums + counts]
    level = F.bit_count(F.grouping_id()).cast("int").alias("GranularityLevel")
    if by:
        sets = [[*by, *KEY_COLUMNS[: len(KEY_COLUMNS) - lv]] for lv in LEVELS]
        cube = rows.groupingSets(sets, *by, *KEY_COLUMNS).agg(*aggs, level)
    else:
        cube = rows.rollup(*KEY_COLUMNS).agg(*aggs, level)
    long = cube.select(
        *by,
        *KEY_COLUMNS,
        "GranularityLevel",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(o.name).alias("OutcomeName"),
                        mean_half_up(F.col(f"_s{i}"), F.col(f"_n{i}"), o.scale).alias("OutcomeEstimate"),
                        F.col(f"_n{i}").cast("bigint").alias("ObservationCount"),
                        F.array(*[F.lit(t).cast("bigint") for t in o.tags]).alias("_tags"),
                    )
                    for i, o in enumerate(specs)
                ]
            )
        ),
    ).filter((F.col("ObservationCount") > 0) | (F.col("GranularityLevel") == len(HIERARCHY)))
    tagged = long.select("*", F.explode("_tags").alias("StatusKey")).drop("_tags")
    widths = key_widths(dims)
    flags = [
        (F.col("GranularityLevel") >= F.lit(len(HIERARCHY) + 1 - i)).alias(FLAG_COLUMNS[i - 1])
        for i in range(1, len(HIERARCHY) + 1)
    ]
    return tagged.select(
        *by,
        segment_key(widths, F.col("OutcomeName"), F.col("StatusKey"), [F.col(k) for k in KEY_COLUMNS]).alias(
            "SegmentKey"
        ),
        "OutcomeName",
        "StatusKey",
        "GranularityLevel",
        *KEY_COLUMNS,
        F.col("OutcomeEstimate").cast("decimal(18,6)").alias("OutcomeEstimate"),
        "ObservationCount",
        *flags,
    )


def model_row_bound(dims: DataFrame) -> int:
    """Upper bound on segment rows per status from the dimension sizes alone.

    Level k can hold at most the product of the first 5-k dimension sizes.
    """
    sizes = dimension_info(dims).members
    total, prod = 1, 1
    for d in HIERARCHY:
        prod *= max(sizes.get(d, 1), 1)
        total += prod
    return total


def wide_model(
    segments: DataFrame,
    outcomes: tuple[str, ...],
    min_obs: int | Column,
    widths: dict[str, int],
    global_fallback: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """One row per (scenario, match key) with one qualifying-match struct per outcome.

    The match key packs status and the five keys (see ``match_key``).

    Own-status outcomes (fees, margin) take the segment row tagged with that
    status; the other outcomes take their single tag's row for every status.
    A struct is NULL unless the segment has at least ``min_obs`` observations
    (with ``global_fallback``, a level-5 segment qualifies with one).
    """
    s = segments.filter(F.col("OutcomeName").isin(*outcomes))
    own = F.col("OutcomeName").isin(*OWN_STATUS_OUTCOMES)
    s = s.withColumn(
        "StatusKey",
        F.when(own, F.array(F.col("StatusKey"))).otherwise(
            F.array(*[F.lit(k).cast("bigint") for k in ALL_STATUSES])
        ),
    ).withColumn("StatusKey", F.explode("StatusKey"))
    threshold = min_obs if isinstance(min_obs, Column) else F.lit(min_obs)
    qualifies = F.col("ObservationCount") >= threshold
    if global_fallback:
        qualifies = qualifies | (
            (F.col("GranularityLevel") == F.lit(len(HIERARCHY))) & (F.col("ObservationCount") >= 1)
        )
    s = s.filter(qualifies)
    match = F.struct(
        F.col("GranularityLevel").alias("level"),
        F.col("OutcomeEstimate").alias("est"),
        F.col("ObservationCount").alias("n"),
        F.col("SegmentKey").alias("key"),
    )
    mk = match_key(widths, F.col("StatusKey"), [F.col(k) for k in KEY_COLUMNS])
    return (
        s.select(*by, mk.alias("_mk"), "OutcomeName", match.alias("m"))
        .groupBy(*by, "_mk")
        .pivot("OutcomeName", list(outcomes))
        .agg(F.first("m"))
    )


# DuckDB statements at the default parameters (as_of 2026-11-15): training
# 2024-10-31 to 2026-03-31, test 2026-04-30 to 2026-09-30. Means are exact
# integer arithmetic on millionths, rounded half-up.
WINDOW_CTES = """
train AS (SELECT * FROM fact WHERE ResolutionDate BETWEEN DATE '2024-10-31' AND DATE '2026-03-31'),
candidates AS (
  SELECT *, CASE WHEN ResolutionDate BETWEEN DATE '2026-04-30' AND DATE '2026-09-30'
                 THEN 'Test' ELSE 'Current' END AS DatasetType
  FROM fact
  WHERE ResolutionDate IS NULL OR ResolutionDate NOT BETWEEN DATE '2024-10-31' AND DATE '2026-03-31'
)
"""

SEGMENT_CTES = """
observations AS (
  SELECT ServiceLineKey AS k1, ClientTypeKey AS k2, IndustryKey AS k3, NewVsExistingKey AS k4,
         LeadSourceKey AS k5, o, v
  FROM train, LATERAL (VALUES
    ('WinPct', CAST(CASE WHEN SoldDate IS NOT NULL THEN 1000000 ELSE 0 END AS HUGEINT)),
    ('NetFees', CAST(CAST(NetFees AS DECIMAL(38,2)) * 1000000 AS HUGEINT)),
    ('MarginPct', CAST(CAST(MarginPct AS DECIMAL(38,6)) * 1000000 AS HUGEINT)),
    ('DaysSellToStart', CAST(DaysSellToStart AS HUGEINT) * 1000000),
    ('DaysStartTo50Pct', CAST(DaysStartTo50Pct AS HUGEINT) * 1000000),
    ('DaysStartTo100Pct', CAST(DaysStartTo100Pct AS HUGEINT) * 1000000)
  ) AS t(o, v)
  WHERE v IS NOT NULL
),
levels AS (SELECT * FROM (VALUES (0), (1), (2), (3), (4)) AS t(l)),
grouped AS (
  SELECT o, l,
         CASE WHEN l <= 4 THEN k1 END AS k1, CASE WHEN l <= 3 THEN k2 END AS k2,
         CASE WHEN l <= 2 THEN k3 END AS k3, CASE WHEN l <= 1 THEN k4 END AS k4,
         CASE WHEN l = 0 THEN k5 END AS k5,
         sum(v) AS s, count(*) AS n
  FROM observations, levels
  GROUP BY ALL
),
outcome_names AS (
  SELECT * FROM (VALUES ('WinPct'), ('NetFees'), ('MarginPct'), ('DaysSellToStart'),
                        ('DaysStartTo50Pct'), ('DaysStartTo100Pct')) AS t(o)
),
total AS (
  SELECT n.o, 5 AS l, NULL::BIGINT AS k1, NULL::BIGINT AS k2, NULL::BIGINT AS k3,
         NULL::BIGINT AS k4, NULL::BIGINT AS k5, sum(b.v) AS s, count(b.v) AS n
  FROM outcome_names n LEFT JOIN observations b ON b.o = n.o
  GROUP BY n.o
),
tags AS (
  SELECT * FROM (VALUES ('WinPct', 1), ('NetFees', 1), ('NetFees', 2), ('NetFees', 3), ('NetFees', 4),
                        ('MarginPct', 1), ('MarginPct', 2), ('MarginPct', 3), ('MarginPct', 4),
                        ('DaysSellToStart', 3), ('DaysStartTo50Pct', 4), ('DaysStartTo100Pct', 4)) AS t(o, st)
),
segments AS (
  SELECT g.o AS OutcomeName, CAST(t.st AS BIGINT) AS StatusKey, CAST(g.l AS INTEGER) AS GranularityLevel,
         g.k1 AS ServiceLineKey, g.k2 AS ClientTypeKey, g.k3 AS IndustryKey,
         g.k4 AS NewVsExistingKey, g.k5 AS LeadSourceKey,
         CAST(CAST(CASE WHEN g.n > 0 THEN sign(g.s) * ((2 * abs(g.s) + g.n) // (2 * g.n)) END
                   AS DECIMAL(30,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS OutcomeEstimate,
         CAST(g.n AS BIGINT) AS ObservationCount,
         g.l >= 5 AS Cat1Dropped, g.l >= 4 AS Cat2Dropped, g.l >= 3 AS Cat3Dropped,
         g.l >= 2 AS Cat4Dropped, g.l >= 1 AS Cat5Dropped
  FROM (SELECT * FROM grouped UNION ALL SELECT * FROM total) g JOIN tags t ON t.o = g.o
)
"""

TRAINING_SET_SQL = "WITH " + FACT_CTES.rstrip() + "," + WINDOW_CTES + "SELECT * FROM train"

SCORING_CANDIDATES_SQL = (
    "WITH " + FACT_CTES.rstrip() + "," + WINDOW_CTES
    + "SELECT OpportunityID, StatusKey, ResolutionDate, DatasetType FROM candidates"
)

FIT_SEGMENTS_SQL = (
    "WITH " + FACT_CTES.rstrip() + "," + WINDOW_CTES.rstrip() + "," + SEGMENT_CTES
    + "SELECT * FROM segments"
)
