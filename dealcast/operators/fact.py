"""The opportunity fact: the replay of accepted CRM extracts, conformed and derived.

Replaying extracts in LoadBatch order, each replacing the rows of its ids and
inserting new ones, leaves every id with the row of the last accepted extract
that carried it. So the replay is one aggregate, ``max_by(column, LoadBatch)``
per id; no loop over extracts and no self-join is needed. Categories are conformed
first, so short keys move instead of texts. An accepted extract repeats a deal only
in identical rows, which make no difference to its latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealcast.config import KEY_COLUMNS, STATUS_LOST, STATUS_OPEN, STATUS_SOLD, STATUS_STARTED
from dealcast.functions.columns import days_between, derive_status, margin_dollars, resolution_date
from dealcast.operators.dimensions import conform_keys, packed_keys
from dealcast.operators.extracts import accepted_rows, distinct_rows, rows_of_accepted
from dealcast.schemas import FACT_COLUMNS, RAW_COLUMNS

STATUS_NAMES = {
    STATUS_OPEN: "Open Opportunity",
    STATUS_LOST: "Lost",
    STATUS_SOLD: "Sold/Not Started",
    STATUS_STARTED: "Started",
}


# What the fact keeps of a conformed extract row; all else is derived from it. These
# columns have a fixed width, so Spark aggregates them by hash, without sorting.
KEPT_COLUMNS = (
    *KEY_COLUMNS, "CreatedDate", "SoldDate", "ClosedLostDate", "StartDate", "Pct50CompleteDate", "Pct100CompleteDate",
    "NetFees", "MarginPct", "LoadTimestamp",
)


def conformed_rows(rows: DataFrame, dims: DataFrame, lenient: bool = False) -> DataFrame:
    """Extract rows with keys for their category texts, dealt out by deal."""
    return conform_keys(rows, dims, lenient).select("OpportunityID", "LoadBatch", *KEPT_COLUMNS).repartition("OpportunityID")


def latest_versions(rows: DataFrame, dims: DataFrame, lenient: bool = False, through: tuple[int, ...] = ()) -> DataFrame:
    """One conformed row per OpportunityID: its row in the highest LoadBatch of ``rows``.

    With ``through``, one such row for each of these extracts that the deal had reached, with
    the extract as ``ThroughBatch``. Rows are repeated for them only after the shuffle.
    """
    packed, unpacked = packed_keys(dims)
    others = [c for c in KEPT_COLUMNS if c not in KEY_COLUMNS]
    moved = conform_keys(rows, dims, lenient).select("OpportunityID", "LoadBatch", *[key.alias(name) for name, key in packed.items()], *others)
    dealt, by = moved.repartition("OpportunityID"), ["OpportunityID"]
    if through:
        reached = F.filter(F.array(*[F.lit(b).cast("bigint") for b in sorted(set(through))]), lambda b: b >= F.col("LoadBatch"))
        dealt, by = dealt.select("*", F.explode(reached).alias("ThroughBatch")), ["OpportunityID", "ThroughBatch"]
    latest = dealt.groupBy(*by).agg(*[F.max_by(c, "LoadBatch").alias(c) for c in (*packed, *others)])
    return latest.select(*by, *[key.alias(name) for name, key in unpacked.items()], *others)


def derive_columns(conformed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add status, resolution date, margin and durations to conformed rows.

    ``keep`` names extra columns carried through (scenario columns).
    """
    return (
        conformed.withColumns({
            "StatusKey": derive_status(),
            "ResolutionDate": resolution_date(),
            "MarginDollars": margin_dollars(F.col("NetFees"), F.col("MarginPct")),
            "DaysSellToStart": days_between(F.col("SoldDate"), F.col("StartDate")),
            "DaysStartTo50Pct": days_between(F.col("StartDate"), F.col("Pct50CompleteDate")),
            "DaysStartTo100Pct": days_between(F.col("StartDate"), F.col("Pct100CompleteDate")),
        })
        .select(*keep, *FACT_COLUMNS)
    )


def derive_fact(
    rows: DataFrame, dims: DataFrame, lenient: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Fact rows of extract rows, one for each, with the columns in ``keep``."""
    return derive_columns(conform_keys(rows, dims, lenient), keep)


def build_fact(
    extracts: DataFrame,
    dims: DataFrame,
    through_batch: int | None = None,
    lenient: bool = False,
) -> DataFrame:
    """The fact after replaying every accepted extract up to ``through_batch``."""
    return derive_columns(latest_versions(rows_of_accepted(extracts, through_batch), dims, lenient))


def fact_snapshots(extracts: DataFrame, dims: DataFrame, through: tuple[int, ...]) -> DataFrame:
    """The fact as ``build_fact`` gives it through each extract in ``through``, told apart by ``ThroughBatch``.

    Extracts are checked and their rows dealt out by deal once for all snapshots.
    """
    rows = rows_of_accepted(extracts, max(through))
    return derive_columns(latest_versions(rows, dims, through=through), keep=("ThroughBatch",))


def upsert(target: DataFrame, source: DataFrame, key: str = "OpportunityID") -> DataFrame:
    """Replace target rows whose key is in ``source`` and insert the rest; delete nothing."""
    return target.join(source.select(key), key, "left_anti").unionByName(source)


def merge_extract(target: DataFrame, source_rows: DataFrame, dims: DataFrame, path: str) -> DataFrame:
    """Merge an extract's distinct rows into the fact ``target`` and return the one-row outcome.

    The merged fact is stored as a new table at ``path``. A refused merge stores
    nothing, so ``target`` stays the fact.
    """
    report = merge_report(target, source_rows)
    outcome = report.first()
    if outcome["Status"] == "Success":
        upsert(target, derive_fact(source_rows, dims)).write.mode("errorifexists").parquet(path)
    return target.sparkSession.createDataFrame([outcome], report.schema)


def merge_report(target: DataFrame, source_rows: DataFrame) -> DataFrame:
    """The one-row outcome of merging an extract's distinct rows into ``target``.

    The merge is refused (Status Error, RowsProcessed 0) when the source still
    repeats an id. One full outer join of ids gives every count in one pass.
    """
    src = source_rows.groupBy("OpportunityID").agg(F.count(F.lit(1)).alias("n"))
    tgt = target.select("OpportunityID").withColumn("t", F.lit(1))
    both = src.join(tgt, "OpportunityID", "full_outer")
    agg = both.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count_if(F.col("n") > 1).alias("repeated"),
        F.count_if(F.col("n").isNotNull() & F.col("t").isNull()).alias("inserted"),
        F.count_if(F.col("n").isNotNull() & F.col("t").isNotNull()).alias("updated"),
        F.count_if(F.col("t").isNotNull()).alias("target_rows"),
    )
    ok = F.col("repeated") == 0
    return agg.select(
        F.when(ok, F.lit("Success")).otherwise(F.lit("Error")).alias("Status"),
        F.when(ok, F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("RowsProcessed"),
        F.when(ok, F.col("inserted")).otherwise(F.lit(0)).cast("bigint").alias("Inserted"),
        F.when(ok, F.col("updated")).otherwise(F.lit(0)).cast("bigint").alias("Updated"),
        F.when(ok, F.col("target_rows") + F.col("inserted"))
        .otherwise(F.col("target_rows"))
        .cast("bigint")
        .alias("FactRows"),
    )


def extract_rows(extracts: DataFrame, batch: int) -> DataFrame:
    """Distinct rows of one extract."""
    return distinct_rows(extracts.filter(F.col("LoadBatch") == F.lit(batch)))


def deal_versions(extracts: DataFrame) -> DataFrame:
    """Accepted rows with the extract of the same deal's previous accepted row.

    The window is per OpportunityID; an accepted extract carries an id at most
    once, so a window holds at most one row per extract.
    """
    rows = accepted_rows(extracts)
    w = Window.partitionBy("OpportunityID").orderBy("LoadBatch")
    return rows.withColumn("_prev_state", F.lag(F.struct(*RAW_COLUMNS[1:])).over(w)).withColumn(
        "_state", F.struct(*RAW_COLUMNS[1:])
    )


def deal_change_history(extracts: DataFrame) -> DataFrame:
    """One versioned row per distinct state of each deal with its validity bounds.

    A state is the 14 raw fields; an extract that repeats the previous state
    adds nothing. ValidTo is the extract of the next change.
    """
    v = deal_versions(extracts)
    changes = v.filter(F.col("_prev_state").isNull() | (F.col("_state") != F.col("_prev_state")))
    w = Window.partitionBy("OpportunityID").orderBy("LoadBatch")
    return changes.select(
        "OpportunityID",
        F.col("LoadBatch").alias("ValidFrom"),
        F.lead("LoadBatch").over(w).alias("ValidTo"),
        "SoldDate",
        "StartDate",
        "NetFees",
    )


def status_transitions(extracts: DataFrame, dims: DataFrame) -> DataFrame:
    """Deals moving between statuses from one accepted extract to the next.

    For each accepted extract B after the first, every deal in the fact through
    B counts once under (status through B-1, or New, -> status through B).
    Deals carried by B come from a per-deal window over its accepted rows.
    Deals not carried by B keep their status; they are counted with a
    difference array over extract numbers (+1 after a version, -1 at the deal's
    next version) summed per (status, extract), a table of at most
    statuses x extracts rows, so no deal is expanded over the extracts it skips.
    """
    rows = accepted_rows(extracts).select("OpportunityID", "LoadBatch", derive_status().alias("s"))
    w = Window.partitionBy("OpportunityID").orderBy("LoadBatch")
    v = rows.withColumn("prev_s", F.lag("s").over(w)).withColumn("next_b", F.lead("LoadBatch").over(w))
    carried = v.groupBy("LoadBatch", F.col("prev_s").alias("f"), F.col("s").alias("t")).agg(
        F.count(F.lit(1)).alias("Deals")
    )
    deltas = (
        v.select(
            "s",
            F.explode(
                F.array(
                    F.struct((F.col("LoadBatch") + 1).alias("pos"), F.lit(1).alias("d")),
                    F.struct(F.col("next_b").alias("pos"), F.lit(-1).alias("d")),
                )
            ).alias("e"),
        )
        .select("s", "e.pos", "e.d")
        .filter(F.col("pos").isNotNull())
        .groupBy("s", "pos")
        .agg(F.sum("d").alias("d"))
    )
    batches = rows.groupBy("LoadBatch").agg(F.lit(1).alias("_one")).select("LoadBatch")
    span = batches.agg(F.min("LoadBatch").alias("lo"), F.max("LoadBatch").alias("hi"))
    grid = span.select(
        F.explode(F.sequence("lo", "hi")).alias("pos"),
    ).select("pos", F.explode(F.array(*[F.lit(k).cast("bigint") for k in STATUS_NAMES])).alias("s"))
    held = (
        grid.join(deltas, ["s", "pos"], "left")
        .withColumn(
            "Deals",
            F.sum(F.coalesce("d", F.lit(0))).over(
                Window.partitionBy("s").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .select(F.col("pos").alias("LoadBatch"), F.col("s").alias("f"), F.col("s").alias("t"), "Deals")
    )
    first = batches.agg(F.min("LoadBatch").alias("first"))
    both = carried.unionByName(held).join(F.broadcast(batches), "LoadBatch", "left_semi")
    both = both.join(F.broadcast(first), F.col("LoadBatch") > F.col("first"), "left_semi")
    names = dims.filter(F.col("Dimension") == F.lit("Status")).select(
        F.col("MemberKey").alias("k"), F.col("MemberName").alias("n")
    )
    fn = F.broadcast(names.select(F.col("k").alias("f"), F.col("n").alias("FromStatus")))
    tn = F.broadcast(names.select(F.col("k").alias("t"), F.col("n").alias("ToStatus")))
    out = (
        both.groupBy("LoadBatch", "f", "t")
        .agg(F.sum("Deals").alias("Deals"))
        .filter(F.col("Deals") > 0)
        .join(fn, "f", "left")
        .join(tn, "t", "left")
    )
    return out.select(
        "LoadBatch",
        F.when(F.col("f").isNull(), F.lit("New")).otherwise(F.col("FromStatus")).alias("FromStatus"),
        "ToStatus",
        F.col("Deals").cast("bigint"),
    )


# DuckDB statement of the fact at the default parameters, over tables
# registered under their input names; an independent check of the plan above.
FACT_CTES = """
staged AS (SELECT DISTINCT * FROM opp_staging),
accepted AS (
  SELECT LoadBatch FROM staged GROUP BY LoadBatch
  HAVING count(*) = count(DISTINCT OpportunityID)
),
latest AS (
  SELECT * FROM staged WHERE LoadBatch IN (SELECT LoadBatch FROM accepted)
  QUALIFY row_number() OVER (PARTITION BY OpportunityID ORDER BY LoadBatch DESC) = 1
),
unknown_key AS (
  SELECT Dimension, MemberKey FROM dim_members WHERE MemberName = 'Unknown'
),
fact AS (
  SELECT l.OpportunityID,
    coalesce((SELECT min(MemberKey) FROM dim_members m WHERE m.Dimension = 'ServiceLine' AND m.MemberName = l.ServiceLine),
             (SELECT MemberKey FROM unknown_key WHERE Dimension = 'ServiceLine')) AS ServiceLineKey,
    coalesce((SELECT min(MemberKey) FROM dim_members m WHERE m.Dimension = 'ClientType' AND m.MemberName = l.ClientType),
             (SELECT MemberKey FROM unknown_key WHERE Dimension = 'ClientType')) AS ClientTypeKey,
    coalesce((SELECT min(MemberKey) FROM dim_members m WHERE m.Dimension = 'Industry' AND m.MemberName = l.Industry),
             (SELECT MemberKey FROM unknown_key WHERE Dimension = 'Industry')) AS IndustryKey,
    coalesce((SELECT min(MemberKey) FROM dim_members m WHERE m.Dimension = 'NewVsExisting' AND m.MemberName = l.NewVsExisting),
             (SELECT MemberKey FROM unknown_key WHERE Dimension = 'NewVsExisting')) AS NewVsExistingKey,
    coalesce((SELECT min(MemberKey) FROM dim_members m WHERE m.Dimension = 'LeadSource' AND m.MemberName = l.LeadSource),
             (SELECT MemberKey FROM unknown_key WHERE Dimension = 'LeadSource')) AS LeadSourceKey,
    CAST(CASE WHEN StartDate IS NOT NULL THEN 4 WHEN SoldDate IS NOT NULL THEN 3
              WHEN ClosedLostDate IS NOT NULL THEN 2 ELSE 1 END AS BIGINT) AS StatusKey,
    CreatedDate, SoldDate, ClosedLostDate, StartDate, Pct50CompleteDate, Pct100CompleteDate,
    coalesce(SoldDate, ClosedLostDate) AS ResolutionDate,
    NetFees, MarginPct,
    CAST(round(NetFees * MarginPct, 2) AS DECIMAL(18,2)) AS MarginDollars,
    CAST(date_diff('day', SoldDate, StartDate) AS INTEGER) AS DaysSellToStart,
    CAST(date_diff('day', StartDate, Pct50CompleteDate) AS INTEGER) AS DaysStartTo50Pct,
    CAST(date_diff('day', StartDate, Pct100CompleteDate) AS INTEGER) AS DaysStartTo100Pct,
    LoadTimestamp
  FROM latest l
)
"""

BUILD_FACT_SQL = "WITH " + FACT_CTES + "SELECT * FROM fact"

# DuckDB statement of the deal change history: versions of accepted extracts
# (identical rows once), kept where the 13 raw fields besides the id changed.
DEAL_CHANGE_HISTORY_SQL = """
WITH staged AS (SELECT DISTINCT * FROM opp_staging),
accepted AS (
  SELECT LoadBatch FROM staged GROUP BY LoadBatch HAVING count(*) = count(DISTINCT OpportunityID)
),
versions AS (
  SELECT *, row(ServiceLine, ClientType, Industry, NewVsExisting, LeadSource, CreatedDate, SoldDate, ClosedLostDate,
                StartDate, Pct50CompleteDate, Pct100CompleteDate, NetFees, MarginPct) AS state
  FROM staged WHERE LoadBatch IN (SELECT LoadBatch FROM accepted)
),
compared AS (
  SELECT *, lag(state) OVER (PARTITION BY OpportunityID ORDER BY LoadBatch) AS previous FROM versions
),
changes AS (SELECT * FROM compared WHERE previous IS NULL OR previous IS DISTINCT FROM state)
SELECT OpportunityID, LoadBatch AS ValidFrom,
       lead(LoadBatch) OVER (PARTITION BY OpportunityID ORDER BY LoadBatch) AS ValidTo,
       SoldDate, StartDate, NetFees
FROM changes
"""

# DuckDB statement of merging extract 10 into the fact of extracts 1 to 9.
UPSERT_EXTRACT_SQL = "WITH " + FACT_CTES.replace(
    "SELECT DISTINCT * FROM opp_staging)", "SELECT DISTINCT * FROM opp_staging WHERE LoadBatch < 10)", 1
).rstrip() + """,
source AS (
  SELECT OpportunityID, count(*) AS n
  FROM (SELECT DISTINCT * FROM opp_staging WHERE LoadBatch = 10) GROUP BY OpportunityID
),
counts AS (
  SELECT coalesce(sum(n), 0) AS rows_in, count(*) FILTER (WHERE n > 1) AS repeated,
         count(*) FILTER (WHERE OpportunityID NOT IN (SELECT OpportunityID FROM fact)) AS inserted,
         count(*) FILTER (WHERE OpportunityID IN (SELECT OpportunityID FROM fact)) AS updated
  FROM source
)
SELECT CASE WHEN repeated = 0 THEN 'Success' ELSE 'Error' END AS Status,
       CAST(CASE WHEN repeated = 0 THEN rows_in ELSE 0 END AS BIGINT) AS RowsProcessed,
       CAST(CASE WHEN repeated = 0 THEN inserted ELSE 0 END AS BIGINT) AS Inserted,
       CAST(CASE WHEN repeated = 0 THEN updated ELSE 0 END AS BIGINT) AS Updated,
       CAST((SELECT count(*) FROM fact) + CASE WHEN repeated = 0 THEN inserted ELSE 0 END AS BIGINT) AS FactRows
FROM counts
"""

# DuckDB statement of the status transitions, brute force: every deal in the
# fact through each accepted extract B after the first, with its status through
# B-1 (or New) and through B.
STATUS_TRANSITIONS_SQL = """
WITH staged AS (SELECT DISTINCT * FROM opp_staging),
accepted AS (
  SELECT LoadBatch FROM staged GROUP BY LoadBatch HAVING count(*) = count(DISTINCT OpportunityID)
),
versions AS (
  SELECT OpportunityID, LoadBatch,
         CAST(CASE WHEN StartDate IS NOT NULL THEN 4 WHEN SoldDate IS NOT NULL THEN 3
                   WHEN ClosedLostDate IS NOT NULL THEN 2 ELSE 1 END AS BIGINT) AS s
  FROM staged WHERE LoadBatch IN (SELECT LoadBatch FROM accepted)
),
origins AS (SELECT LoadBatch AS b FROM accepted WHERE LoadBatch > (SELECT min(LoadBatch) FROM accepted)),
pairs AS (
  SELECT o.b, v.OpportunityID, arg_max(v.s, v.LoadBatch) AS to_s,
         arg_max(v.s, v.LoadBatch) FILTER (WHERE v.LoadBatch < o.b) AS from_s
  FROM origins o JOIN versions v ON v.LoadBatch <= o.b
  GROUP BY o.b, v.OpportunityID
),
names AS (SELECT DISTINCT MemberKey, MemberName FROM dim_members WHERE Dimension = 'Status')
SELECT p.b AS LoadBatch, coalesce(f.MemberName, 'New') AS FromStatus, t.MemberName AS ToStatus,
       CAST(count(*) AS BIGINT) AS Deals
FROM pairs p
LEFT JOIN names f ON f.MemberKey = p.from_s
LEFT JOIN names t ON t.MemberKey = p.to_s
GROUP BY p.b, coalesce(f.MemberName, 'New'), t.MemberName
"""
