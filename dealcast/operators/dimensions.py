"""Dimension members: seeding, name-to-key conformance and key-to-name decoding."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.config import DROPPED_NAME, HIERARCHY, KEY_COLUMNS, NAME_COLUMNS, UNKNOWN_NAME

DIMENSIONS = HIERARCHY + ("Status",)

# Dimension tables are reference data; above this many rows they are joined
# with a shuffle instead of being broadcast.
MAX_BROADCAST_MEMBERS = 1_000_000


@dataclass(frozen=True)
class DimensionInfo:
    """Per-dimension facts the plans need: member count, largest key, Unknown key, smallest key."""

    members: dict[str, int]
    max_key: dict[str, int]
    unknown: dict[str, int]
    min_key: dict[str, int]

    @property
    def total(self) -> int:
        return sum(self.members.values())


_INFO: dict[int, tuple[DataFrame, DimensionInfo]] = {}


def dimension_info(dims: DataFrame) -> DimensionInfo:
    """Summarise the dimension table with one small aggregate (one row per dimension).

    The summary is remembered per DataFrame, so a plan that consults it
    several times runs the aggregate once.
    """
    hit = _INFO.get(id(dims))
    if hit is not None and hit[0] is dims:
        return hit[1]
    rows = (
        dims.groupBy("Dimension")
        .agg(
            F.count_distinct("MemberKey").alias("n"),
            F.max("MemberKey").alias("m"),
            F.min(F.when(F.col("MemberName") == F.lit(UNKNOWN_NAME), F.col("MemberKey"))).alias("u"),
            F.min("MemberKey").alias("least"),
        )
        .collect()
    )
    info = DimensionInfo(
        {r["Dimension"]: int(r["n"]) for r in rows},
        {r["Dimension"]: int(r["m"]) for r in rows},
        {r["Dimension"]: int(r["u"]) for r in rows if r["u"] is not None},
        {r["Dimension"]: int(r["least"]) for r in rows},
    )
    _INFO[id(dims)] = (dims, info)
    return info


def bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_MEMBERS, known_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    ``known_rows`` is an upper bound already established (say, from
    ``dimension_info``); without it the rows are counted, up to the limit.
    """
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def dims_bounded(df: DataFrame, dims: DataFrame) -> DataFrame:
    """Broadcast a table derived from ``dims`` with at most as many rows as ``dims``."""
    return bounded(df, known_rows=dimension_info(dims).total)


def unknown_keys(dims: DataFrame) -> dict[str, int]:
    """Key of the Unknown member of each category dimension."""
    found = dimension_info(dims).unknown
    missing = [d for d in HIERARCHY if d not in found]
    if missing:
        raise ValueError(f"dimension members lack an Unknown member for {missing}")
    return {d: found[d] for d in HIERARCHY}


def _normalise(text: Column, lenient: bool) -> Column:
    # Lenient matching ignores case and trailing spaces; leading spaces and tabs still count.
    return F.lower(F.rtrim(text)) if lenient else text


def conform_keys(df: DataFrame, dims: DataFrame, lenient: bool = False) -> DataFrame:
    """Replace the five category texts of ``df`` with their dimension keys.

    Each text is matched to a member name with a broadcast left join; NULL,
    empty or unmatched text takes the dimension's Unknown key.
    """
    unknown = unknown_keys(dims)
    names = dims.filter(F.col("Dimension").isin(*HIERARCHY)).select(
        "Dimension", _normalise(F.col("MemberName"), lenient).alias("match"), "MemberKey"
    )
    out = df
    for dim in HIERARCHY:
        lk = dims_bounded(
            names.filter(F.col("Dimension") == F.lit(dim))
            .groupBy("match")
            .agg(F.min("MemberKey").alias(f"_k_{dim}"))
            .withColumnRenamed("match", f"_m_{dim}"),
            dims,
        )
        out = out.join(lk, _normalise(out[dim], lenient) == lk[f"_m_{dim}"], "left")
    keys = {
        key_col: F.coalesce(F.col(f"_k_{dim}"), F.lit(unknown[dim]).cast("bigint"))
        for dim, key_col in zip(HIERARCHY, KEY_COLUMNS)
    }
    return out.withColumns(keys).drop(*[f"_m_{d}" for d in HIERARCHY], *[f"_k_{d}" for d in HIERARCHY])


def packed_keys(dims: DataFrame) -> tuple[dict[str, Column], dict[str, Column]]:
    """The five category keys packed into one long ``_keys``, and how each key is read back from it.

    One column takes less room in a shuffle than five. Keys that are negative or too wide to
    share a long stay as they are.
    """
    info = dimension_info(dims)
    bits = [info.max_key[d].bit_length() for d in HIERARCHY]
    if sum(bits) > 63 or min(info.min_key[d] for d in HIERARCHY) < 0:
        same = {k: F.col(k) for k in KEY_COLUMNS}
        return same, same
    packed, unpacked = F.lit(0).cast("bigint"), {}
    for i, (key, width) in enumerate(zip(KEY_COLUMNS, bits)):
        packed = F.shiftleft(packed, width) + F.col(key)
        unpacked[key] = F.shiftright("_keys", sum(bits[i + 1 :])).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))
    return {"_keys": packed}, unpacked


def conform_report(extracts: DataFrame, dims: DataFrame, lenient: bool = False) -> DataFrame:
    """One row per (Dimension, raw text) in the extracts with its key and row count."""
    texts = (
        extracts.select(*HIERARCHY)
        .unpivot([], list(HIERARCHY), "Dimension", "RawText")
        .groupBy("Dimension", "RawText")
        .agg(F.count(F.lit(1)).alias("RowCount"))
    )
    unknown = unknown_keys(dims)
    lookups = dims_bounded(
        dims.filter(F.col("Dimension").isin(*HIERARCHY))
        .select(
            F.col("Dimension").alias("_d"),
            _normalise(F.col("MemberName"), lenient).alias("_m"),
            "MemberKey",
        )
        .groupBy("_d", "_m")
        .agg(F.min("MemberKey").alias("MemberKey")),
        dims,
    )
    unknown_col = F.lit(None).cast("bigint")
    for dim, key in unknown.items():
        unknown_col = F.when(F.col("Dimension") == F.lit(dim), F.lit(key)).otherwise(unknown_col)
    joined = texts.join(
        lookups,
        (texts["Dimension"] == lookups["_d"]) & (_normalise(texts["RawText"], lenient) == lookups["_m"]),
        "left",
    )
    key = F.coalesce(F.col("MemberKey"), unknown_col)
    return joined.select(
        "Dimension",
        "RawText",
        key.alias("MemberKey"),
        (key == unknown_col).alias("IsUnknown"),
        F.col("RowCount").cast("bigint"),
    )


def decode_names(df: DataFrame, dims: DataFrame, status_col: str = "StatusKey") -> DataFrame:
    """Add StatusName and the five category names for the keys of ``df``.

    A NULL category key means the category was dropped and decodes to ``All``.
    """
    out = df
    small = dims_bounded(dims.select("Dimension", "MemberKey", "MemberName"), dims)
    for dim, key_col, name_col in zip(HIERARCHY + ("Status",), KEY_COLUMNS + (status_col,), NAME_COLUMNS + ("StatusName",)):
        lk = small.filter(F.col("Dimension") == F.lit(dim)).select(
            F.col("MemberKey").alias(f"_k_{dim}"), F.col("MemberName").alias(f"_n_{dim}")
        )
        out = out.join(lk, out[key_col] == lk[f"_k_{dim}"], "left")
        name = F.col(f"_n_{dim}")
        if dim != "Status":
            name = F.when(F.col(key_col).isNull(), F.lit(DROPPED_NAME)).otherwise(name)
        out = out.withColumn(name_col, name).drop(f"_k_{dim}", f"_n_{dim}")
    return out


def seed_dimensions(members: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Members of every dimension that has no stored row, plus stored rows unchanged.

    A dimension with stored rows keeps exactly those rows and gets nothing added.
    """
    members = members.select("Dimension", "MemberKey", "MemberName", "Description").dropDuplicates(
        ["Dimension", "MemberKey"]
    )
    if existing is None:
        return members
    existing = existing.select("Dimension", "MemberKey", "MemberName", "Description")
    filled = existing.select("Dimension").distinct()
    return existing.unionByName(members.join(F.broadcast(filled), "Dimension", "left_anti"))


# DuckDB statement stating what ``conform_report`` returns with exact matching,
# over the raw ``opp_staging`` and ``dim_members`` tables.
CONFORM_DIMENSIONS_SQL = """
WITH texts AS (
    SELECT 'ServiceLine' AS Dimension, ServiceLine AS RawText FROM opp_staging
    UNION ALL SELECT 'ClientType', ClientType FROM opp_staging
    UNION ALL SELECT 'Industry', Industry FROM opp_staging
    UNION ALL SELECT 'NewVsExisting', NewVsExisting FROM opp_staging
    UNION ALL SELECT 'LeadSource', LeadSource FROM opp_staging
), counted AS (
    SELECT Dimension, RawText, COUNT(*) AS n FROM texts GROUP BY Dimension, RawText
), members AS (
    SELECT DISTINCT Dimension, MemberKey, MemberName FROM dim_members
), unknown AS (
    SELECT Dimension, MIN(MemberKey) AS unknown_key FROM members WHERE MemberName = 'Unknown' GROUP BY Dimension
), matched AS (
    SELECT c.Dimension, c.RawText, c.n,
           (SELECT MIN(m.MemberKey) FROM members m
            WHERE m.Dimension = c.Dimension AND m.MemberName = c.RawText) AS key
    FROM counted c
)
SELECT m.Dimension, m.RawText, COALESCE(m.key, u.unknown_key) AS MemberKey,
       COALESCE(m.key, u.unknown_key) = u.unknown_key AS IsUnknown, CAST(m.n AS BIGINT) AS RowCount
FROM matched m JOIN unknown u USING (Dimension)
"""

# DuckDB statement of seeding into an empty store: every member once.
SEED_DIMENSIONS_SQL = "SELECT DISTINCT Dimension, MemberKey, MemberName, Description FROM dim_members"
