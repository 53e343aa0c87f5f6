"""Readers for the raw inputs: CRM extracts, dimension members, extract calendar, build log.

Each reader applies the declared schema, so Parquet footers are never used to
infer types, and Catalyst can push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast import schemas
from dealcast.schemas import RAW_COLUMNS

INPUT_SCHEMAS = {
    "opp_staging": schemas.EXTRACTS,
    "dim_members": schemas.DIM_MEMBERS,
    "load_batches": schemas.LOAD_BATCHES,
    "build_log": schemas.BUILD_LOG,
}


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def extracts(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "opp_staging")


def dim_members(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "dim_members")


def load_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "load_batches")


def build_log(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "build_log")


def load_staging(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    batch: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one CRM extract with the declared staging schema.

    ``source`` is a CSV or Parquet export. When it is the multi-extract table
    (it has a ``LoadBatch`` column), ``batch`` picks one extract; otherwise the
    file is one extract and ``LoadTimestamp`` is stamped with the load time when
    the export lacks it. Text is kept as read: no trimming or recasing.
    """
    reader = spark.read.options(**(options or {}))
    if fmt == "csv":
        reader = reader.option("header", "true")
    if batch is not None:
        df = reader.schema(schemas.EXTRACTS).format(fmt).load(source)
        df = df.filter(F.col("LoadBatch") == F.lit(batch))
    else:
        df = reader.schema(schemas.STAGING).format(fmt).load(source)
        df = df.withColumn("LoadTimestamp", F.coalesce("LoadTimestamp", F.current_timestamp()))
    return df.select(*RAW_COLUMNS, "LoadTimestamp")


def replace_table(df: DataFrame, path: str) -> str:
    """Store ``df`` as the table at ``path``; each write replaces the last."""
    df.write.mode("overwrite").parquet(path)
    return path


# DuckDB statement of loading extract 1 as the staging table, repeats included.
LOAD_STAGING_SQL = """
SELECT OpportunityID, ServiceLine, ClientType, Industry, NewVsExisting, LeadSource, CreatedDate, SoldDate,
       ClosedLostDate, StartDate, Pct50CompleteDate, Pct100CompleteDate, NetFees, MarginPct, LoadTimestamp
FROM opp_staging WHERE LoadBatch = 1
"""
