"""Output tables: declared schemas, creation, schema evolution and reader-friendly layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Defaults for columns added to tables written before the columns existed.
COLUMN_DEFAULTS = {
    "DatasetType": "Current",
    "GranularityLevel": 0,
    "Cat1Dropped": False,
    "Cat2Dropped": False,
    "Cat3Dropped": False,
    "Cat4Dropped": False,
    "Cat5Dropped": False,
}

# Column order used to lay out each published table for its readers. Many deals have no
# date yet; their ids split them over several files.
CLUSTER_COLUMNS = {
    "monthly": ("PeriodMonth",),
    "job_results": ("DatasetType", "EstimatedStartDate", "OpportunityID"),
    "segments": ("OutcomeName", "StatusKey", "GranularityLevel", "ServiceLineKey", "ClientTypeKey"),
    "training_summary": ("OutcomeName", "GranularityLevel"),
    "test_results": ("OutcomeName",),
    "fact": ("ResolutionDate", "OpportunityID"),
}


def evolve_schema(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Add the columns of ``schema`` that ``df`` lacks, filled with their defaults.

    Columns ``df`` already has are kept unchanged, so applying it twice
    changes nothing. The result has ``schema``'s column order.
    """
    defaults = dict(COLUMN_DEFAULTS, **(defaults or {}))
    out = df
    for f in schema.fields:
        if f.name not in df.columns:
            out = out.withColumn(f.name, F.lit(defaults.get(f.name)).cast(f.dataType))
    return out.select(*[f.name for f in schema.fields])


def rewrite_evolved(spark: SparkSession, path: str, schema: T.StructType, new_path: str) -> DataFrame:
    """Store the table at ``path`` anew at ``new_path`` with all columns of ``schema``, and return its rows.

    Readers of the old table are not disturbed while the new one is written.
    """
    evolve_schema(spark.read.parquet(path), schema).write.mode("errorifexists").parquet(new_path)
    return spark.read.schema(schema).parquet(new_path)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path`` (its commit marker exists)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def create_tables(spark: SparkSession, root: str, schemas: dict[str, T.StructType]) -> DataFrame:
    """Create each missing table under ``root`` empty with its schema; leave existing ones alone.

    Returns one row per table with whether it was created now.
    """
    rows = []
    for name, schema in schemas.items():
        path = f"{root.rstrip('/')}/{name}"
        existed = table_exists(spark, path)
        if not existed:
            empty_table(spark, schema).write.mode("ignore").parquet(path)
        rows.append((name, not existed))
    return spark.createDataFrame(rows, "TableName string, Created boolean")


def cluster_table(df: DataFrame, columns: tuple[str, ...], files: int | None = None, in_place: bool = False) -> DataFrame:
    """Range-partition and sort ``df`` by ``columns`` so readers can skip row groups.

    A linear sort order stands in for a space-filling curve; ``files`` bounds
    the number of output files (by default Spark joins small partitions). With ``in_place``
    rows stay in their partitions and each file is sorted: readers then skip pages of every
    file by its column index, and no row is shuffled.
    """
    if in_place:
        return df.sortWithinPartitions(*columns)
    ranges = df.repartitionByRange(files, *columns) if files else df.repartitionByRange(*columns)
    return ranges.sortWithinPartitions(*columns)
