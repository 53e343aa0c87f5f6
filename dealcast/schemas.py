"""Declared schemas of the inputs and outputs. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

from dealcast.config import KEY_COLUMNS, NAME_COLUMNS

MONEY = T.DecimalType(18, 2)
RATIO = T.DecimalType(10, 6)
ESTIMATE = T.DecimalType(18, 6)
WIDE = T.DecimalType(38, 6)

RAW_FIELDS = (
    ("OpportunityID", T.StringType()),
    ("ServiceLine", T.StringType()),
    ("ClientType", T.StringType()),
    ("Industry", T.StringType()),
    ("NewVsExisting", T.StringType()),
    ("LeadSource", T.StringType()),
    ("CreatedDate", T.DateType()),
    ("SoldDate", T.DateType()),
    ("ClosedLostDate", T.DateType()),
    ("StartDate", T.DateType()),
    ("Pct50CompleteDate", T.DateType()),
    ("Pct100CompleteDate", T.DateType()),
    ("NetFees", MONEY),
    ("MarginPct", RATIO),
)
RAW_COLUMNS = tuple(name for name, _ in RAW_FIELDS)
DATE_COLUMNS = (
    "CreatedDate",
    "SoldDate",
    "ClosedLostDate",
    "StartDate",
    "Pct50CompleteDate",
    "Pct100CompleteDate",
)


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One CRM extract as the build consumes it: the 14 raw fields and the arrival time.
STAGING = _struct(RAW_FIELDS + (("LoadTimestamp", T.TimestampType()),))
# The raw extract table, which also records which extract carried each row.
EXTRACTS = _struct(RAW_FIELDS + (("LoadTimestamp", T.TimestampType()), ("LoadBatch", T.LongType())))

DIM_MEMBERS = _struct(
    (
        ("Dimension", T.StringType()),
        ("MemberKey", T.LongType()),
        ("MemberName", T.StringType()),
        ("Description", T.StringType()),
    )
)

LOAD_BATCHES = _struct(
    (
        ("LoadBatch", T.LongType()),
        ("ExtractDate", T.DateType()),
        ("LoadedAt", T.TimestampType()),
        ("SourceFile", T.StringType()),
    )
)

BUILD_LOG = _struct(
    (
        ("RunKey", T.LongType()),
        ("RunTimestamp", T.TimestampType()),
        ("MinJobsPerSegment", T.IntegerType()),
        ("TrainingStart", T.DateType()),
        ("TrainingEnd", T.DateType()),
        ("TestStart", T.DateType()),
        ("TestEnd", T.DateType()),
        ("RowsProcessed", T.LongType()),
        ("SegmentsBuilt", T.LongType()),
        ("JobResultsWritten", T.LongType()),
        ("Status", T.StringType()),
        ("StatusMessage", T.StringType()),
    )
)

FACT = _struct(
    (("OpportunityID", T.StringType()),)
    + tuple((k, T.LongType()) for k in KEY_COLUMNS)
    + (("StatusKey", T.LongType()),)
    + tuple((c, T.DateType()) for c in DATE_COLUMNS)
    + (
        ("ResolutionDate", T.DateType()),
        ("NetFees", MONEY),
        ("MarginPct", RATIO),
        ("MarginDollars", MONEY),
        ("DaysSellToStart", T.IntegerType()),
        ("DaysStartTo50Pct", T.IntegerType()),
        ("DaysStartTo100Pct", T.IntegerType()),
        ("LoadTimestamp", T.TimestampType()),
    )
)
FACT_COLUMNS = tuple(f.name for f in FACT.fields)

FLAG_COLUMNS = tuple(f"Cat{i}Dropped" for i in range(1, 6))

SEGMENTS = _struct(
    (
        ("SegmentKey", T.LongType()),
        ("OutcomeName", T.StringType()),
        ("StatusKey", T.LongType()),
        ("GranularityLevel", T.IntegerType()),
    )
    + tuple((k, T.LongType()) for k in KEY_COLUMNS)
    + (("OutcomeEstimate", ESTIMATE), ("ObservationCount", T.LongType()))
    + tuple((f, T.BooleanType()) for f in FLAG_COLUMNS)
)

JOB_RESULTS = _struct(
    (
        ("OpportunityID", T.StringType()),
        ("SegmentKey", T.LongType()),
        ("EstimatedWinPct", RATIO),
        ("EstimatedNetFees", MONEY),
        ("EstimatedMarginPct", RATIO),
        ("EstimatedMarginDollars", MONEY),
        ("EstimatedSellDate", T.DateType()),
        ("EstimatedStartDate", T.DateType()),
        ("EstimatedPct50Date", T.DateType()),
        ("EstimatedPct100Date", T.DateType()),
        ("DatasetType", T.StringType()),
    )
)

MONTHLY = _struct(
    (
        ("PeriodMonth", T.DateType()),
        ("EstimatedJobCount", T.LongType()),
        ("EstimatedNetFees", MONEY),
        ("EstimatedMarginDollars", MONEY),
        ("MedianPct50Date", T.DateType()),
        ("MedianPct100Date", T.DateType()),
    )
)

TRAINING_SUMMARY = _struct(
    (
        ("SegmentKey", T.LongType()),
        ("OutcomeName", T.StringType()),
        ("StatusName", T.StringType()),
        ("GranularityLevel", T.IntegerType()),
    )
    + tuple((n, T.StringType()) for n in NAME_COLUMNS)
    + (
        ("OutcomeEstimate", ESTIMATE),
        ("ObservationCount", T.LongType()),
        ("CategoriesDropped", T.IntegerType()),
    )
    + tuple((f, T.BooleanType()) for f in FLAG_COLUMNS)
    + (("SegmentLabel", T.StringType()), ("DroppedCategoriesLabel", T.StringType()))
)

TEST_RESULTS = _struct(
    (
        ("OpportunityID", T.StringType()),
        ("SegmentKey", T.LongType()),
        ("OutcomeName", T.StringType()),
        ("PredictedValue", ESTIMATE),
        ("ActualValue", ESTIMATE),
        ("Error", ESTIMATE),
        ("AbsoluteError", ESTIMATE),
        ("SquaredError", WIDE),
        ("PercentageError", ESTIMATE),
        ("GranularityLevel", T.IntegerType()),
        ("CategoriesDropped", T.IntegerType()),
        ("StatusName", T.StringType()),
    )
    + tuple((n, T.StringType()) for n in NAME_COLUMNS)
    + (("SegmentLabel", T.StringType()),)
)

RUN_LOG = _struct(
    (
        ("RunKey", T.LongType()),
        ("RunTimestamp", T.TimestampType()),
        ("MinJobsPerSegment", T.IntegerType()),
        ("TrainingStart", T.DateType()),
        ("TrainingEnd", T.DateType()),
        ("TestStart", T.DateType()),
        ("TestEnd", T.DateType()),
        ("RowsProcessed", T.LongType()),
        ("SegmentsBuilt", T.LongType()),
        ("JobResultsWritten", T.LongType()),
        ("Status", T.StringType()),
        ("StatusMessage", T.StringType()),
    )
)

# Output tables of a build, by the name they are published under.
OUTPUT_TABLES = {
    "fact": FACT,
    "segments": SEGMENTS,
    "job_results": JOB_RESULTS,
    "monthly": MONTHLY,
    "training_summary": TRAINING_SUMMARY,
    "test_results": TEST_RESULTS,
}
