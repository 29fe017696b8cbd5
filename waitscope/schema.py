"""Column names and schemas for raw releases, revisions and the fact table."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AUTHORITY = "health_authority"
HOSPITAL = "hospital_name"
PROCEDURE = "procedure_group"
P50 = "percentile_comp_50th"
P90 = "percentile_comp_90th"
YEAR = "fiscal_year_start"
PERIOD = "period_sort_key"

# Hospital names are not unique across authorities, so a composite key is required.
HOSPITAL_KEY = (AUTHORITY, HOSPITAL)
SERIES = (AUTHORITY, HOSPITAL, PROCEDURE)
LABELS = ("fiscal_year", "quarter", *SERIES)
COUNTS = ("waiting", "completed")
PERCENTILES = (P50, P90)
MEASURES = (*COUNTS, *PERCENTILES)
RAW_COLUMNS = (*LABELS, *MEASURES)
RELEASE_HEADERS = tuple(name.upper() for name in RAW_COLUMNS)

# Time dimension columns of the fact table. These are never null.
PERIOD_COLUMNS = (
    "fiscal_year",
    YEAR,
    "quarter",
    "quarter_number",
    PERIOD,
    "covid_flag",
    "provisional_flag",
)

RAW_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_COLUMNS])

REVISION_SCHEMA = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("issued_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("change_type", StringType()),
        *RAW_SCHEMA,
    ]
)

FACT_SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in LABELS),
        *(StructField(name, LongType()) for name in COUNTS),
        *(StructField(name, DoubleType()) for name in PERCENTILES),
        StructField("percentile_suppressed", BooleanType()),
        StructField("anomalous_percentile", BooleanType()),
        StructField(YEAR, IntegerType()),
        StructField("quarter_number", IntegerType()),
        StructField(PERIOD, IntegerType()),
        StructField("covid_flag", BooleanType()),
        StructField("provisional_flag", BooleanType()),
    ]
)
FACT_COLUMNS = tuple(FACT_SCHEMA.names)
