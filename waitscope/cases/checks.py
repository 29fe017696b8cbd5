"""Data quality checks for registry issues that the case analyses would silently ignore."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.cases.access import MAX_AGE
from waitscope.cases.registry import urgency
from waitscope.functions.measures import count_where
from waitscope.schema import HOSPITAL_KEY, PROCEDURE
from waitscope.settings import DEFAULTS, Settings


def registry_faults(
    cases: DataFrame, settings: Settings = DEFAULTS, stale_days: int = 1095
) -> DataFrame:
    """Count each hospital's cases and failures per data quality check, so it can correct them.

    A case still open after ``stale_days`` is more likely an unclosed record than a waiting patient,
    and inflates every count of long waiters.
    """
    days_listed = F.datediff(F.lit(settings.extract_date), "listed_on")
    failure_conditions = {
        "repeated": F.col("count") > 1,
        "no_patient": F.col("patient_id").isNull(),
        "no_age": F.col("age_years").isNull(),
        "no_procedure": F.col(PROCEDURE).isNull(),
        "no_listing_date": F.col("listed_on").isNull(),
        "closed_before_listed": F.col("closed_on") < F.col("listed_on"),
        "half_closed": F.col("closed_on").isNull() != F.col("outcome").isNull(),
        "stale": F.col("closed_on").isNull() & (days_listed > stale_days),
        "impossible_age": ~F.col("age_years").between(0, MAX_AGE),
        "unknown_urgency": urgency() == "unknown",
    }
    return (
        cases.groupBy(*cases.columns)
        .count()
        .groupBy(*HOSPITAL_KEY)
        .agg(
            F.count("*").alias("case_count"),
            *(
                count_where(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )
