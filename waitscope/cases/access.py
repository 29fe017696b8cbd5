"""Age-standardised surgery rates by health authority."""

from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.cases.registry import finished_cases
from waitscope.functions.fiscal import MAX_YEARS, fiscal_year_of_date
from waitscope.functions.measures import count_where, sum_or_zero
from waitscope.operators.joins import null_safe_join, with_group_aggregates
from waitscope.operators.selection import filter_not_null
from waitscope.schema import AUTHORITY, YEAR

# Age bands used by the population estimates. Ages above MAX_AGE are data entry errors.
MAX_AGE = 120
AGE_BANDS = {
    "0-19": (0, 19),
    "20-44": (20, 44),
    "45-64": (45, 64),
    "65+": (65, MAX_AGE),
}


def age_standardised_rates(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Compute crude and age-standardised surgeries per 100,000 residents by authority and year.

    The standard population is that year's total across all authorities. Rates are null unless the
    authority has residents in every age band.
    """
    keys = (AUTHORITY, YEAR)
    bands = range(len(AGE_BANDS))
    age = F.col("age_years")

    valid_cases = filter_not_null(cases, AUTHORITY).filter(age.between(0, MAX_AGE))
    surgeries = (
        finished_cases(
            valid_cases,
            AUTHORITY,
            fiscal_year_of_date(F.col("closed_on")).alias(YEAR),
            age,
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("case_count"),
            *(
                count_where(age.between(*bounds)).alias(f"cases_{band}")
                for band, bounds in enumerate(AGE_BANDS.values())
            ),
        )
    )
    residents = population.groupBy(*keys).agg(
        *(
            sum_or_zero(F.when(F.col("age_band") == label, F.col("residents"))).alias(
                f"own_{band}"
            )
            for band, label in enumerate(AGE_BANDS)
        )
    )
    standard_aggs = (F.sum(f"own_{band}").alias(f"standard_{band}") for band in bands)
    with_standard = with_group_aggregates(
        residents, (YEAR,), *standard_aggs, max_groups=MAX_YEARS
    )

    band_populations = [F.col(f"own_{band}") for band in bands]
    standard_total = reduce(add, (F.col(f"standard_{band}") for band in bands))
    expected_cases = reduce(
        add, (F.expr(f"cases_{b} / own_{b} * standard_{b}") for b in bands)
    )
    has_population = reduce(
        and_, (size > 0 for size in (*band_populations, standard_total))
    )
    return null_safe_join(surgeries, with_standard, keys, "left").select(
        *keys,
        "case_count",
        F.when(
            has_population,
            F.col("case_count") * 100_000.0 / reduce(add, band_populations),
        ).alias("crude_per_100k"),
        F.when(has_population, expected_cases * 100_000.0 / standard_total).alias(
            "standardised_per_100k"
        ),
    )
