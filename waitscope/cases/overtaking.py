"""Measure how often hospitals treat cases out of listing (FIFO) order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.cases.registry import finished_cases, urgency
from waitscope.operators.nesting import count_nesting
from waitscope.schema import SERIES

_QUEUE_KEYS = (*SERIES, "urgency")


def queue_overtaking(cases: DataFrame) -> DataFrame:
    """Count out-of-order pairs of completed cases and overtaken patients per queue.

    One case overtakes another if it was listed later and closed earlier, so its wait interval is
    strictly contained in the other's. Counts are exact, but the pairs are never materialised.
    """
    interval_cols = F.col("listed_on").alias("start"), F.col("closed_on").alias("end")
    intervals = finished_cases(cases, *SERIES, urgency(), *interval_cols)
    case_count = F.col("span_count")
    pair_count = F.col("nested_pairs")
    return count_nesting(intervals, _QUEUE_KEYS, "case_id").select(
        *_QUEUE_KEYS,
        case_count.alias("case_count"),
        pair_count.alias("overtaking_pairs"),
        F.col("enclosing_spans").alias("overtaken_cases"),
        F.try_divide(pair_count, case_count * (case_count - 1.0) / 2).alias(
            "overtaking_rate"
        ),
    )
