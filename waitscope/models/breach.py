"""Predict which procedures and authorities will miss a wait target, one quarter ahead."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waitscope.analyses.compliance import compliance_all_procedures
from waitscope.functions.fiscal import period_to_quarter_index, quarter_of_index
from waitscope.functions.measures import count_where
from waitscope.operators.checkpoints import checkpoint_with_metrics
from waitscope.operators.selection import filter_not_null
from waitscope.schema import AUTHORITY, PERIOD, PROCEDURE
from waitscope.settings import DEFAULTS, Settings

_KEYS = (PROCEDURE, AUTHORITY)


def predict_target_breach(
    fact: DataFrame, first_period: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the breach probability and outcome for each rated quarter from ``first_period`` on.

    Trains a logistic regression on the quarters before ``first_period``, using features with no
    lookahead. Falls back to the trailing breach rate if the training set is missing either class.
    """
    is_train = F.col(PERIOD) < first_period
    breached = F.col("breached")
    examples, class_counts = checkpoint_with_metrics(
        _build_examples(fact, settings),
        breaches=count_where(is_train & breached),
        passes=count_where(is_train & ~breached),
    )
    probability = F.col("breach_rate")
    if class_counts["breaches"] and class_counts["passes"]:
        probability = _fit_probability_expr(examples.filter(is_train))
    return examples.filter(~is_train).select(
        *_KEYS,
        PERIOD,
        probability.alias("breach_probability"),
        "breached_before",
        "breached",
    )


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit the regression and return it as an expression, so that scoring needs no model object."""
    labelled = train_df.select(
        array_to_vector("features").alias("features"),
        F.col("breached").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(labelled)
    terms = (
        F.col("features")[i] * float(w)
        for i, w in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_examples(fact: DataFrame, settings: Settings) -> DataFrame:
    """Build the label and ``features`` for each rated quarter whose previous quarter is rated."""

    def log_ratio(wait_col: str, target_days: int) -> Column:
        return F.log(F.greatest(wait_col, F.lit(1.0)) / target_days)

    # The margin is the larger of the P50 and P90 log wait-to-target ratios; above 0 is a breach.
    margin = F.greatest(
        log_ratio("weighted_avg_p50", settings.p50_target_days),
        log_ratio("weighted_avg_p90", settings.p90_target_days),
    )
    quarters = (
        filter_not_null(
            compliance_all_procedures(fact, settings), AUTHORITY, "fully_compliant"
        )
        .groupBy(*_KEYS, PERIOD)
        .agg(
            F.max(~F.col("fully_compliant")).alias("breached"),
            F.max(margin).alias("margin"),
            F.log1p(F.abs(F.sum("total_completed"))).alias("log_volume"),
            F.max("covid_flag").cast("double").alias("disrupted"),
        )
        .withColumn("index", period_to_quarter_index(F.col(PERIOD)))
    )

    breach_rate = F.avg(F.col("breached").cast("double")).over(_trailing_window(8))
    avg_margin = F.avg("margin").over(_trailing_window(4))
    avg_log_volume = F.avg("log_volume").over(_trailing_window(4))
    fiscal_quarter = quarter_of_index(F.col("index"))
    features = F.array(
        *(
            F.avg(name).over(_trailing_window(n))
            for name in ("margin", "disrupted")
            for n in (1, 4, 8)
        ),
        breach_rate,
        avg_log_volume,
        # Interaction term: waits vary less at high volume, so the mean margin is more predictive.
        avg_log_volume * avg_margin,
        *((fiscal_quarter == quarter).cast("double") for quarter in (2, 3, 4)),
    )
    return quarters.select(
        *_KEYS,
        PERIOD,
        "breached",
        F.max("breached").over(_trailing_window(1)).alias("breached_before"),
        breach_rate.alias("breach_rate"),
        features.alias("features"),
    ).filter("breached_before IS NOT NULL")


def _trailing_window(num_quarters: int) -> WindowSpec:
    return Window.partitionBy(*_KEYS).orderBy("index").rangeBetween(-num_quarters, -1)
