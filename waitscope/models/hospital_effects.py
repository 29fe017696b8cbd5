"""Estimate hospital fixed effects on wait times, controlling for procedure and quarter.

The model is ln(P50) = hospital effect + cell effect, where a cell is a (procedure, quarter) pair,
fitted by least squares weighted by completions. Given the cell effects, a hospital's effect is its
mean residual. The solver therefore only iterates on the small set of cells, while the large table
of hospital-cell edges stays partitioned by hospital and is not shuffled again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitscope.functions.measures import sum_columns
from waitscope.operators.checkpoints import checkpoint, checkpoint_with_metrics
from waitscope.operators.joins import broadcast_if_small, with_group_aggregates
from waitscope.operators.selection import filter_not_null, filter_named_procedures
from waitscope.schema import HOSPITAL_KEY, P50, PERIOD, PROCEDURE
from waitscope.settings import DEFAULTS, Settings

_CELL_KEY = [PROCEDURE, PERIOD]
_LINKS_PER_TASK = 2_000_000

# A hospital has at most one edge per cell, which bounds the window partition size.
_HOSPITAL_WINDOW_SQL = f"(PARTITION BY {', '.join(HOSPITAL_KEY)})"

# Per-cell conjugate gradient state. The preconditioned residual (``probe`` = residual / weight) is
# the cell's mean error.
_SOLVER_STATE_COLUMNS = ("weight", "residual", "effect", "direction", "response")


def hospital_wait_effects(
    fact: DataFrame, settings: Settings = DEFAULTS, tolerance: float = 1e-11
) -> DataFrame:
    """Estimate each hospital's ``wait_factor``: 1.2 means 20% longer than peers for the same work.

    Only hospitals connected through shared cells are comparable, so factors are centred within each
    connected component. The fit converges when no cell's mean error exceeds ``tolerance``.
    """
    edges, metrics = checkpoint_with_metrics(
        filter_not_null(filter_named_procedures(fact, settings), *HOSPITAL_KEY)
        .filter((F.col(P50) > 0) & (F.col("completed") > 0))
        .groupBy(*HOSPITAL_KEY, *_CELL_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("completed").alias("completed"),
            _weighted_mean(f"ln({P50})").alias("log_wait"),
        ),
        links=F.count("*"),
    )
    # Spark doesn't coalesce a cached table's partitions, and each adds overhead to every iteration.
    num_partitions = max(
        metrics["links"] // _LINKS_PER_TASK,
        fact.sparkSession.sparkContext.defaultParallelism,
    )
    edges = (
        edges.repartition(num_partitions, *HOSPITAL_KEY)
        .sortWithinPartitions(*HOSPITAL_KEY)
        .persist()
    )
    try:
        cells, cell_count = _solve_cell_effects(edges, tolerance)
        hospitals = checkpoint(
            edges.join(broadcast_if_small(cells, cell_count), _CELL_KEY)
            .groupBy(*HOSPITAL_KEY)
            .agg(
                *sum_columns("row_count", "completed"),
                _weighted_mean("log_wait - effect").alias("effect"),
                F.min("linked_set").alias("linked_set"),
            )
        )
    finally:
        edges.unpersist()

    mean_effect = _weighted_mean("effect").alias("centre")
    return with_group_aggregates(
        hospitals, ["linked_set"], mean_effect, max_groups=cell_count
    ).selectExpr(
        *HOSPITAL_KEY,
        "row_count",
        "completed AS total_completed",
        "exp(effect - centre) AS wait_factor",
    )


def _solve_cell_effects(edges: DataFrame, tolerance: float) -> tuple[DataFrame, int]:
    """Return each cell's ``effect`` and connected component (``linked_set``), and the cell count.

    Uses the conjugate gradient variant of Chronopoulos and Gear (1989): each iteration needs one
    matrix-vector product and one reduction, which is a single pass over the edges. The same pass
    propagates the minimum cell ID through each connected component.
    """
    cells, counts = checkpoint_with_metrics(
        edges.withColumn("excess", _weighted_hospital_deviation("log_wait"))
        .groupBy(*_CELL_KEY)
        .agg(F.sum("completed").alias("weight"), F.sum("excess").alias("residual"))
        .withColumns({name: F.lit(0.0) for name in ("effect", "direction", "response")})
        .withColumn("linked_set", F.monotonically_increasing_id()),
        cells=F.count("*"),
    )
    metric_exprs = {
        "norm": F.expr("sum(residual / weight * residual)"),
        "curvature": F.expr("sum(residual / weight * product)"),
        "unfitted": F.count_if(F.expr("abs(residual / weight)") > tolerance),
        "unsettled": F.count_if("unsettled"),
    }
    previous_norm = step_size = None
    while True:
        cells, metrics = checkpoint_with_metrics(
            _with_matrix_vector_product(cells, counts["cells"], edges), **metric_exprs
        )
        norm = metrics["norm"]
        curvature = metrics["curvature"]
        beta = 0.0
        if previous_norm is not None:
            beta = norm / previous_norm
            curvature -= beta * norm / step_size
        # Non-positive curvature means only rounding error remains, so no step can improve the fit.
        if metrics["unfitted"] and curvature > 0:
            previous_norm, step_size = norm, norm / curvature
            cells = _apply_conjugate_gradient_step(cells, beta, step_size)
        elif not metrics["unsettled"]:
            return cells.select(*_CELL_KEY, "effect", "linked_set"), counts["cells"]


def _with_matrix_vector_product(
    cells: DataFrame, cell_count: int, edges: DataFrame
) -> DataFrame:
    """Multiply the preconditioned residuals by the normal matrix and propagate component IDs."""
    preconditioned = cells.selectExpr(
        *_CELL_KEY, "residual / weight AS probe", "linked_set"
    )
    contributions = edges.join(
        broadcast_if_small(preconditioned, cell_count), _CELL_KEY
    ).select(
        *_CELL_KEY,
        _weighted_hospital_deviation("probe").alias("product"),
        F.expr(f"min(linked_set) OVER {_HOSPITAL_WINDOW_SQL} AS linked_set"),
    )
    return (
        cells.selectExpr(*_CELL_KEY, *_SOLVER_STATE_COLUMNS, "linked_set")
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy(*_CELL_KEY)
        .agg(
            *sum_columns(*_SOLVER_STATE_COLUMNS, "product"),
            F.expr("min(linked_set) < max(linked_set) AS unsettled"),
            F.min("linked_set").alias("linked_set"),
        )
    )


def _apply_conjugate_gradient_step(
    cells: DataFrame, beta: float, step_size: float
) -> DataFrame:
    """Update the search direction, effects and residuals. ``beta`` scales the last direction."""
    direction = F.expr("residual / weight") + F.col("direction") * beta
    direction_product = F.col("product") + F.col("response") * beta
    return cells.withColumns(
        {
            "direction": direction,
            "response": direction_product,
            "effect": F.col("effect") + direction * step_size,
            "residual": F.col("residual") - direction_product * step_size,
        }
    )


def _weighted_hospital_deviation(value: str) -> Column:
    """Return the deviation of ``value`` from the hospital's weighted mean, times completions."""
    mean = f"sum({value} * completed) OVER {_HOSPITAL_WINDOW_SQL} / sum(completed) OVER {_HOSPITAL_WINDOW_SQL}"
    return F.expr(f"completed * ({value} - {mean})")


def _weighted_mean(value: str) -> Column:
    return F.expr(f"sum(({value}) * completed) / sum(completed)")
