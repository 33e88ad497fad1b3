"""Sigma clipping: removing a group's extreme values again and again until none is left."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.operators.joins import null_safe_join
from costloom.sources.scratch import materialize, release


def trim_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_stddevs: float,
    margin: float,
) -> DataFrame:
    """Sigma-clip each group and return its ``rounds``, ``kept``, ``removed``, ``min``, ``max`` and ``avg``.

    Each iteration removes values further than ``num_stddevs`` population standard deviations plus ``margin``
    from the mean of the remaining values. ``rounds`` counts the iterations that removed at least one value.

    A group's remaining values always form an interval, so each iteration is a single aggregation over the
    distinct values of the unconverged groups, regardless of group size.
    """
    if num_stddevs < 1 or margin <= 0:
        raise ValueError(
            "with less than one deviation, or no margin, a group could lose all its values"
        )
    value_counts = materialize(
        df.groupBy(*keys, expr(f"{value_col} AS value")).agg(expr("count(*) AS copies"))
    )
    active_bounds = initial_bounds = materialize(
        value_counts.groupBy(*keys).agg(
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("sum(value * copies) / sum(copies) AS center"),
            expr("sum(copies) AS total"),
        )
    )
    # Compute moments around the previous mean to avoid catastrophic cancellation in the variance.
    mean_shift = "(sum((value - center) * copies) / sum(copies))"
    stddev = f"sqrt(greatest(0D, sum(pow(value - center, 2) * copies) / sum(copies) - pow({mean_shift}, 2)))"
    converged_dfs = []
    while not converged_dfs or not active_bounds.isEmpty():
        inliers = null_safe_join(value_counts, active_bounds, keys).filter(
            "value BETWEEN low AND high"
        )
        stats = inliers.groupBy(*keys, "total", "center").agg(
            expr("sum(copies) AS kept"),
            expr("min(value) AS min"),
            expr("max(value) AS max"),
            expr(f"center + {mean_shift} AS avg"),
            expr(f"{num_stddevs}D * {stddev} + {margin}D AS reach"),
        )
        new_bounds = materialize(
            stats.selectExpr(
                "*",
                "greatest(min, avg - reach) AS low",
                "least(max, avg + reach) AS high",
            )
        )
        is_converged = "(low = min AND high = max)"
        converged_dfs.append(
            new_bounds.filter(is_converged).selectExpr(
                *keys,
                f"{len(converged_dfs)} AS rounds",
                "kept",
                "total - kept AS removed",
                "min",
                "max",
                "avg",
            )
        )
        active_bounds = new_bounds.filter(f"NOT {is_converged}").selectExpr(
            *keys, "low", "high", "avg AS center", "total"
        )
    release(value_counts, initial_bounds)
    return reduce(DataFrame.unionByName, converged_dfs)
