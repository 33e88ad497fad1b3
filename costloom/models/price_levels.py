"""Price levels of organizations and providers, adjusted for service mix."""

import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from costloom.models.observations import get_global_rates
from costloom.operators import providers
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize
from costloom.sources.warehouse import Warehouse

_SEGMENT_FEATURES = {"price": "ln(price_level)", "breadth": "ln(codes)"}

# A feature with a standard deviation below this is constant apart from rounding error.
_MIN_STDDEV = 1e-12


def tin_price_levels(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE, sweeps: int = 10
) -> DataFrame:
    """Estimate each TIN's price level from its global rates, where 1 is the market level.

    A simple average would overstate the level of a TIN that offers expensive services. Log prices are instead
    decomposed into a service effect and a TIN effect, which are estimated alternately for ``sweeps`` iterations.
    """
    if sweeps < 1:
        raise ValueError("at least one sweep is needed")
    rates = get_global_rates(Inputs(spark, input_dir), rules).where(
        "tin_value IS NOT NULL"
    )
    tin_rates = materialize(
        rates.groupBy("tin_value", "billing_code").agg(
            expr("avg(log_rate) AS log_rate")
        )
    )
    # Partition by TIN once to avoid a shuffle per iteration. Skew is bounded: a TIN has one row per billing code.
    by_tin = (
        tin_rates.repartition("tin_value").sortWithinPartitions("tin_value").persist()
    )
    try:
        code_effects = _estimate_code_effects(
            by_tin.selectExpr("*", "0D AS tin_effect")
        )
        for _ in range(sweeps - 1):
            tin_effect = "avg(log_rate - code_effect) OVER (PARTITION BY tin_value) AS tin_effect"
            code_effects = _estimate_code_effects(
                by_tin.join(code_effects, "billing_code").selectExpr("*", tin_effect)
            )
    finally:
        by_tin.unpersist()
    return (
        tin_rates.join(code_effects, "billing_code")
        .groupBy("tin_value")
        .agg(
            expr("exp(avg(log_rate - code_effect)) AS price_level"),
            expr("count(*) AS codes"),
        )
    )


def _estimate_code_effects(tin_rates: DataFrame) -> DataFrame:
    return materialize(
        tin_rates.groupBy("billing_code").agg(
            expr("avg(log_rate - tin_effect) AS code_effect")
        )
    )


def provider_price_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
    segments: int = 4,
) -> DataFrame:
    """Cluster providers into segments by price level and number of services, numbered in ascending price order.

    Runs k-means on the standardized logarithms of both features. The cluster centers and scaling parameters are
    published as ``price_segment_centers`` so that other providers can be assigned to a segment.
    """
    inputs = Inputs(spark, input_dir)
    rates = providers.with_registry(get_global_rates(inputs, rules), inputs.registry)
    provider_rates = materialize(
        rates.groupBy("npi", "billing_code").agg(expr("avg(log_rate) AS log_rate"))
    )
    market_rates = materialize(
        provider_rates.groupBy("billing_code").agg(
            expr("avg(log_rate) AS market_log_rate")
        )
    )
    levels = materialize(
        provider_rates.join(market_rates, "billing_code")
        .groupBy("npi")
        .agg(
            expr("count(*) AS codes"),
            expr("exp(avg(log_rate - market_log_rate)) AS price_level"),
        )
    )

    scaling = levels.selectExpr(
        *(f"avg({value}) AS {name}_mean" for name, value in _SEGMENT_FEATURES.items()),
        *(
            f"stddev_pop({value}) AS {name}_spread"
            for name, value in _SEGMENT_FEATURES.items()
        ),
    ).first()
    if scaling.price_mean is None:
        return levels.selectExpr("*", "int(NULL) AS segment")
    standardized = [
        _standardize_expr(value, scaling[f"{name}_mean"], scaling[f"{name}_spread"])
        for name, value in _SEGMENT_FEATURES.items()
    ]
    features = levels.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(standardized)})"))
    )
    model = KMeans(k=segments, seed=0, maxIter=100, tol=1e-3).fit(features)

    centers = pd.DataFrame(
        model.clusterCenters(), columns=[f"{name}_center" for name in _SEGMENT_FEATURES]
    )
    centers.insert(
        0, "segment", centers["price_center"].rank(method="first").astype("int32")
    )
    centers_table = pa.Table.from_pandas(centers.assign(**scaling.asDict()))
    Warehouse(spark, output_dir).publish(
        "price_segment_centers", spark.createDataFrame(centers_table)
    )
    segment = lit(centers["segment"].tolist())[col("prediction")]
    return model.transform(features).select(*levels.columns, segment.alias("segment"))


def _standardize_expr(value: str, mean: float, stddev: float) -> str:
    return f"({value} - ({mean}D)) / {stddev}D" if stddev > _MIN_STDDEV else "0D"
