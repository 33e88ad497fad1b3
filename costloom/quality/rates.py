"""Data quality reports on conflicting rates and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from costloom.columns import RATE, RATE_KEY
from costloom.operators import quantiles
from costloom.operators.joins import null_safe_join, prepare_for_skew_join
from costloom.operators.ordered import top_n_per_group
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize


def code_label_conflicts(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """List the labels of billing codes that have multiple names or types, and flag the most frequent one.

    Each label produces its own row in the market-wide code costs, so the code's groups fail the completeness check.
    """
    valid_rates = (
        Inputs(spark, input_dir).usable_rates(rules).filter("billing_code IS NOT NULL")
    )
    label_stats = materialize(
        valid_rates.groupBy("billing_code", "billing_code_type", "name").agg(
            expr("count(*) AS rate_rows"), expr("count(DISTINCT npi) AS providers")
        )
    )
    sort_key = (
        "struct(-rate_rows AS rarity, billing_code_type, name IS NULL AS unnamed, name)"
    )
    code_summary = label_stats.groupBy("billing_code").agg(
        expr(f"min({sort_key}) AS main"), expr("count(*) AS labels")
    )
    return label_stats.join(
        prepare_for_skew_join(code_summary.filter("labels > 1")), "billing_code"
    ).selectExpr(*label_stats.columns, f"{sort_key} = main AS is_main")


def conflicting_rates(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Find rate keys with more than one distinct price, and report the ratio of the highest to the lowest."""
    valid_rates = Inputs(spark, input_dir).usable_rates(rules)
    key_stats = valid_rates.groupBy(*RATE_KEY).agg(
        expr("count(*) AS rate_rows"),
        expr(f"count(DISTINCT {RATE}) AS distinct_rates"),
        expr(f"min({RATE}) AS lowest_rate"),
        expr(f"max({RATE}) AS highest_rate"),
    )
    return key_stats.filter("distinct_rates > 1").selectExpr(
        "*", "highest_rate / lowest_rate AS spread"
    )


def rate_outliers(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: Rules = BASE,
    factor: float = 4.0,
    min_peers: int = 10,
) -> DataFrame:
    """Flag rates that are more than ``factor`` times above or below the market median for their service.

    These are mostly placeholder values and misplaced decimal points. Services with fewer than ``min_peers`` rates
    are skipped because their median is unreliable.
    """
    service_key = ("billing_code", "billing_code_modifier", "billing_class")
    valid_rates = (
        Inputs(spark, input_dir).usable_rates(rules).filter("billing_code IS NOT NULL")
    )
    rates = valid_rates.selectExpr(
        "npi", "tin_value", *service_key, "service_codes", f"{RATE} AS rate"
    )
    market_stats = quantiles.summarize(
        rates, service_key, "rate", {"peer_median": 0.5}
    ).filter(f"count >= {min_peers}")
    market_stats = materialize(
        market_stats.selectExpr(*service_key, "peer_median", "count AS peer_rows")
    )
    direction_expr = f"""
        CASE WHEN rate > peer_median * {factor}D THEN 'high' WHEN rate < peer_median / {factor}D THEN 'low' END
    """
    classified_rates = null_safe_join(rates, market_stats, service_key).selectExpr(
        "*", f"{direction_expr} AS direction"
    )
    return classified_rates.filter("direction IS NOT NULL")


def component_sum_gaps(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Compute the ratio of a provider's professional plus technical rate to its global rate; it should be about 1."""
    modifiers = {
        "global_rate": "array('')",
        "professional_rate": "array('26')",
        "technical_rate": "array('TC')",
    }
    valid_rates = (
        Inputs(spark, input_dir)
        .usable_rates(rules)
        .dropna(subset=["npi", "tin_value", "billing_code"])
    )
    component_rates = (
        valid_rates.filter(
            f"billing_code_modifier IN ({', '.join(modifiers.values())})"
        )
        .groupBy("npi", "tin_value", "billing_code", "negotiated_type", "service_codes")
        .agg(
            *(
                expr(
                    f"max({RATE}) FILTER (WHERE billing_code_modifier = {modifier}) AS {column}"
                )
                for column, modifier in modifiers.items()
            )
        )
    )
    return component_rates.dropna(subset=list(modifiers)).selectExpr(
        "*", "(professional_rate + technical_rate) / global_rate AS ratio"
    )


def audit_sample(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: Rules = BASE,
    per_code: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample ``per_code`` provider-TIN pairs per billing code for manual review of their rates.

    Pairs are ranked by a hash of the pair, the code and ``seed``, so the sample is uniform, independent across
    codes, and deterministic for a given file.
    """
    sample_key = ["billing_code", "npi", "tin_value"]
    valid_rates = Inputs(spark, input_dir).usable_rates(rules).dropna(subset=sample_key)
    population = valid_rates.groupBy(*sample_key).agg(expr(f"max({RATE}) AS rate"))
    hash_expr = f"xxhash64({seed}, {', '.join(sample_key)})"
    sample = top_n_per_group(
        population, ["billing_code"], [hash_expr, "npi", "tin_value"], per_code
    ).drop("rank")
    return sample.join(
        population.groupBy("billing_code").agg(expr("count(rate) AS units")),
        "billing_code",
    )
