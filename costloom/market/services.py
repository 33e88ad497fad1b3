"""Market-wide rate statistics for individual services."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx

from costloom.columns import RATE, RATE_KEY
from costloom.functions.rates import IS_GLOBAL, is_usable
from costloom.functions.time import utc_date
from costloom.operators import changes, documents, quantiles, trimming
from costloom.operators.joins import null_safe_join, prepare_for_skew_join
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize

# Place-of-service codes.
_OFFICE = "11"
_HOSPITAL_OUTPATIENT = "22"


def code_rate_ranges(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Compute five exact rate quantiles per code, modifier and billing class, for use in setting bounds."""
    percentiles = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    group_cols = ("billing_code", "modifier", "billing_class")
    rates_df = (
        Inputs(spark, input_dir)
        .usable_rates(rules)
        .selectExpr("*", "explode(array_distinct(billing_code_modifier)) AS modifier")
        .filter("billing_code IS NOT NULL AND modifier IS NOT NULL")
    )
    count_exprs = (
        expr("count(*) AS rate_rows"),
        expr("count(DISTINCT npi) AS providers"),
    )
    counts_df = materialize(rates_df.groupBy(*group_cols).agg(*count_exprs))
    quantiles_df = quantiles.summarize(
        rates_df, group_cols, RATE, percentiles, source=counts_df, size="rate_rows"
    )
    return null_safe_join(quantiles_df, counts_df, group_cols).selectExpr(
        *counts_df.columns, *percentiles
    )


def approx_rate_quantiles(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: Rules = BASE,
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate each service's rate quantiles in one pass, with a relative rank error of at most ``rank_error``."""
    percentiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    rates_df = (
        Inputs(spark, input_dir).usable_rates(rules).filter("billing_code IS NOT NULL")
    )
    quantiles_df = rates_df.groupBy("billing_code", "billing_code_modifier").agg(
        expr("count(*) AS rate_rows"),
        percentile_approx(
            RATE, list(percentiles.values()), round(1 / rank_error)
        ).alias("estimates"),
    )
    return quantiles_df.selectExpr(
        "* EXCEPT (estimates)",
        *(f"estimates[{index}] AS {name}" for index, name in enumerate(percentiles)),
    )


def trimmed_code_rates(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: Rules = BASE,
    deviations: float = 3.0,
    margin: float = 0.001,
) -> DataFrame:
    """Find the plausible range of each service's global rates by iteratively removing outliers until none remain.

    Unlike a single ceiling for all services, this range excludes implausibly high prices for cheap services.
    """
    group_cols = ("billing_code", "billing_class")
    rates_df = (
        Inputs(spark, input_dir)
        .usable_rates(rules)
        .filter(f"billing_code IS NOT NULL AND {IS_GLOBAL}")
    )
    return trimming.trim_outliers(
        rates_df, group_cols, RATE, deviations, margin
    ).selectExpr(
        *group_cols,
        "rounds",
        "kept AS kept_rows",
        "removed AS removed_rows",
        "min AS lowest_rate",
        "max AS highest_rate",
        "avg AS mean_rate",
    )


def place_of_service_gaps(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Compute the markup of hospital outpatient rates over office rates for each service.

    Rates are compared within each provider, so the provider mix in the two settings has no effect.
    """
    rates_df = (
        Inputs(spark, input_dir)
        .usable_rates(rules)
        .dropna(subset=["npi", "tin_value", "billing_code"])
    )
    flagged_df = rates_df.filter(IS_GLOBAL).selectExpr(
        "*",
        f"array_contains(service_codes, '{_OFFICE}') IS TRUE AS in_office",
        f"array_contains(service_codes, '{_HOSPITAL_OUTPATIENT}') IS TRUE AS in_hospital",
    )
    pairs_df = materialize(
        flagged_df.filter("in_office != in_hospital")
        .groupBy("npi", "tin_value", "billing_code")
        .agg(
            expr(f"max({RATE}) FILTER (WHERE in_office) AS office"),
            expr(f"max({RATE}) FILTER (WHERE in_hospital) AS hospital"),
        )
        .selectExpr(
            "billing_code", "hospital / office AS ratio", "hospital > office AS dearer"
        )
        .filter("ratio IS NOT NULL")
    )
    markup_counts_df = pairs_df.groupBy("billing_code").agg(
        expr("count_if(dearer) AS dearer_pairs")
    )
    return (
        quantiles.summarize(pairs_df, ["billing_code"], "ratio", {"median_ratio": 0.5})
        .join(markup_counts_df, "billing_code")
        .selectExpr("billing_code", "count AS pairs", "dearer_pairs", "median_ratio")
    )


def plan_rate_comparison(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Compute the ratio of each other plan's rates to this payer's rates for the same providers, per service.

    A pair is a provider and TIN with usable global rates for the service in both files, using the maximum rate
    from each. ``price_index`` is the geometric mean of the pairs' ratios; above 1, the other plan pays more.
    """
    inputs = Inputs(spark, input_dir)
    join_keys = ["npi", "tin_value", "billing_code"]
    payer_df = (
        inputs.usable_rates(rules)
        .filter(IS_GLOBAL)
        .groupBy(*join_keys)
        .agg(expr(f"max({RATE}) AS own_rate"))
    )
    other_plans_df = (
        documents.flatten(materialize(documents.parse_payloads(inputs.rate_documents)))
        .filter(is_usable(rules))
        .filter(IS_GLOBAL)
        .groupBy("file_name", *join_keys)
        .agg(expr(f"max({RATE}) AS other_rate"))
    )
    return (
        other_plans_df.join(prepare_for_skew_join(payer_df), join_keys)
        .groupBy("file_name", "billing_code")
        .agg(
            expr("count(*) AS pairs"),
            expr("count_if(other_rate > own_rate) AS dearer_pairs"),
            expr("exp(avg(ln(other_rate / own_rate))) AS price_index"),
        )
    )


def monthly_price_index(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Compute the monthly geometric mean ratio of newly published rates to their base rates in the rate file."""
    inputs = Inputs(spark, input_dir)
    month_expr = f"trunc({utc_date('published_at')}, 'month') AS month"
    updates_df = changes.filter_valid_upserts(inputs.rate_updates, rules).selectExpr(
        "update_id", month_expr, "billing_class", *RATE_KEY, f"{RATE} AS rate"
    )
    joined_df = null_safe_join(
        updates_df.distinct(), changes.base_rates(inputs.usable_rates(rules)), RATE_KEY
    )
    return joined_df.groupBy("month", "billing_class").agg(
        expr("count(*) AS updates"),
        expr("count_if(rate > base_rate) AS rises"),
        expr("count_if(rate < base_rate) AS falls"),
        expr("exp(avg(ln(rate / base_rate))) AS price_index"),
    )
