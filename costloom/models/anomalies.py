"""Anomaly detection for dollar rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from costloom.columns import RATE, RATE_KEY, TAXONOMY_COLUMNS
from costloom.functions.rates import is_dollar_rate
from costloom.models.effects import EffectsModel, FitStep
from costloom.models.observations import with_features
from costloom.operators.joins import null_safe_join
from costloom.operators.ordered import rank_with_range_partitions
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize

_STEPS = (
    FitStep(("billing_code", "billing_code_modifier")),
    FitStep(("billing_class", "places", "negotiated_type"), prior_rows=5, max_ratio=10),
    FitStep(("organization", "billing_class"), prior_rows=2, max_ratio=10),
    FitStep(("specialty",), prior_rows=20, max_ratio=2),
    FitStep(("billing_code", "billing_code_modifier"), max_ratio=2),
)

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normally distributed noise.
_MAD_TO_DEVIATION = 1.4826

# Floor on the standard deviation, so a difference of a few percent is not an anomaly even when prices are uniform.
_MIN_DEVIATION = 0.05

# An amount is a placeholder (filler) if most of its occurrences are suspect and span at least this many billing codes.
_FILLER_CODES = 5

# For scoring, clamp missing and non-positive amounts to a tenth of a cent, and infinite amounts to a finite value.
_LOG_AMOUNT = f"ln(least(greatest(nanvl({RATE}, 0), 0.001D), 1e300))"


def rate_anomaly_scores(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: Rules = BASE,
    suspect_score: float = 6.0,
) -> DataFrame:
    """Score every distinct dollar rate by its deviation from the expected rate, and rank all rates for review.

    The model is fitted on rates within the rules' floor and ceiling, using the service and its modifiers,
    the place of service and billing type, the provider's specialty and the organization's other prices.
    ``score`` is the absolute log residual in robust standard deviations, which are much larger for a
    rate whose service is unknown. A rate outside the floor and ceiling scores at least ``suspect_score``. At or
    above that threshold, ``finding`` gives the likely cause:

    * ``missing``: the amount is null or NaN;
    * ``not_positive``: the amount is zero or negative;
    * ``filler``: the amount is a placeholder used across unrelated services;
    * ``decimal_slip``: the rate would be normal with its decimal point shifted;
    * ``unusual``: none of the above.

    ``rate_rows`` sums to the number of rows whose arrangement and type the rules treat as dollar prices.
    """
    inputs = Inputs(spark, input_dir)
    key_cols = (*RATE_KEY, "billing_class", RATE)
    floor, ceiling = (
        f"double('{bound}')" for bound in (max(rules.rate_floor, 0), rules.rate_ceiling)
    )
    in_bounds = f"coalesce({RATE} > {floor} AND {RATE} < {ceiling}, false)"
    distinct_df = (
        inputs.rates.filter(is_dollar_rate(rules))
        .groupBy(*key_cols)
        .agg(expr("count(*) AS rate_rows"))
    )
    specialties_df = inputs.registry.selectExpr(
        "npi_int AS npi", f"{TAXONOMY_COLUMNS[0]} AS specialty"
    )
    rates_df = materialize(
        with_features(distinct_df).join(specialties_df, "npi", "left")
    )
    model = EffectsModel.fit(
        rates_df.filter(f"{in_bounds} AND billing_code IS NOT NULL"), _STEPS
    )
    service_cols = _STEPS[0].factor
    known_services_df = model.effects[service_cols].selectExpr(
        *service_cols, "true AS is_known"
    )
    residuals_df = materialize(
        null_safe_join(
            model.predict(rates_df), known_services_df, service_cols, "left"
        ).selectExpr(
            *key_cols,
            "rate_rows",
            "is_known",
            "exp(log_estimate) AS expected_rate",
            f"{_LOG_AMOUNT} - log_estimate AS miss",
        )
    )

    residual_exprs = ("miss", f"{_LOG_AMOUNT} - {model.intercept}D")
    mad_exprs = (
        f"coalesce(percentile_approx(abs({residual}), 0.5), 0)"
        for residual in residual_exprs
    )
    model_stddev, baseline_stddev = (
        max(_MAD_TO_DEVIATION * mad, _MIN_DEVIATION)
        for mad in residuals_df.filter(f"{in_bounds} AND is_known")
        .selectExpr(*mad_exprs)
        .first()
    )
    z_score = f"abs(miss) / if(is_known, {model_stddev}D, {max(model_stddev, baseline_stddev)}D)"
    scored_df = residuals_df.selectExpr(
        "*", f"greatest({z_score}, if({in_bounds}, 0, {suspect_score}D)) AS score"
    )
    is_suspect = f"score >= {suspect_score}D"
    placeholders_df = (
        scored_df.groupBy(RATE)
        .agg(
            expr(f"avg(int({is_suspect})) AS suspect_share"),
            expr(
                f"count(DISTINCT if({is_suspect}, billing_code, NULL)) AS suspect_codes"
            ),
        )
        .filter(f"suspect_share > 0.5 AND suspect_codes >= {_FILLER_CODES}")
        .selectExpr(RATE, "true AS is_filler")
    )
    shifted_residual = "abs(miss - ln(10) * round(miss / ln(10)))"
    finding_expr = f"""
        CASE WHEN NOT {is_suspect} THEN NULL
        WHEN {RATE} IS NULL OR isnan({RATE}) THEN 'missing'
        WHEN {RATE} <= 0 THEN 'not_positive'
        WHEN is_filler THEN 'filler'
        WHEN is_known AND abs(miss) > 1 AND {shifted_residual} / {model_stddev}D < {suspect_score / 2}D THEN 'decimal_slip'
        ELSE 'unusual' END
    """
    findings_df = scored_df.join(materialize(placeholders_df), RATE, "left").selectExpr(
        *RATE_KEY,
        "billing_class",
        f"{RATE} AS rate",
        "rate_rows",
        "expected_rate",
        "score",
        f"{finding_expr} AS finding",
        "'all' AS queue",
    )
    ranked_df = rank_with_range_partitions(
        findings_df, ["queue"], ["-score", *RATE_KEY, "billing_class", "rate"]
    )
    return ranked_df.selectExpr("rank AS review_rank", "* EXCEPT (queue, rank, total)")
