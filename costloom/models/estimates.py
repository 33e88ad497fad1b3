"""Models for estimating rates that are missing from the rate file."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from costloom.concurrency import run_concurrently
from costloom.models.effects import EffectsModel, FitStep
from costloom.models.observations import get_global_rates
from costloom.operators import providers, quantiles
from costloom.operators.ordered import with_rank
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize
from costloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_EXPECTED_RATE_MODEL = "expected_rate_model"

_EXPECTED_RATE_STEPS = (
    FitStep(("billing_code",)),
    FitStep(("entity_type_code", "places"), prior_rows=5, max_ratio=10),
    FitStep(("organization",), prior_rows=1, max_ratio=10),
    FitStep(("billing_code",), max_ratio=2),
    FitStep(("organization", "billing_code"), prior_rows=0.5, max_ratio=1.35),
)

_IMPUTATION_STEPS = (
    FitStep(("billing_code",)),
    FitStep(("npi",), prior_rows=0.5, max_ratio=10),
    FitStep(("billing_code",), max_ratio=2),
    FitStep(("organization", "billing_code"), prior_rows=0.5, max_ratio=2),
)


def expected_rate_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
) -> DataFrame:
    """Train a model of a provider's rate for a service from its organization, entity type and places of service.

    One in five providers is held out to evaluate the model on unseen providers. The model is published for
    :func:`score_expected_rates`, and its error metrics are published as ``expected_rate_errors``.
    """
    warehouse = Warehouse(spark, output_dir)
    observed = materialize(_load_enriched_rates(Inputs(spark, input_dir), rules))
    is_held_out = "npi % 5 = 0"
    model = EffectsModel.fit(
        observed.filter(f"NOT {is_held_out}"), _EXPECTED_RATE_STEPS
    )
    scored = _predict_expected_rates(model, observed).selectExpr(
        "npi",
        "billing_code",
        f"{is_held_out} AS held_out",
        "actual_rate",
        "expected_rate",
    )
    expected, _ = run_concurrently(
        spark,
        lambda: warehouse.publish("expected_rates", scored),
        lambda: model.save(warehouse, _EXPECTED_RATE_MODEL),
    )
    test_df = expected.filter("held_out").withColumnRenamed("expected_rate", "estimate")
    _report_errors(
        warehouse, "expected_rate_errors", expected.filter("NOT held_out"), test_df
    )
    return expected


def score_expected_rates(
    spark: SparkSession, input_dir: str, *, model_dir: str, rules: Rules = BASE
) -> DataFrame:
    """Return actual and expected rates for another rate file, using the model published in ``model_dir``."""
    model = EffectsModel.load(Warehouse(spark, model_dir), _EXPECTED_RATE_MODEL)
    return _predict_expected_rates(
        model, _load_enriched_rates(Inputs(spark, input_dir), rules)
    )


def _load_enriched_rates(inputs: Inputs, rules: Rules) -> DataFrame:
    rates = get_global_rates(inputs, rules).selectExpr(
        "npi", "billing_code", "organization", "places", "log_rate"
    )
    return providers.with_registry(rates, inputs.registry, "entity_type_code")


def _predict_expected_rates(model: EffectsModel, rates: DataFrame) -> DataFrame:
    return (
        model.predict(rates)
        .groupBy("npi", "billing_code")
        .agg(
            expr("exp(avg(log_rate)) AS actual_rate"),
            expr("exp(avg(log_estimate)) AS expected_rate"),
        )
    )


def impute_missing_rates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
) -> DataFrame:
    """Impute the missing rates in each provider's partially priced encounter groups.

    The estimate is the service's market rate, scaled by the provider's price level and by its organization's
    rates for that service. Every tenth known code per provider is held out and also estimated; the holdout
    error is published as ``imputation_errors``.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    rates = providers.with_registry(get_global_rates(inputs, rules), inputs.registry)
    provider_rates, organizations = run_concurrently(
        spark,
        lambda: materialize(
            rates.groupBy("npi", "billing_code").agg(expr("avg(log_rate) AS log_rate"))
        ),
        lambda: materialize(_get_primary_organizations(rates)),
    )
    observed = materialize(
        with_rank(provider_rates, ["npi"], ["billing_code"])
        .join(organizations, "npi")
        .selectExpr(
            "* EXCEPT (rank, total)",
            "exp(log_rate) AS actual_rate",
            "rank % 10 = 0 AS held_out",
        )
    )
    train_df = observed.filter("NOT held_out")
    model = EffectsModel.fit(train_df, _IMPUTATION_STEPS)

    missing = _find_missing_codes(provider_rates, inputs.spec).join(
        organizations, "npi"
    )
    to_predict = observed.filter("held_out").unionByName(
        missing, allowMissingColumns=True
    )
    estimates = model.predict(to_predict).selectExpr(
        "npi",
        "billing_code",
        "if(held_out, 'held_out', 'missing') AS kind",
        "actual_rate",
        "exp(log_estimate) AS estimate",
    )
    estimates = warehouse.publish("imputed_rates", estimates)
    _report_errors(
        warehouse, "imputation_errors", train_df, estimates.filter("kind = 'held_out'")
    )
    return estimates


def _get_primary_organizations(rates: DataFrame) -> DataFrame:
    """Return the organization under which each provider has the most rates."""
    rate_counts = rates.groupBy("npi", "organization").count()
    return rate_counts.groupBy("npi").agg(
        expr("max(struct(count, organization)).organization AS organization")
    )


def _find_missing_codes(provider_rates: DataFrame, spec: DataFrame) -> DataFrame:
    """Return each provider's missing codes in the encounter groups where it prices at least one code."""
    group_codes = (
        spec.selectExpr("encounter_group_code", "billing_code").dropna().distinct()
    )
    provider_groups = (
        provider_rates.join(group_codes, "billing_code")
        .selectExpr("npi", "encounter_group_code")
        .distinct()
    )
    required = (
        provider_groups.join(group_codes, "encounter_group_code")
        .selectExpr("npi", "billing_code")
        .distinct()
    )
    return required.join(provider_rates, ["npi", "billing_code"], "left_anti")


def _report_errors(
    warehouse: Warehouse, table: str, train_df: DataFrame, test_df: DataFrame
) -> None:
    """Publish the mean absolute log error of ``estimate`` and of a per-code median baseline."""
    # The null-code group contains all rates; its median is the fallback for codes not seen in training.
    pooled = train_df.selectExpr(
        "explode(array(billing_code, NULL)) AS billing_code", "actual_rate"
    )
    medians = materialize(
        quantiles.summarize(pooled, ["billing_code"], "actual_rate", {"median": 0.5})
    )
    overall = medians.filter("billing_code IS NULL").first()
    baseline = coalesce("median", lit(overall.median if overall else None))
    errors = (
        test_df.join(medians, "billing_code", "left")
        .withColumn("baseline", baseline)
        .selectExpr(
            "count(*) AS held_out_rows",
            "avg(abs(ln(estimate / actual_rate))) AS model_error",
            "avg(abs(ln(baseline / actual_rate))) AS baseline_error",
        )
    )
    log.info("%s: %s", table, warehouse.publish(table, errors).first().asDict())
