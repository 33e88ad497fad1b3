"""Multinomial naive Bayes classifier that predicts a provider's specialty from the services it has rates for."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from costloom.columns import TAXONOMY_COLUMNS
from costloom.operators import providers
from costloom.operators.joins import prepare_for_skew_join
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize
from costloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Every provider has this feature. It holds each class's bias term, so every class is scored for every provider.
_BIAS_FEATURE = "provider"

# Each provider's billing code weights are normalized to this total (Rennie et al., 2003). Otherwise a
# provider listed with an entire fee schedule would dominate its specialty.
_TOTAL_CODE_WEIGHT = 10


def infer_provider_specialty(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
    smoothing: float = 0.03,
) -> DataFrame:
    """Predict the specialty classification of every provider with rates, so unlabelled ones need not be dropped.

    One in five of the providers with a known specialty is held out. The model is published as
    ``specialty_model``, and its holdout accuracy as ``specialty_accuracy``.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    services = materialize(
        inputs.usable_rates(rules).selectExpr("npi", "billing_code").distinct()
    )
    code_counts = services.groupBy("npi").agg(expr("count(*) AS codes"))
    role = "CASE WHEN classification IS NULL THEN 'unlabelled' WHEN npi % 5 = 0 THEN 'held_out' ELSE 'training' END"
    labelled = materialize(
        providers.with_registry(
            code_counts,
            inputs.registry,
            "entity_type_code",
            f"{TAXONOMY_COLUMNS[0]} AS code",
        )
        .join(inputs.taxonomy, "code", "left")
        .selectExpr(
            "npi", f"{role} AS role", "classification", "entity_type_code", "codes"
        )
    )

    label_columns = ("npi", "role", "classification")
    code_features = services.join(labelled, "npi").selectExpr(
        *label_columns,
        "concat_ws(' ', 'code', billing_code) AS feature",
        f"{_TOTAL_CODE_WEIGHT} / codes AS mass",
    )
    provider_features = f"explode(array('{_BIAS_FEATURE}', concat_ws(' ', 'entity type', entity_type_code))) AS feature"
    features = code_features.unionByName(
        labelled.selectExpr(*label_columns, provider_features, "1D AS mass")
    )

    model = warehouse.publish(
        "specialty_model", _fit(features.filter("role = 'training'"), smoothing)
    )
    predictions = labelled.selectExpr(*label_columns).join(
        _predict(model, features), "npi", "left"
    )
    predictions = warehouse.publish("inferred_specialties", predictions)
    log.info(
        "specialty accuracy: %s",
        warehouse.publish("specialty_accuracy", _evaluate_accuracy(predictions))
        .first()
        .asDict(),
    )
    return predictions


def _fit(train_df: DataFrame, smoothing: float) -> DataFrame:
    """Compute the ``weight`` of each (feature, class) pair observed in training.

    The model is sparse: a class's bias term combines its prior with the likelihood of a provider that has none
    of its features, so unobserved pairs need no rows.
    """
    weighted_counts = materialize(
        train_df.groupBy("feature", "classification").agg(expr("sum(mass) AS mass"))
    )
    vocab_size = weighted_counts.select("feature").distinct().count()
    totals = weighted_counts.groupBy("classification").agg(
        expr(f"sum(if(feature = '{_BIAS_FEATURE}', 0, mass)) AS total")
    )
    bias = f"ln(mass) + {_TOTAL_CODE_WEIGHT + 1} * ln({smoothing}D / (total + {smoothing * vocab_size}D))"
    return weighted_counts.join(
        prepare_for_skew_join(totals), "classification"
    ).selectExpr(
        "feature",
        "classification",
        f"if(feature = '{_BIAS_FEATURE}', {bias}, log1p(mass / {smoothing}D)) AS weight",
    )


def _predict(model: DataFrame, features: DataFrame) -> DataFrame:
    """Return the most likely class for each ``npi`` as ``predicted``."""
    scores = (
        features.selectExpr("npi", "feature", "mass")
        .hint("rebalance", "npi")
        .join(model, "feature")
        .groupBy("npi", "classification")
        .agg(expr("sum(mass * weight) AS score"))
    )
    return scores.groupBy("npi").agg(
        expr("min(struct(-score, classification)).classification AS predicted")
    )


def _evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the holdout accuracy of the model and of a baseline that predicts the training majority class."""
    per_class = predictions.groupBy("classification").agg(
        expr("count_if(role = 'training') AS trained"),
        expr("count_if(role = 'held_out') AS tested"),
        expr("count_if(role = 'held_out' AND predicted = classification) AS correct"),
    )
    return per_class.selectExpr(
        "sum(tested) AS held_out_providers",
        "try_divide(sum(correct), sum(tested)) AS model_accuracy",
        "try_divide(min_by(tested, struct(-trained, classification)), sum(tested)) AS baseline_accuracy",
    )
