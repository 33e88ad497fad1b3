"""Multiplicative price model with factors such as service, organization and place.

In log space the model is a sum of effects, fitted by backfitting: each factor in turn is fitted to the
residuals of the others. Each step is one aggregation, and each factor's effects are stored in a DataFrame, so a
factor can have any number of levels.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.operators.joins import null_safe_join
from costloom.sources.scratch import materialize
from costloom.sources.warehouse import Warehouse

Factor = tuple[str, ...]


@dataclass(frozen=True)
class FitStep:
    """A backfitting step that fits or refits one factor.

    Attributes:
        factor: The columns whose value combinations (levels) each get an effect.
        prior_rows: Pseudo-count of zero-effect rows added to each level, which shrinks sparse levels toward 0.
        max_ratio: Clips each rate to within this ratio of its current estimate, so that a placeholder
            amount cannot skew its level. It also limits how much the step can change an effect.
    """

    factor: Factor
    prior_rows: float = 0.0
    max_ratio: float | None = None


@dataclass(frozen=True)
class EffectsModel:
    """A log-rate intercept and, for each factor, a DataFrame of its levels and their ``effect``."""

    intercept: float
    effects: Mapping[Factor, DataFrame]

    @classmethod
    def fit(cls, df: DataFrame, steps: Sequence[FitStep]) -> "EffectsModel":
        """Fit ``log_rate`` on a materialized DataFrame. The first step's factor should explain the most variance."""
        model = cls(df.selectExpr("coalesce(avg(log_rate), 0)").first()[0], {})
        for step in steps:
            residual = "log_rate - log_estimate"
            if step.max_ratio is not None:
                residual = f"greatest(-ln({step.max_ratio}), least(ln({step.max_ratio}), {residual}))"
            if step.factor in model.effects:
                residual += f" + {_effect_column(step.factor)}"
            effect_expr = expr(
                f"sum({residual}) / (count(*) + {step.prior_rows}D) AS effect"
            )
            effects_df = materialize(
                model._with_effects(df).groupBy(*step.factor).agg(effect_expr)
            )
            model = cls(model.intercept, {**model.effects, step.factor: effects_df})
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``log_estimate`` column. Unseen levels have zero effect."""
        return self._with_effects(df).drop(*map(_effect_column, self.effects))

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Publish the model as a single table, so that it replaces the previous version atomically."""
        effect_dfs = (
            df.selectExpr(f"{index} AS factor", "*")
            for index, df in enumerate(self.effects.values())
        )
        model_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), effect_dfs
        )
        warehouse.publish(
            name,
            model_df,
            notes={"intercept": self.intercept, "factors": list(self.effects)},
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> "EffectsModel":
        """Load a model published by :meth:`save`."""
        model_df = warehouse.read(name)
        metadata = warehouse.notes(name)
        effects = {
            tuple(factor): model_df.filter(f"factor = {index}").selectExpr(
                *factor, "effect"
            )
            for index, factor in enumerate(metadata["factors"])
        }
        return cls(metadata["intercept"], effects)

    def _with_effects(self, df: DataFrame) -> DataFrame:
        for factor, effects_df in self.effects.items():
            df = null_safe_join(
                df,
                effects_df.withColumnRenamed("effect", _effect_column(factor)),
                factor,
                "left",
            )
        terms = [
            f"{self.intercept}D",
            *(f"coalesce({_effect_column(factor)}, 0)" for factor in self.effects),
        ]
        return df.selectExpr("*", f"{' + '.join(terms)} AS log_estimate")


def _effect_column(factor: Factor) -> str:
    return "_".join(("effect_of", *factor))
