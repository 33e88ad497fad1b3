"""Cost pipeline stages, updated incrementally from the change feeds."""

from pyspark.sql import DataFrame

from costloom.concurrency import once
from costloom.operators import changes, components
from costloom.operators.changes import RATE_FEED, REGISTRY_FEED
from costloom.operators.joins import null_safe_join
from costloom.plans.stages import COSTING_COLUMNS, Stages
from costloom.sources.scratch import materialize

# The stages read from the baseline run. A job that updates a run more than once should publish them.
STARTING_STAGES = ("narrow_matches", "split_codes", "costed_rates", "covered_spec")


class UpdatedStages(Stages):
    """The baseline run ``before`` with its rate updates and any ``registry_updates`` applied incrementally.

    A match depends only on its own rate key and provider, so only changed keys and providers are rematched.
    Two results have cross-provider dependencies: which codes the component rule applies to, and which lines are
    covered. Both are recomputed by scanning a few columns, and affect an unchanged provider only if the result
    changes for a code that it bills.
    """

    def __init__(
        self, before: Stages, registry_updates: DataFrame | None = None
    ) -> None:
        baseline_inputs = before.inputs
        self._before = before
        self._registry_updates = registry_updates
        updated_tables = {
            "negotiated_rates": changes.apply(
                baseline_inputs.rates, baseline_inputs.rate_updates, RATE_FEED
            )
        }
        if registry_updates is not None:
            updated_tables["provider_registry"] = changes.apply(
                baseline_inputs.registry, registry_updates, REGISTRY_FEED
            )
        super().__init__(baseline_inputs.replacing(**updated_tables), before.rules)

    @once
    def narrow_matches(self) -> DataFrame:
        """The baseline matches, with changed rate keys and providers rematched."""
        baseline_inputs = self._before.inputs
        baseline_matches = self._before.narrow_matches
        changed_keys = baseline_inputs.rate_updates.selectExpr(
            *RATE_FEED.key
        ).distinct()
        unchanged_matches = null_safe_join(
            _filter_by_providers(baseline_matches, self._fed_providers),
            changed_keys,
            RATE_FEED.key,
            "left_anti",
        )
        rates_to_rematch = baseline_inputs.rates.limit(0)
        if self._registry_updates is not None:
            changed_providers = materialize(
                self._registry_updates.selectExpr("npi_int AS npi").distinct()
            )
            unchanged_matches = unchanged_matches.join(
                changed_providers, "npi", "left_anti"
            )
            rates_to_rematch = _filter_by_providers(
                baseline_inputs.rates, changed_providers
            )
        incremental_inputs = self.inputs.replacing(
            negotiated_rates=changes.apply(
                rates_to_rematch, baseline_inputs.rate_updates, RATE_FEED
            )
        )
        new_matches = Stages(incremental_inputs, self.rules).matches.selectExpr(
            *COSTING_COLUMNS
        )
        return _replace_provider_rows(
            baseline_matches,
            self._fed_providers,
            materialize(unchanged_matches.unionByName(new_matches)),
        )

    @once
    def costed_rates(self) -> DataFrame:
        """The baseline costed rates, with the component rule reapplied where its result may have changed."""
        matches = materialize(
            _filter_by_providers(self.narrow_matches, self._rechecked_providers)
        )
        valid_matches = components.drop_invalid_components(matches, self.split_codes)
        return _replace_provider_rows(
            self._before.costed_rates, self._rechecked_providers, valid_matches
        )

    @once
    def affected_providers(self) -> DataFrame:
        """The ``npi`` of each provider whose costs may differ from the baseline. May contain duplicates."""
        changed_lines = changes.find_mismatched_rows(
            self._before.covered_spec, self.covered_spec
        )
        affected_lines = null_safe_join(
            self.inputs.spec, changed_lines, ["encounter_group_code"], "left_semi"
        )
        affected_rates = self.costed_rates.join(
            materialize(affected_lines.select("billing_code")),
            "billing_code",
            "left_semi",
        )
        return self._rechecked_providers.union(affected_rates.select("npi"))

    @once
    def stored_own_costs(self) -> DataFrame:
        """The baseline provider costs, recomputed for the affected providers only."""
        affected_npis = materialize(self.affected_providers.distinct())
        recomputed_costs = self.of_providers(affected_npis).stored_own_costs
        return _replace_provider_rows(
            self._before.stored_own_costs, affected_npis, recomputed_costs
        )

    def of_providers(self, providers: DataFrame) -> Stages:
        """Return this run restricted to ``providers``. Valid only for computing their own costs."""
        return _ProviderSubsetStages(self, providers)

    @once
    def _fed_providers(self) -> DataFrame:
        updated_npis = self._before.inputs.rate_updates.select("npi")
        if self._registry_updates is not None:
            updated_npis = updated_npis.union(self._registry_updates.select("npi_int"))
        return materialize(updated_npis.distinct())

    @once
    def _rechecked_providers(self) -> DataFrame:
        changed_codes = materialize(
            changes.find_mismatched_rows(self._before.split_codes, self.split_codes)
        )
        affected_matches = self.narrow_matches.join(
            changed_codes, "billing_code", "left_semi"
        )
        return materialize(
            self._fed_providers.union(affected_matches.select("npi")).distinct()
        )


class _ProviderSubsetStages(Stages):
    def __init__(self, parent: Stages, providers: DataFrame) -> None:
        super().__init__(parent.inputs, parent.rules)
        self._whole = parent
        self._providers = providers

    @once
    def costed_rates(self) -> DataFrame:
        return materialize(
            _filter_by_providers(self._whole.costed_rates, self._providers)
        )

    @once
    def covered_spec(self) -> DataFrame:
        return self._whole.covered_spec


def _filter_by_providers(df: DataFrame, providers: DataFrame) -> DataFrame:
    return df.join(providers, "npi", "left_semi")


def _replace_provider_rows(
    df: DataFrame, providers: DataFrame, replacement_rows: DataFrame
) -> DataFrame:
    return df.join(providers, "npi", "left_anti").unionByName(replacement_rows)
