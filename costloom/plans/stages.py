"""The stages of the cost pipeline and their dependencies."""

from collections.abc import Callable, Collection
from functools import partial, wraps

from pyspark.sql import DataFrame

from costloom.columns import PROVIDER_DETAIL_COLUMNS, RATE, RATE_KEY
from costloom.concurrency import run_concurrently, once
from costloom.functions.rates import is_usable
from costloom.operators import (
    components,
    generic,
    individual,
    link,
    providers,
    rates,
    spec,
)
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize, materialize_partitioned
from costloom.sources.warehouse import Warehouse

PREPARATION_INPUTS = (
    "negotiated_rates",
    "encounter_structure",
    "provider_registry",
    "provider_taxonomy",
    "specialty_code_map",
)
COST_INPUTS = (*PREPARATION_INPUTS, "contributing_costs")

# The only columns needed to compute costs once rates are deduplicated.
COSTING_COLUMNS = (
    *RATE_KEY,
    RATE,
    "tin_type",
    "billing_code_type",
    "name",
    "entity_type_code",
)


def _stage(build: Callable[["Stages"], DataFrame], reused: bool = False) -> property:
    """Turn ``build`` into a memoized property that is written as a table if the run publishes it."""

    @wraps(build)
    def resolve(stages: "Stages") -> DataFrame:
        return stages._resolve(build.__name__, partial(build, stages), reused)

    return once(resolve)


# A stage that is read repeatedly or joined downstream. Unless published, it is materialized to a scratch table.
_reused_stage = partial(_stage, reused=True)


class Stages:
    """Exposes every table of a cost run as a lazily built attribute.

    A job specifies which stages to publish. Those are written to the output directory, and downstream
    stages read them from there. All others remain part of a larger Spark plan.

    Args:
        inputs: The input tables.
        rules: The rule set to apply.
        output_dir: The output directory. Tables are published to a subdirectory named after the rule set.
        publish: The names of the stages to publish.
        resume_key: Identifies the inputs and rules. A table already published under the same key is
            reused. Without a key, every table is rewritten.
        carry: Extra rate columns to keep in ``costed_rates``, in addition to the costing columns.
    """

    def __init__(
        self,
        inputs: Inputs,
        rules: Rules = BASE,
        output_dir: str | None = None,
        publish: Collection[str] = (),
        resume_key: str | None = None,
        carry: Collection[str] = (),
    ) -> None:
        self.inputs = inputs
        self.rules = rules
        self._output_dir = output_dir
        self._published = tuple(publish)
        self._resume_key = resume_key
        self._carried = tuple(carry)

    @once
    def warehouse(self) -> Warehouse:
        """The warehouse section that stores this rule set's tables."""
        return Warehouse(self.inputs.spark, self._output_dir).section(self.rules.name)

    def run(self) -> "Stages":
        """Publish the requested stages concurrently, each as soon as its dependencies are ready."""
        run_concurrently(
            self.inputs.spark,
            *(partial(getattr, self, name) for name in self._published)
        )
        return self

    def _resolve(
        self, name: str, build: Callable[[], DataFrame], reused: bool
    ) -> DataFrame:
        if name not in self._published:
            return materialize(build()) if reused else build()
        if (
            self._resume_key
            and self.warehouse.notes(name).get("resume_key") == self._resume_key
        ):
            return self.warehouse.read(name)
        return self.warehouse.publish(
            name, build(), notes={"resume_key": self._resume_key}
        )

    @_stage
    def encounter_mapping(self) -> DataFrame:
        """The specification with each line's entity and aggregation type."""
        return spec.classify_lines(self.inputs.spec)

    @_stage
    def imported_rates(self) -> DataFrame:
        """The rates, filtered to the billing codes in the specification."""
        return rates.filter_required_codes(self.inputs.rates, self.inputs.spec)

    @_stage
    def clean_rates(self) -> DataFrame:
        """The imported rates that are valid under the rule set."""
        return self.imported_rates.filter(is_usable(self.rules))

    @_stage
    def merged_rates(self) -> DataFrame:
        """The deduplicated clean rates of registered providers, with provider details and specialty lists."""
        return providers.merge_with_providers(
            self.clean_rates, self.inputs.registry, self.inputs.taxonomy
        )

    @once
    def matches(self) -> DataFrame:
        """The deduplicated clean rates, with one row per provider specialty that performs the service."""
        inputs = self.inputs.require(*PREPARATION_INPUTS)
        performed_services = providers.get_performed_services(
            inputs.specialty_map, self.rules.trim_map_billing_codes
        )
        return providers.match_specialties(
            self.clean_rates, inputs.registry, inputs.taxonomy, performed_services
        )

    @once
    def described_matches(self) -> DataFrame:
        """The matched rates, enriched with provider details and specialty lists."""
        return providers.with_provider_descriptions(self.matches, self._descriptions)

    @once
    def _descriptions(self) -> DataFrame:
        return providers.build_specialty_lists(
            self.inputs.registry, self.inputs.taxonomy, PROVIDER_DETAIL_COLUMNS
        )

    @_reused_stage
    def specialty_matched_rates(self) -> DataFrame:
        """The materialized form of ``described_matches``."""
        return self.described_matches

    @_reused_stage
    def narrow_matches(self) -> DataFrame:
        """The matched rates, projected to the costing and ``carry`` columns and materialized."""
        return self.matches.selectExpr(*COSTING_COLUMNS, *self._carried)

    @_reused_stage
    def split_codes(self) -> DataFrame:
        """The billing codes to which the component rule applies."""
        return components.split_codes(self.narrow_matches)

    @once
    def _sound_matches(self) -> tuple[DataFrame, DataFrame]:
        """The matched rates that pass the component rule, with all rate columns, and the codes the rule applies to.

        Provider details are included only if the run already publishes ``specialty_matched_rates``.
        """
        is_published = "specialty_matched_rates" in self._published
        matches = (
            self.specialty_matched_rates if is_published else materialize(self.matches)
        )
        split_codes = materialize(components.split_codes(matches))
        return components.drop_invalid_components(matches, split_codes), split_codes

    @_stage
    def component_checked_rates(self) -> DataFrame:
        """The matched rates that pass the component rule, verified to have no remaining violations."""

        def get_verified_matches() -> DataFrame:
            valid_matches, split_codes = self._sound_matches
            components.verify_no_violations(valid_matches, split_codes)
            return valid_matches

        if "specialty_matched_rates" in self._published:
            return get_verified_matches()
        join_inputs = run_concurrently(
            self.inputs.spark,
            get_verified_matches,
            lambda: materialize(self._descriptions),
        )
        return providers.with_provider_descriptions(*join_inputs)

    @_stage
    def costed_rates(self) -> DataFrame:
        """The rows of ``component_checked_rates``, with extra columns only if the run already computes them."""
        if "component_checked_rates" in self._published:
            return self.component_checked_rates
        if "encounter_rates" in self._published:
            return self._sound_matches[0]
        return components.drop_invalid_components(self.narrow_matches, self.split_codes)

    @_stage
    def spec_coverage(self) -> DataFrame:
        """Each specification line with the code types for which it has rates."""
        return spec.compute_coverage(self.encounter_mapping, self.costed_rates)

    @_reused_stage
    def covered_spec(self) -> DataFrame:
        """The specification lines of the groups in which every code has a rate."""
        return spec.filter_covered_lines(self.spec_coverage)

    @_stage
    def encounter_rates(self) -> DataFrame:
        """The component-checked rates, joined to the covered specification lines."""
        join_inputs = run_concurrently(
            self.inputs.spark,
            lambda: self.component_checked_rates,
            lambda: self.covered_spec,
        )
        return rates.encounter_rates(*join_inputs)

    @_stage
    def generic_code_stats(self) -> DataFrame:
        """Market-wide costs per line."""
        return generic.code_stats(self.costed_rates, self.covered_spec)

    @_stage
    def generic_group_costs(self) -> DataFrame:
        """Market-wide costs per fully priced group."""
        return generic.group_costs(self.generic_code_stats, self.covered_spec)

    @_reused_stage
    def generic_variation_costs(self) -> DataFrame:
        """Market-wide costs per variation and side (professional or facility)."""
        return generic.variation_costs(self.generic_group_costs)

    @_stage
    def bounded_generic_costs(self) -> DataFrame:
        """The market-wide variation costs, clamped to the specification's bounds if the rules enable it."""
        costs = self.generic_variation_costs
        return (
            generic.clamp_costs(costs, self.covered_spec)
            if self.rules.clamp_generic_costs
            else costs
        )

    @_stage
    def complete_generic_variations(self) -> DataFrame:
        """The market-wide costs of variations that are priced on every required side."""
        return generic.filter_complete_variations(
            self.bounded_generic_costs, self.covered_spec
        )

    @_stage
    def contributing_rollup(self) -> DataFrame:
        """Total contributing costs per variation."""
        return generic.sum_contributing_costs(self.inputs.contributing)

    @once
    def _generic_parts(self) -> DataFrame:
        return generic.with_contributing_rows(
            self.complete_generic_variations, self.contributing_rollup
        )

    @_stage
    def generic_cost_listing(self) -> DataFrame:
        """A sorted listing of the complete market-wide costs and their contributing costs."""
        return generic.sort_listing(self._generic_parts)

    @_stage
    def generic_cost_report(self) -> DataFrame:
        """The market-wide total cost of each variation."""
        return generic.build_report(self._generic_parts, self.covered_spec)

    @once
    def _own_service_costs(self) -> DataFrame:
        """Statistics per provider and service, materialized for reuse if several aggregation levels are published."""
        service_stats = individual.compute_service_stats(
            self.costed_rates, self.covered_spec
        )
        is_reused = (
            "provider_code_stats" in self._published
            or "provider_group_costs" in self._published
        )
        return (
            materialize_partitioned(service_stats, individual.PRICE_LIST_KEY)
            if is_reused
            else service_stats
        )

    @once
    def _own_group_costs(self) -> DataFrame:
        code_costs = individual.code_stats(self._own_service_costs, self.covered_spec)
        return individual.group_costs(code_costs, self.covered_spec)

    @once
    def own_variation_costs(self) -> DataFrame:
        """Each provider's costs per variation, without provider details."""
        return individual.variation_costs(
            self._own_group_costs, self.rules.provider_costs_from_max
        )

    @once
    def stored_own_costs(self) -> DataFrame:
        """The materialized form of ``own_variation_costs``, used as the baseline for incremental runs."""
        return materialize(self.own_variation_costs)

    @_stage
    def provider_code_stats(self) -> DataFrame:
        """Each provider's costs per line."""
        return individual.code_stats(
            self._with_details(self._own_service_costs),
            self.covered_spec,
            PROVIDER_DETAIL_COLUMNS,
        )

    @_stage
    def provider_group_costs(self) -> DataFrame:
        """Each provider's costs per fully priced group."""
        return self._with_details(self._own_group_costs)

    @_stage
    def provider_variation_costs(self) -> DataFrame:
        """Each provider's costs per variation."""
        return self._with_details(self.own_variation_costs)

    def linked_costs(
        self,
        cases: Collection[link.Case],
        entity_types: Collection[int] = link.BOTH_SIDES,
    ) -> DataFrame:
        """Return the linked costs for the given billing cases and entity types."""
        linker = self._linker(cases, entity_types)
        return link.linked_costs(
            self._costs_to_link, linker, self.provider_details, self.costed_rates
        )

    @_stage
    def linked_encounter_costs(self) -> DataFrame:
        """Each provider's costs, linked with market and contributing costs to price the full encounter."""
        return self.linked_costs(link.ALL_CASES)

    @once
    def cheapest_linked_costs(self) -> DataFrame:
        """Each provider's costs, linked with only the market costs that can yield its lowest median price."""
        provider_costs, market_costs = run_concurrently(
            self.inputs.spark,
            lambda: self.stored_own_costs,
            lambda: materialize(
                link.get_cheapest_market_costs(self.bounded_generic_costs)
            ),
        )
        link_inputs = (market_costs, self.contributing_rollup, self.covered_spec)
        return link.linked_costs(
            provider_costs,
            lambda costs: link.link_costs(costs, *link_inputs),
            self.provider_details,
        )

    @_reused_stage
    def provider_encounter_prices(self) -> DataFrame:
        """One total price per provider and variation."""
        linker = self._linker(link.ALL_CASES, link.BOTH_SIDES)
        return link.compute_linked_prices(
            self._costs_to_link, linker, self.provider_details, self.costed_rates
        )

    @once
    def provider_details(self) -> DataFrame:
        """Each registered provider's name and address."""
        return self.inputs.registry.selectExpr(
            "npi_int AS npi", *PROVIDER_DETAIL_COLUMNS
        )

    @property
    def _costs_to_link(self) -> DataFrame:
        is_published = "provider_variation_costs" in self._published
        return (
            self.provider_variation_costs if is_published else self.own_variation_costs
        )

    def _linker(
        self, cases: Collection[link.Case], entity_types: Collection[int]
    ) -> Callable[[DataFrame], DataFrame]:
        market_costs = (
            self.bounded_generic_costs if link.Case.TWO_SIDED in cases else None
        )
        return lambda costs: link.link_costs(
            costs,
            market_costs,
            self.contributing_rollup,
            self.covered_spec,
            cases,
            entity_types,
        )

    def _with_details(self, costs: DataFrame) -> DataFrame:
        return providers.with_registry(
            costs, self.inputs.registry, *PROVIDER_DETAIL_COLUMNS
        )
