"""Jobs that keep rates, the registry and published costs up to date with their change feeds."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from costloom.columns import VARIATION_COST_COLUMNS
from costloom.concurrency import run_concurrently
from costloom.errors import IntegrityError
from costloom.functions.time import utc_date
from costloom.operators import changes, individual
from costloom.operators.changes import RATE_FEED, REGISTRY_FEED
from costloom.plans.changing_table import MergeOnReadTable
from costloom.plans.stages import PREPARATION_INPUTS, Stages
from costloom.plans.updated_stages import STARTING_STAGES, UpdatedStages
from costloom.rules import BASE, Rules
from costloom.sources import schemas
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize
from costloom.sources.warehouse import Warehouse

_BATCH_PERIODS = ("week", "month", "quarter", "year")
_FEEDS = ("rate_updates", "registry_updates")
_COSTS = "provider_variation_costs"
_COST_CHANGES = "provider_cost_changes"
_REFRESHED = "refreshed_providers"


def upsert_rate_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_period: str = "quarter",
) -> DataFrame:
    """Load the rate file into a table and upsert the rate updates, batched by calendar period of arrival.

    The latest published update for a rate key replaces or deletes all rows with that key. A rerun processes only
    batches that are new or have grown; if the rate file has changed, the table is rebuilt using the current
    feed. ``update_id`` identifies the source of each row.
    """
    if batch_period not in _BATCH_PERIODS:
        raise ValueError(f"batch_period must be one of {', '.join(_BATCH_PERIODS)}")
    inputs = Inputs(spark, input_dir)
    table = MergeOnReadTable(
        Warehouse(spark, output_dir),
        "rates",
        RATE_FEED,
        inputs.fingerprint("negotiated_rates"),
    )

    def merge_batches() -> None:
        for batch_id, batch in _iter_arrival_batches(inputs.rate_updates, batch_period):
            table.merge(batch, batch_id)

    run_concurrently(spark, lambda: table.load(inputs.rates), merge_batches)
    return table.read().selectExpr(*schemas.NEGOTIATED_RATES, "update_id")


def _iter_arrival_batches(
    updates: DataFrame, period: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(batch_id, batch)`` for each arrival period in order. The ID includes a checksum of the update IDs."""
    period_start_expr = f"unix_date(trunc({utc_date('received_at')}, '{period}'))"
    period_stats = updates.groupBy(expr(f"{period_start_expr} AS start")).agg(
        expr("unix_micros(min(received_at)) AS earliest"),
        expr("unix_micros(max(received_at)) AS latest"),
        expr("sum(CAST(xxhash64(update_id) AS DECIMAL(28))) AS checksum"),
    )
    periods = sorted(period_stats.collect())
    for start_day, earliest, latest, checksum in periods:
        batch_filter = f"received_at BETWEEN timestamp_micros({earliest}) AND timestamp_micros({latest})"
        yield f"{start_day}:{checksum}", updates.filter(batch_filter)
    if not periods:
        yield "empty", updates


def upsert_registry_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the provider registry into a table and merge inserts, updates and deletes into it.

    Every cost job assumes one row per provider, so this job fails if the result has duplicate providers.
    """
    inputs = Inputs(spark, input_dir)
    source_fingerprint = inputs.fingerprint("provider_registry")
    table = MergeOnReadTable(
        Warehouse(spark, output_dir), "registry", REGISTRY_FEED, source_fingerprint
    )
    run_concurrently(
        spark,
        lambda: table.load(inputs.registry),
        lambda: table.merge(
            inputs.registry_updates, str(inputs.fingerprint("registry_updates"))
        ),
    )
    registry = table.read().selectExpr(*schemas.PROVIDER_REGISTRY, "changed_on")
    duplicate = registry.groupBy("npi_int").count().filter("count > 1").first()
    if duplicate is not None:
        raise IntegrityError(
            f"the registry has several entries for provider {duplicate.npi_int}"
        )
    return registry


def rate_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the validity periods of each changed rate (SCD Type 2) for point-in-time pricing.

    An update that repeats the current rate does not open a new period, and a delete only closes one.
    """
    periods = changes.build_rate_periods(Inputs(spark, input_dir).rate_updates)
    return Warehouse(spark, output_dir).publish("rate_history", periods)


def rate_updates_with_provider(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each rate update with its provider's status, type, state and specialty as of the publication date."""
    inputs = Inputs(spark, input_dir)
    return changes.join_registry_as_of(
        inputs.rate_updates, inputs.registry, inputs.registry_updates
    )


def refresh_provider_costs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
) -> DataFrame:
    """Incrementally refresh the published provider costs from both change feeds, and label each row's change type.

    If no costs are published yet, the baseline costs are published first, along with the stages that a refresh
    depends on. Costs are recomputed only for providers that the feeds can affect, and only files containing a
    changed provider are rewritten. The result is identical to a full rebuild. ``provider_cost_changes`` stores the
    change types for the recomputed providers. The job is idempotent: a rerun on the same inputs publishes nothing
    and returns the same change types.
    """
    inputs = Inputs(spark, input_dir).require(*PREPARATION_INPUTS, *_FEEDS)
    base = repr((inputs.fingerprint(*PREPARATION_INPUTS), rules))
    target_state = {"base": base, "feeds": inputs.fingerprint(*_FEEDS)}
    before = Stages(inputs, rules, output_dir, [*STARTING_STAGES, _COSTS], base)
    warehouse = before.warehouse
    if warehouse.current(_COSTS) is None:
        before.run()

    if warehouse.notes(_COSTS) != target_state:
        after = UpdatedStages(before, inputs.registry_updates)
        providers = _publish_providers_to_refresh(warehouse, after, base)
        old_costs = warehouse.read(_COSTS).join(providers, "npi", "left_semi")
        new_costs = materialize(
            after.of_providers(providers).provider_variation_costs.select(
                *old_costs.columns
            )
        )
        warehouse.publish(
            _COST_CHANGES,
            changes.compare_costs(
                old_costs, new_costs, individual.KEY, VARIATION_COST_COLUMNS
            ),
        )
        changed_npis = materialize(
            changes.find_mismatched_rows(old_costs, new_costs).select("npi").distinct()
        )
        warehouse.replace_rows(
            _COSTS,
            changed_npis,
            new_costs.join(changed_npis, "npi", "left_semi"),
            target_state,
        )

    cost_columns = (*individual.KEY, *VARIATION_COST_COLUMNS)
    unaffected_costs = warehouse.read(_COSTS).join(
        warehouse.read(_REFRESHED), "npi", "left_anti"
    )
    return (
        warehouse.read(_COST_CHANGES)
        .selectExpr(*cost_columns, "change")
        .union(unaffected_costs.selectExpr(*cost_columns, "'same'"))
    )


def _publish_providers_to_refresh(
    warehouse: Warehouse, after: UpdatedStages, base: str
) -> DataFrame:
    """Publish the providers whose stored costs may be stale.

    These are the providers affected by the current feeds plus those from earlier refreshes, or all providers if
    the stored costs were computed from different inputs.
    """
    providers = after.affected_providers
    metadata = warehouse.notes(_COSTS)
    if metadata.get("base") == base:
        providers = providers.union(warehouse.read(_REFRESHED))
    elif metadata.get("resume_key") != base:
        providers = (
            warehouse.read(_COSTS)
            .select("npi")
            .union(after.costed_rates.select("npi"))
            .union(providers)
        )
    return warehouse.publish(_REFRESHED, providers.distinct())
