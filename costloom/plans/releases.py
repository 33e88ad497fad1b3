"""Jobs that publish versioned releases of the cost tables, which consumers read from ``<output>/<table>``."""

import logging
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from costloom.concurrency import run_concurrently
from costloom.operators import price_changes
from costloom.operators.price_changes import Tolerance
from costloom.plans.linking import LINK_TABLES, link_tables
from costloom.plans.stages import COST_INPUTS, Stages
from costloom.plans.updated_stages import UpdatedStages
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs
from costloom.sources.releases import ReleaseStore, TableWriter
from costloom.sources.scratch import scope

log = logging.getLogger(__name__)

_LINKED_TABLE = "linked_encounter_costs"


def publish_cost_releases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
    prune: bool = False,
) -> DataFrame:
    """Publish the ``opening`` release, then ``updated`` with the rate updates applied, and list the stored tables.

    A release contains the linked costs and their four source tables. The second release rematches only the changed
    rates. The job is idempotent: a rerun writes only what is missing. ``prune`` deletes the superseded tables
    written by this run, and logs the locations of those written by earlier runs.
    """
    store = ReleaseStore(spark, output_dir)
    opening_stages = Stages(
        Inputs(spark, input_dir).require(*COST_INPUTS, "rate_updates"), rules
    )
    with scope():
        _publish_release(store, "opening", opening_stages)
        _publish_release(store, "updated", UpdatedStages(opening_stages))
    for table in store.prune() if prune else ():
        log.warning(
            "an earlier run wrote %s/%s, which is superseded and may be deleted",
            store.folder,
            table.location,
        )
    return _list_stored_tables(store)


def publish_cost_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    name: str,
    with_updates: bool = False,
    rules: Rules = BASE,
    most_lost: float = 1.0,
    most_jumped: float = 1.0,
    jump_factor: float = 2.0,
) -> DataFrame:
    """Publish a new release called ``name``, optionally with the rate updates applied, and list the stored tables.

    The release is rejected if the fraction of current prices it drops exceeds ``most_lost``, or the fraction it
    changes by more than ``jump_factor`` exceeds ``most_jumped``. This catches rate files that are truncated or priced
    in cents. On rejection, the current release stays active. To accept a rejected release, rerun with higher
    thresholds; its tables are not recomputed.
    """
    tolerance = Tolerance(most_lost, most_jumped, jump_factor)
    store = ReleaseStore(spark, output_dir)
    stages = Stages(Inputs(spark, input_dir).require(*COST_INPUTS), rules)
    with scope():
        _publish_release(
            store, name, UpdatedStages(stages) if with_updates else stages, tolerance
        )
    return _list_stored_tables(store)


def release_price_changes(
    spark: SparkSession, input_dir: str, *, rules: Rules = BASE
) -> DataFrame:
    """Preview how the rate updates would change the price for each provider and variation.

    Each price is classified as added, removed, raised, lowered or the same. The difference is broken down into the
    provider's own cost, the market cost of the other side, and the contributing cost. Nothing is published.
    """
    opening_stages = Stages(
        Inputs(spark, input_dir).require(*COST_INPUTS, "rate_updates"), rules
    )
    runs = (opening_stages, UpdatedStages(opening_stages))
    linked_costs = run_concurrently(
        spark, *(partial(getattr, stages, "cheapest_linked_costs") for stages in runs)
    )
    return price_changes.compare_prices(*linked_costs)


def compare_releases(
    spark: SparkSession, input_dir: str, *, before: str, after: str
) -> DataFrame:
    """Compare each provider's prices between two releases stored in ``input_dir``.

    The result has the same schema as :func:`release_price_changes`. No rate file is read.
    """
    store = ReleaseStore(spark, input_dir)
    return price_changes.compare_prices(
        store.read(_LINKED_TABLE, before), store.read(_LINKED_TABLE, after)
    )


def _publish_release(
    store: ReleaseStore, name: str, stages: Stages, tolerance: Tolerance = Tolerance()
) -> None:
    def build_release(write_table: TableWriter) -> None:
        write_tasks = (
            partial(write_table, table, partial(getattr, stages, table))
            for table in LINK_TABLES
        )
        source_tables = run_concurrently(store.spark, *write_tasks)
        linked_costs = write_table(
            _LINKED_TABLE,
            lambda: link_tables(*source_tables, stages.provider_details, stages.rules),
        )
        if (
            not tolerance.allows_anything
            and (current_release := store.current()) is not None
        ):
            price_changes.verify_within_tolerance(
                price_changes.compare_prices(
                    store.read(_LINKED_TABLE, current_release), linked_costs
                ),
                tolerance,
            )

    feeds = ["rate_updates"] if isinstance(stages, UpdatedStages) else []
    store.publish(
        name,
        repr((stages.inputs.fingerprint(*COST_INPUTS, *feeds), stages.rules)),
        build_release,
    )


def _list_stored_tables(store: ReleaseStore) -> DataFrame:
    return store.spark.createDataFrame(
        pa.Table.from_pylist([table._asdict() for table in store.tables()])
    )
