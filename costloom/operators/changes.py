"""Change data capture (CDC): apply change feeds to snapshots and reconstruct table history."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.columns import RATE, RATE_KEY, STATE, TAXONOMY_COLUMNS
from costloom.functions.rates import IS_DELETE, is_usable
from costloom.functions.time import utc_date
from costloom.operators import ordered
from costloom.operators.joins import null_safe_join
from costloom.rules import Rules

# Cost differences up to this value are treated as rounding error.
COST_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ChangeFeed:
    """The columns of a change feed that identify the target rows (``key``) and sequence the changes (``order``)."""

    key: tuple[str, ...]
    order: tuple[str, ...]


RATE_FEED = ChangeFeed(RATE_KEY, ("published_at", "update_id"))
REGISTRY_FEED = ChangeFeed(("npi_int",), ("changed_on", "change_id"))


def get_latest_changes(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest change per key. Deletes remain as tombstones so a late, older upsert cannot restore a key."""
    newest_first = [f"{column} DESC" for column in feed.order]
    return ordered.top_n_per_group(changes, feed.key, newest_first, 1).drop("rank")


def apply_changes(
    snapshot: DataFrame, latest_changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Upsert or delete all rows for each changed key. Feed-only columns are null in unchanged rows."""
    unchanged = null_safe_join(snapshot, latest_changes, feed.key, "left_anti")
    return unchanged.unionByName(
        latest_changes.filter(f"NOT {IS_DELETE}"), allowMissingColumns=True
    )


def apply(snapshot: DataFrame, changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Apply all ``changes`` to ``snapshot``, keeping only the snapshot's columns."""
    return apply_changes(snapshot, get_latest_changes(changes, feed), feed).selectExpr(
        *snapshot.columns
    )


def filter_valid_upserts(updates: DataFrame, rules: Rules) -> DataFrame:
    """Return the upserts that have a usable rate. Also supports streaming DataFrames."""
    return updates.filter(f"NOT {IS_DELETE}").filter(is_usable(rules))


def base_rates(usable_rates: DataFrame) -> DataFrame:
    """Return the maximum rate per rate key as ``base_rate``, the baseline that updates are compared with."""
    return usable_rates.groupBy(*RATE_KEY).agg(expr(f"max({RATE}) AS base_rate"))


def compare_costs(
    old: DataFrame, new: DataFrame, keys: Sequence[str], cost_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key in either table, with the ``new`` columns, each ``old_<cost>`` and the ``change`` type."""
    old_costs = old.selectExpr(
        *keys, *(f"{cost} AS old_{cost}" for cost in cost_columns), "true AS in_old"
    )
    is_changed = " OR ".join(
        f"coalesce(abs({cost} - old_{cost}) > {COST_TOLERANCE}, NOT {cost} <=> old_{cost})"
        for cost in cost_columns
    )
    change_type = f"""
        CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed'
        WHEN {is_changed} THEN 'changed' ELSE 'same' END
    """
    joined = null_safe_join(
        old_costs, new.selectExpr("*", "true AS in_new"), keys, "full"
    )
    return joined.selectExpr("* EXCEPT (in_old, in_new)", f"{change_type} AS change")


def find_mismatched_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two tables."""
    combined = old.selectExpr("*", "-1 AS gain").unionByName(
        new.selectExpr("*", "1 AS gain")
    )
    return (
        combined.groupBy(*old.columns)
        .agg(expr("sum(gain) AS gain"))
        .filter("gain != 0")
        .drop("gain")
    )


def build_rate_periods(updates: DataFrame) -> DataFrame:
    """Build the validity periods (SCD Type 2 history) of the published rates."""
    regular, skewed = ordered.split_large_groups(updates, RATE_KEY)
    periods = _build_periods(regular, ordered.previous_in_task)
    return (
        periods
        if skewed is None
        else periods.unionByName(_build_periods(skewed, ordered.previous_in_slices))
    )


def _build_periods(
    updates: DataFrame, with_previous: Callable[..., DataFrame]
) -> DataFrame:
    deleted = f"max_by({IS_DELETE}, update_id)"
    versions = updates.groupBy(*RATE_KEY, "published_at").agg(
        expr("max(update_id) AS update_id"),
        expr(
            f"struct({deleted} AS deleted, if({deleted}, NULL, max_by({RATE}, update_id)) AS rate) AS state"
        ),
    )
    state_changes = with_previous(versions, RATE_KEY, ["published_at"], "state").filter(
        "NOT state <=> previous"
    )
    periods = with_previous(
        state_changes.drop("previous"),
        RATE_KEY,
        ["-unix_micros(published_at)"],
        "published_at",
    )
    return periods.filter("NOT state.deleted").selectExpr(
        "update_id",
        *RATE_KEY,
        "state.rate",
        "published_at AS valid_from",
        "previous AS valid_to",
    )


def join_registry_as_of(
    updates: DataFrame, registry: DataFrame, registry_updates: DataFrame
) -> DataFrame:
    """Join each distinct update to its provider's registry entry as of the publication date.

    Publication dates and change dates are merged into one timeline per provider, with at most two rows per day
    regardless of update volume. The updates are then equi-joined to the timeline on provider and date.
    """
    published = updates.selectExpr(
        "update_id", "npi", "published_at", f"{utc_date('published_at')} AS day"
    )
    fields = f"struct(entity_type_code, {STATE} AS state, {TAXONOMY_COLUMNS[0]} AS taxonomy_code)"
    initial_entries = registry.selectExpr(
        "npi_int AS npi",
        f"struct(bigint(NULL) AS change_id, {fields} AS fields) AS entry",
    )
    changed_entries = get_latest_changes(
        registry_updates, ChangeFeed(("npi_int", "changed_on"), ("change_id",))
    ).selectExpr(
        "npi_int AS npi",
        "changed_on AS day",
        f"struct(change_id, if({IS_DELETE}, NULL, {fields}) AS fields) AS entry",
    )
    lookup_dates = published.selectExpr("npi", "day", "true AS asked").distinct()
    # Nulls sort first, so the initial entry precedes all dates and a change precedes the lookup row for its date.
    effective_entry = "last(entry, true) OVER (PARTITION BY npi ORDER BY day, asked ROWS UNBOUNDED PRECEDING)"
    as_of_entries = (
        changed_entries.unionByName(initial_entries, allowMissingColumns=True)
        .unionByName(lookup_dates, allowMissingColumns=True)
        .selectExpr("npi", "day", "asked", f"{effective_entry} AS entry")
        .filter("asked")
    )
    status = "CASE WHEN entry IS NULL THEN 'unknown' WHEN entry.fields IS NULL THEN 'deleted' ELSE 'registered' END"
    return (
        published.distinct()
        .join(as_of_entries, ["npi", "day"], "left")
        .selectExpr(
            "update_id",
            "npi",
            "published_at",
            f"{status} AS status",
            "entry.fields.*",
            "entry.change_id",
        )
    )
