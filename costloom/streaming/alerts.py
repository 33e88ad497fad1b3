"""Streaming alerts for anomalous rates. Each alert is appended to its table exactly once."""

from pyspark.sql import DataFrame, SparkSession

from costloom.columns import RATE, RATE_KEY
from costloom.functions.rates import IS_COMPONENT, IS_GLOBAL
from costloom.functions.time import MICROS_PER_HOUR
from costloom.operators import changes
from costloom.operators.components import PEER_KEY, find_undercut_pairs
from costloom.operators.joins import null_safe_join, prepare_for_skew_join
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize, release
from costloom.sources.warehouse import Warehouse
from costloom.streaming.feed import FILES_PER_BATCH, MICROS_PER_WEEK, UpdateStream

_ALERT_KEY = ("npi", "tin_value", "billing_code")
_ALERT_KEY_DDL = "npi bigint, tin_value string, billing_code string"
_PRICE_JUMP_SCHEMA = f"""
    update_id bigint, published_at timestamp, {_ALERT_KEY_DDL}, base_rate double, new_rate double, direction string
"""
_UNDERCUT_SCHEMA = f"""
    global_update_id bigint, component_update_id bigint, {_ALERT_KEY_DDL}, global_rate double, component_rate double
"""


def stream_price_jump_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
    factor: float = 2.0,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit an alert for each new rate above ``base_rate * factor`` or below ``base_rate / factor``.

    The rate file's highest rates are published as ``base_rates`` and recomputed only when the file or rules change.
    """
    table = "price_jump_alerts"
    stream = UpdateStream(
        Inputs(spark, input_dir),
        Warehouse(spark, output_dir).section(rules.name),
        files_per_batch,
    )
    metadata = {"source": repr((stream.inputs.fingerprint("negotiated_rates"), rules))}
    if stream.warehouse.notes("base_rates") != metadata:
        stream.warehouse.publish(
            "base_rates",
            changes.base_rates(stream.inputs.usable_rates(rules)),
            notes=metadata,
        )
    base_rates = stream.warehouse.read("base_rates")
    direction_expr = f"""
        CASE WHEN new_rate > base_rate * {factor}D THEN 'up' WHEN new_rate < base_rate / {factor}D THEN 'down' END
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        joined_df = null_safe_join(batch_df, base_rates, RATE_KEY).selectExpr(
            "update_id",
            "published_at",
            *_ALERT_KEY,
            "base_rate",
            "new_rate",
            f"{direction_expr} AS direction",
        )
        week_expr = f"unix_micros(published_at) div {MICROS_PER_WEEK} AS week"
        stream.append_missing(
            table,
            joined_df.filter("direction IS NOT NULL").selectExpr("*", week_expr),
            ["update_id"],
        )

    rates = changes.filter_valid_upserts(stream.updates, rules).selectExpr(
        "update_id", "published_at", *RATE_KEY, f"{RATE} AS new_rate"
    )
    stream.for_each_batch(table, rates, process_batch)
    return stream.read_weeks(table, _PRICE_JUMP_SCHEMA)


def stream_component_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
    within_hours: int = 168,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit an alert when a component rate exceeds a matching global rate published within ``within_hours`` of it.

    The two rates can arrive in either order with unbounded delay, so updates are persisted in a history table.
    Each batch reads only the relevant week partitions and peer keys from it.
    """
    table = "component_alerts"
    history_table = "component_alert_updates"
    stream = UpdateStream(
        Inputs(spark, input_dir),
        Warehouse(spark, output_dir).section(rules.name),
        files_per_batch,
    )
    window_micros = within_hours * MICROS_PER_HOUR

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_with_week = batch_df.selectExpr(
            "*", f"moment div {MICROS_PER_WEEK} AS week"
        )
        window_weeks = -(-window_micros // MICROS_PER_WEEK)
        batch_weeks = stream.append_missing(
            history_table, batch_with_week, ["update_id"]
        )
        weeks = {
            w
            for week in batch_weeks
            for w in range(week - window_weeks, week + window_weeks + 1)
        }
        peer_keys = prepare_for_skew_join(batch_df.selectExpr(*PEER_KEY).distinct())
        candidates = materialize(
            stream.read_weeks(history_table, batch_df.schema, weeks).join(
                peer_keys, list(PEER_KEY), "left_semi"
            )
        )
        stream.append_missing(
            table,
            _find_undercuts_in_window(candidates, window_micros),
            ["global_update_id", "component_update_id"],
        )
        release(candidates)

    rates = changes.filter_valid_upserts(stream.updates, rules).selectExpr(
        "update_id",
        "unix_micros(published_at) AS moment",
        *PEER_KEY,
        "service_codes AS places",
        f"{RATE} AS rate",
        f"{IS_GLOBAL} AS is_global",
        f"{IS_COMPONENT} AS is_component",
    )
    stream.for_each_batch(
        table, rates.filter("is_global OR is_component"), process_batch
    )
    return stream.read_weeks(table, _UNDERCUT_SCHEMA)


def _find_undercuts_in_window(updates: DataFrame, reach: int) -> DataFrame:
    """Find component rates that exceed a matching global rate published within ``reach`` microseconds.

    The range join uses time buckets of width ``reach``, so matches fall in the same or adjacent buckets.
    """

    def build_join_side(role: str, bucket_expr: str) -> DataFrame:
        aliased_columns = (
            f"{column} AS {role}_{column}"
            for column in ("update_id", "moment", "places", "rate")
        )
        return updates.filter(f"is_{role}").selectExpr(
            *PEER_KEY, *aliased_columns, f"{bucket_expr} AS span"
        )

    time_bucket = f"moment div {max(reach, 1)}"
    global_rates = build_join_side("global", time_bucket)
    component_rates = build_join_side(
        "component", f"explode(sequence({time_bucket} - 1, {time_bucket} + 1))"
    )
    return (
        find_undercut_pairs(global_rates, component_rates, (*PEER_KEY, "span"))
        .filter(f"abs(global_moment - component_moment) <= {reach}")
        .selectExpr("*", f"global_moment div {MICROS_PER_WEEK} AS week")
        .selectExpr(
            "global_update_id",
            "component_update_id",
            *_ALERT_KEY,
            "global_rate",
            "component_rate",
            "week",
        )
    )
