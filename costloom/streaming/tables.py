"""Streaming jobs that maintain rate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from costloom.columns import RATE, RATE_KEY
from costloom.concurrency import run_concurrently
from costloom.functions.rates import ACCEPTED, IS_DELETE
from costloom.operators.rates import with_outcome
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs
from costloom.sources.schemas import NEGOTIATED_RATES
from costloom.sources.warehouse import Warehouse
from costloom.streaming.feed import FILES_PER_BATCH, UpdateStream

_LATEST_RATES_TABLE = "latest_rates"


def stream_rate_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append deduplicated upserts to ``accepted_updates``, or to ``quarantined_updates`` with a rejection reason."""
    stream = UpdateStream(
        Inputs(spark, input_dir),
        Warehouse(spark, output_dir).section(rules.name),
        files_per_batch,
    )
    upserts = stream.updates.filter(f"NOT {IS_DELETE}").selectExpr(
        "update_id", "published_at", *NEGOTIATED_RATES
    )
    validated_df = with_outcome(upserts, stream.inputs.spec, rules)
    accepted_df = (
        validated_df.filter(f"outcome = '{ACCEPTED}'")
        .drop("outcome")
        .dropDuplicates(["update_id"])
    )
    rejected_df = validated_df.filter(f"outcome != '{ACCEPTED}'").dropDuplicates(
        ["update_id"]
    )
    result_df, _ = run_concurrently(
        spark,
        lambda: stream.append_to("accepted_updates", accepted_df),
        lambda: stream.append_to("quarantined_updates", rejected_df),
    )
    return result_df


def stream_latest_rates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest published rate for each changed rate key, regardless of arrival order.

    Each batch appends its latest change per key to ``latest_rates``, which is compacted periodically.
    :func:`read_latest_rates` returns the rates as of the last batch. Deleted keys are retained as tombstones
    so that an older, late-arriving upsert cannot restore them.
    """
    stream = UpdateStream(
        Inputs(spark, input_dir), Warehouse(spark, output_dir), files_per_batch
    )
    changes = stream.updates.selectExpr(
        *RATE_KEY,
        "published_at",
        "update_id",
        f"{IS_DELETE} AS deleted",
        f"{RATE} AS rate",
        "published_at AS first_published_at",
    )
    stream.for_each_batch(
        _LATEST_RATES_TABLE,
        changes,
        lambda batch_df, _: stream.warehouse.append(
            _LATEST_RATES_TABLE, batch_df, _get_latest_per_key
        ),
    )
    return read_latest_rates(stream.warehouse)


def read_latest_rates(warehouse: Warehouse) -> DataFrame:
    """Return the latest rate per key written by :func:`stream_latest_rates`, excluding deleted keys."""
    change_log = warehouse.read(_LATEST_RATES_TABLE)
    active_rates = (
        _get_latest_per_key(change_log)
        if warehouse.current(_LATEST_RATES_TABLE).kept
        else change_log
    ).filter("NOT deleted")
    return active_rates.selectExpr(
        "update_id", *RATE_KEY, "rate", "published_at", "first_published_at"
    )


def _get_latest_per_key(changes: DataFrame) -> DataFrame:
    latest_df = changes.groupBy(*RATE_KEY).agg(
        expr("max(struct(published_at, update_id, deleted, rate)) AS last_change"),
        expr("min(first_published_at) AS first_published_at"),
    )
    return latest_df.selectExpr(*RATE_KEY, "last_change.*", "first_published_at")
