"""Streaming aggregations over the rate change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from costloom.columns import RATE
from costloom.functions.rates import IS_DELETE, IS_GLOBAL
from costloom.functions.time import hours_between, utc_date
from costloom.operators import changes, providers
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs
from costloom.sources.warehouse import Warehouse
from costloom.streaming.feed import FILES_PER_BATCH, UpdateStream


def stream_daily_feed_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    late_after_hours: int = 24,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain counts of deliveries, distinct updates, deletes and late updates per day and rate type.

    Rows are grouped by publication date regardless of arrival time, so late data increases past days' counts.
    """
    table = "daily_feed_profile"
    stream = UpdateStream(
        Inputs(spark, input_dir), Warehouse(spark, output_dir), files_per_batch
    )
    deliveries = stream.updates.selectExpr(
        "update_id",
        f"{utc_date('published_at')} AS day",
        "negotiated_type",
        f"{IS_DELETE} AS deleted",
        f"{hours_between('published_at', 'received_at')} > {late_after_hours} AS late",
    )
    deduped_df = deliveries.dropDuplicates(["update_id"])
    profile = (
        deliveries.selectExpr("*", "false AS once")
        .unionByName(deduped_df.selectExpr("*", "true AS once"))
        .groupBy("day", "negotiated_type")
        .agg(
            expr("count_if(NOT once) AS deliveries"),
            expr("count_if(once) AS updates"),
            expr("count_if(once AND deleted) AS deletes"),
            expr("count_if(once AND late) AS late_updates"),
        )
    )
    stream.for_each_batch(
        table,
        profile,
        lambda totals, _: stream.warehouse.publish(table, totals),
        mode="complete",
    )
    return stream.warehouse.read(table)


def stream_specialty_rate_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the min, max and mean of newly published global rates per service and performing specialty."""
    table = "specialty_rate_stats"
    stream = UpdateStream(
        Inputs(spark, input_dir),
        Warehouse(spark, output_dir).section(rules.name),
        files_per_batch,
    )
    warehouse = stream.warehouse
    specialty_services = providers.get_performed_services(
        stream.inputs.specialty_map, trim_billing_codes=True
    )
    specialty_services = specialty_services.selectExpr(
        "specialty", "billing_code"
    ).distinct()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The totals and batch ID are committed atomically, so a replayed batch is never counted twice.
        if warehouse.notes(table).get("batch") == batch_id:
            return
        partial_stats = providers.join_performing_specialties(
            batch_df, stream.inputs.registry, specialty_services
        ).selectExpr(
            "specialty AS specialty_code",
            "billing_code",
            "1L AS updates",
            *(
                f"{RATE} AS {column}"
                for column in ("lowest_rate", "highest_rate", "rate_sum")
            ),
        )
        if batch_id > 0:
            partial_stats = partial_stats.unionByName(warehouse.read(table))
        totals = partial_stats.groupBy("specialty_code", "billing_code").agg(
            expr("sum(updates) AS updates"),
            expr("min(lowest_rate) AS lowest_rate"),
            expr("max(highest_rate) AS highest_rate"),
            expr("sum(rate_sum) AS rate_sum"),
        )
        warehouse.publish(table, totals, notes={"batch": batch_id})

    rates = changes.filter_valid_upserts(stream.updates, rules).filter(IS_GLOBAL)
    deduped_df = rates.selectExpr(
        "update_id", "npi", "billing_code", RATE
    ).dropDuplicates(["update_id"])
    stream.for_each_batch(table, deduped_df, merge_batch)
    return warehouse.read(table).selectExpr(
        "* EXCEPT (rate_sum)", "rate_sum / updates AS mean_rate"
    )
