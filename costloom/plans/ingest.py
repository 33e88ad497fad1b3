"""Jobs that ingest and validate payer rate files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from costloom.columns import RATE
from costloom.concurrency import run_concurrently
from costloom.errors import IntegrityError
from costloom.functions.rates import ACCEPTED
from costloom.functions.text import to_partition_name
from costloom.operators import documents
from costloom.operators.rates import with_outcome
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize
from costloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def flatten_rate_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten nested JSON rate files into ``flat_rates``, one row per provider and service, partitioned by file.

    Nothing is dropped silently: ``unreadable_documents`` quarantines truncated payloads and type mismatches, and
    ``unknown_provider_groups`` counts references to groups that are not defined in their file.
    """
    warehouse = Warehouse(spark, output_dir)
    parsed = materialize(
        documents.parse_payloads(Inputs(spark, input_dir).rate_documents)
    )
    # Keep the file_name column, since it cannot always be recovered from the partition value.
    flat = (
        documents.flatten(parsed)
        .selectExpr("*", f"{to_partition_name('file_name')} AS file")
        .hint("rebalance", "file")
    )
    published, *_ = run_concurrently(
        spark,
        lambda: warehouse.publish("flat_rates", flat, partition_by=["file"]),
        lambda: warehouse.publish("unreadable_documents", documents.quarantine(parsed)),
        lambda: warehouse.publish(
            "unknown_provider_groups", documents.find_undefined_groups(parsed)
        ),
    )
    for table in ("unreadable_documents", "unknown_provider_groups"):
        errors = warehouse.current(table)
        if errors.rows:
            log.warning(
                "%s %s; see %s", errors.rows, table.replace("_", " "), errors.path
            )
    return published.drop("file")


def validate_rates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
) -> DataFrame:
    """Split a rate file into ``accepted_rates`` and ``quarantined_rates``, and count validation outcomes per TIN.

    ``rate_outcomes`` is computed from the two published tables, and the job fails unless their row counts reconcile
    with the input. It also counts rows whose stated maximum price differs from the maximum of their price list.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir).section(rules.name)
    validated = with_outcome(inputs.rates, inputs.spec, rules)
    accepted, quarantined, rows_read = run_concurrently(
        spark,
        lambda: warehouse.publish(
            "accepted_rates",
            validated.filter(f"outcome = '{ACCEPTED}'").drop("outcome"),
        ),
        lambda: warehouse.publish(
            "quarantined_rates", validated.filter(f"outcome != '{ACCEPTED}'")
        ),
        inputs.rates.count,
    )
    rows_written = (
        warehouse.current("accepted_rates").rows
        + warehouse.current("quarantined_rates").rows
    )
    if rows_written != rows_read:
        raise IntegrityError(
            f"read {rows_read} rates, but accepted and refused {rows_written}"
        )
    written = quarantined.unionByName(
        accepted.selectExpr("*", f"'{ACCEPTED}' AS outcome")
    )
    outcome_counts = written.groupBy("tin_value", "outcome").agg(
        expr("count(*) AS rate_rows"),
        expr(
            f"count_if(NOT {RATE} <=> array_max(negotiated_rates_list)) AS list_mismatches"
        ),
    )
    return warehouse.publish("rate_outcomes", outcome_counts)
