"""Jobs that repair a flat rate file for costing or pack it for storage."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from costloom.concurrency import run_concurrently
from costloom.errors import IntegrityError
from costloom.operators import packing, repair
from costloom.sources import schemas
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import scope
from costloom.sources.warehouse import Warehouse

_PACKED_TABLES = {
    "provider_groups": packing.PROVIDER_GROUPS,
    "price_lines": packing.PRICE_LINES,
}


def repair_rate_file(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``repaired_rates`` with normalized TINs, keywords, codes and lists, and one canonical name per code.

    Rows are deduplicated after normalization, and ``source_rows`` counts the merged rows. Prices never change.
    ``repair_counts`` reports the number of changed rows per column. To compute costs from the repaired rates, pass
    ``--input negotiated_rates=PATH`` to any job.
    """
    warehouse = Warehouse(spark, output_dir)
    repaired = repair.normalize_rates(Inputs(spark, input_dir).rates)
    published, _ = run_concurrently(
        spark,
        lambda: warehouse.publish(
            "repaired_rates", repair.deduplicate_repaired(repaired)
        ),
        lambda: warehouse.publish("repair_counts", repair.count_changes(repaired)),
    )
    return published


def pack_rate_file(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a rate file as deduplicated ``price_lines`` and the ``provider_groups`` that share them.

    All rows are packed, including invalid ones. Nothing is published unless a round trip reproduces exactly the file's
    distinct rows. Returns ``provider_groups``.
    """
    warehouse = Warehouse(spark, output_dir)
    rates = Inputs(spark, input_dir).rates
    metadata = {"packing": uuid.uuid4().hex}
    with scope():
        packed = packing.pack(rates)
        packing.verify_round_trip(packed, rates)
        for table, df in zip(_PACKED_TABLES, packed):
            warehouse.publish(table, df, notes=metadata)
    return warehouse.read("provider_groups")


def restore_rate_file(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the flat ``restored_rates`` from the two tables that :func:`pack_rate_file` wrote to ``input_dir``."""
    source = Warehouse(spark, input_dir)
    tables = [
        schemas.enforce_schema(source.read(table), schema, table)
        for table, schema in _PACKED_TABLES.items()
    ]
    if source.notes("provider_groups") != source.notes("price_lines"):
        raise IntegrityError(
            f"the groups and lines in {input_dir} were not packed together; pack the file again"
        )
    return Warehouse(spark, output_dir).publish(
        "restored_rates", packing.unpack(packing.PackedRates(*tables))
    )
