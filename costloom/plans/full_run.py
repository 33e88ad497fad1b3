"""The end-to-end cost pipeline, from the six inputs to the linked costs."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from costloom.plans.stages import COST_INPUTS, Stages
from costloom.rules import BASE, Rules
from costloom.sources.inputs import Inputs

STAGE_TABLES = (
    "encounter_mapping",
    "imported_rates",
    "clean_rates",
    "merged_rates",
    "specialty_matched_rates",
    "component_checked_rates",
    "spec_coverage",
    "covered_spec",
    "encounter_rates",
    "generic_code_stats",
    "generic_group_costs",
    "generic_variation_costs",
    "complete_generic_variations",
    "contributing_rollup",
    "generic_cost_listing",
    "generic_cost_report",
    "provider_code_stats",
    "provider_group_costs",
    "provider_variation_costs",
    "linked_encounter_costs",
)

# Stages whose job name differs from their table name.
_JOB_NAMES = {
    "encounter_mapping": "prepare_encounter_mapping",
    "imported_rates": "import_rate_file",
    "encounter_rates": "prepare_encounter_rates",
}


def get_stage_name(table: str) -> str:
    """Return the stage name for the run log, which is the name of the standalone job that computes ``table``."""
    return _JOB_NAMES.get(table, table)


def full_cost_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Rules = BASE,
    label: str = "",
) -> DataFrame:
    """Publish every pipeline stage as a table, along with a run log of their row counts.

    A rerun with the same output directory reuses the stages completed with the same input files and rules, and
    computes the rest. Pass a new ``label`` to recompute every stage.
    """
    inputs = Inputs(spark, input_dir).require(*COST_INPUTS)
    resume_key = repr((label, inputs.fingerprint(*COST_INPUTS), rules))
    warehouse = (
        Stages(inputs, rules, output_dir, STAGE_TABLES, resume_key).run().warehouse
    )
    run_log = {
        "stage": [get_stage_name(table) for table in STAGE_TABLES],
        "row_count": [warehouse.current(table).rows for table in STAGE_TABLES],
    }
    return warehouse.publish("run_log", spark.createDataFrame(pa.table(run_log)))
