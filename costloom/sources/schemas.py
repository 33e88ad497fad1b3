"""Schema definitions and schema validation for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from costloom.columns import (
    PROVIDER_DETAIL_COLUMNS,
    TAXONOMY_COLUMNS,
    VARIATION_COLUMNS,
)
from costloom.errors import SchemaError

Schema = Mapping[str, str]

NEGOTIATED_RATES: Schema = {
    "npi": "bigint",
    "tin_value": "string",
    "tin_type": "string",
    "billing_class": "string",
    "billing_code": "string",
    "billing_code_type": "string",
    "billing_code_type_version": "string",
    "billing_code_modifier": "array<string>",
    "service_codes": "array<string>",
    "negotiation_arrangement": "string",
    "negotiated_type": "string",
    "negotiated_rates_list": "array<double>",
    "negotiated_rates_max": "double",
    "negotiated_rates_min": "double",
    "name": "string",
    "description": "string",
    "expiration_date": "string",
    "additional_information": "string",
    "bundled_codes": "array<string>",
    "covered_services": "array<string>",
}

RATE_UPDATES: Schema = {
    "update_id": "bigint",
    "published_at": "timestamp",
    "received_at": "timestamp",
    "change_kind": "string",
    **NEGOTIATED_RATES,
}

RATE_DOCUMENTS: Schema = {
    "doc_id": "bigint",
    "file_name": "string",
    "doc_kind": "string",
    "payload": "string",
}

PROVIDER_REGISTRY: Schema = {
    "npi_int": "bigint",
    **dict.fromkeys(
        ("npi", "entity_type_code", *PROVIDER_DETAIL_COLUMNS, *TAXONOMY_COLUMNS),
        "string",
    ),
}

REGISTRY_UPDATES: Schema = {
    "change_id": "bigint",
    "changed_on": "date",
    "change_kind": "string",
    **PROVIDER_REGISTRY,
}

PROVIDER_TAXONOMY: Schema = dict.fromkeys(
    ("code", "classification", "display_name"), "string"
)

SPECIALTY_CODE_MAP: Schema = dict.fromkeys(
    ("specialty_code", "service_code", "name"), "string"
)

ENCOUNTER_STRUCTURE: Schema = {
    **dict.fromkeys(VARIATION_COLUMNS, "string"),
    "internal_service_code": "string",
    "encounter_group_code": "string",
    "code_type": "string",
    "billing_code": "string",
    "submission_format": "string",
    "modifier": "string",
    "priority": "int",
    "weight": "double",
    "min_cost": "double",
    "max_cost": "double",
}

CONTRIBUTING_COSTS: Schema = {
    **dict.fromkeys(VARIATION_COLUMNS, "string"),
    **dict.fromkeys(("min", "max", "average", "median"), "double"),
}

INPUTS: Mapping[str, Schema] = {
    "negotiated_rates": NEGOTIATED_RATES,
    "rate_updates": RATE_UPDATES,
    "rate_documents": RATE_DOCUMENTS,
    "provider_registry": PROVIDER_REGISTRY,
    "registry_updates": REGISTRY_UPDATES,
    "provider_taxonomy": PROVIDER_TAXONOMY,
    "specialty_code_map": SPECIALTY_CODE_MAP,
    "encounter_structure": ENCOUNTER_STRUCTURE,
    "contributing_costs": CONTRIBUTING_COSTS,
}


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark's readers."""
    return ", ".join(f"`{column}` {data_type}" for column, data_type in schema.items())


def enforce_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select exactly the declared columns of ``df``, raising ``SchemaError`` if any is missing or has the wrong type.

    Passing the schema to Spark's reader is not enough: it fills missing columns with nulls, so the
    job would run to completion and publish empty results.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in schema.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"table {table_name}: {'; '.join(mismatches)}")
    return df if list(actual_types) == list(schema) else df.select(*schema)
