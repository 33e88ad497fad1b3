"""Builders for small test input tables. All providers, tax IDs, codes and prices are synthetic."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from costloom import columns
from costloom.sources import schemas

Record = dict[str, Any]

TABLES = schemas.INPUTS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


def make_arrow_table(records: Iterable[Record], schema: schemas.Schema) -> pa.Table:
    fields = [(column, _ARROW_TYPES[data_type]) for column, data_type in schema.items()]
    return pa.Table.from_pylist(list(records), pa.schema(fields))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"key string, value double"``."""
    column_types = dict(field.split() for field in schema.split(","))
    return spark.createDataFrame(
        make_arrow_table((dict(zip(column_types, row)) for row in rows), column_types)
    )


def write_inputs(folder: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    for name in TABLES:
        add_file(folder, name, tables.pop(name, ()))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def add_file(folder: Path | str, table: str, records: Iterable[Record]) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(records, TABLES[table]),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def rate(
    amount: float | None,
    code: str | None = "A",
    modifiers=("",),
    places=("11",),
    npi=1,
    **other,
) -> Record:
    return {
        "npi": npi,
        "tin_value": "T1",
        "tin_type": "ein",
        "billing_class": "professional",
        "billing_code": code,
        "billing_code_type": "CPT",
        "billing_code_modifier": modifiers,
        "service_codes": places,
        "negotiation_arrangement": "ffs",
        "negotiated_type": "negotiated",
        "negotiated_rates_list": [amount],
        "negotiated_rates_max": amount,
        "negotiated_rates_min": amount,
        "name": f"Service {code}",
        **other,
    }


def update(
    update_id: int, day: float, amount: float | None, kind: str = "upsert", **other
) -> Record:
    timestamp = NEW_YEAR + timedelta(days=day)
    change = {
        "update_id": update_id,
        "published_at": timestamp,
        "received_at": timestamp,
        "change_kind": kind,
    }
    return {**change, **rate(amount, **other)}


def provider(
    npi: int,
    entity_type: str | None = "1",
    specialties=("S1",),
    state="QA",
    city="Town",
    **other,
) -> Record:
    return {
        "npi_int": npi,
        "npi": str(npi),
        "entity_type_code": entity_type,
        columns.STATE: state,
        columns.CITY: city,
        **dict(zip(columns.TAXONOMY_COLUMNS, specialties)),
        **other,
    }


def make_registry_change(
    change_id: int, day: int, npi: int, kind: str = "upsert", **other
) -> Record:
    changed_on = date(2025, 1, 1) + timedelta(days=day)
    return {
        "change_id": change_id,
        "changed_on": changed_on,
        "change_kind": kind,
        **provider(npi, **other),
    }


def make_variation(code: str | None) -> Record:
    return dict(
        zip(columns.VARIATION_COLUMNS, ("Imaging", "E1", "Scan", code, f"Scan {code}"))
    )


def line(
    code: str | None, group="G1", side="Professional", modifier="", of="V1", **other
) -> Record:
    return {
        **make_variation(of),
        "internal_service_code": "7",
        "encounter_group_code": group,
        "code_type": "CPT",
        "billing_code": code,
        "submission_format": side,
        "modifier": modifier,
        "priority": 1,
        "weight": 1.0,
        **other,
    }


def write_market(
    folder: Path, rates: list[Record], lines: list[Record], **tables: Iterable[Record]
) -> str:
    """Write inputs where providers 1 and 3 are professionals, 2 is a facility, and all perform every service."""
    codes = {record["billing_code"] for record in rates}
    defaults = {
        "provider_registry": [provider(1), provider(2, "2"), provider(3)],
        "provider_taxonomy": [
            {"code": "S1", "classification": "Radiology", "display_name": "Radiologist"}
        ],
        "specialty_code_map": [
            {"specialty_code": "S1", "service_code": code, "name": "Radiology"}
            for code in codes
        ],
    }
    return write_inputs(
        folder,
        negotiated_rates=rates,
        encounter_structure=lines,
        **{**defaults, **tables},
    )
