"""Reference SQL definitions of job results, for DuckDB.

Each file in a package's ``sql`` directory defines one result, written for clarity rather than performance.
Tests compare the Spark jobs against them. A definition references input tables and other definitions by name;
``"name@variant"`` evaluates ``name`` with the variant's relations overriding the defaults.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_VARIANTS = {
    "revised": {"rule_values": "revised_rule_values"},
    "other_plans": {"negotiated_rates": "flatten_rate_documents"},
    "updated_rates": {"negotiated_rates": "updated_rates"},
    "updated_inputs": {
        "negotiated_rates": "updated_rates",
        "provider_registry": "upsert_registry_updates",
    },
}


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_sql_definition(name: str) -> bool:
    """Return whether the job ``name`` has a SQL definition."""
    return name in _files()


def build_sql_definition(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a single query for ``name`` with its dependencies as CTEs, so that it reads only input tables."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation in ctes:
            return
        if overrides and relation in overrides:
            ctes[relation] = build_sql_definition(overrides[relation])
        elif "@" in relation:
            base_name, variant = relation.split("@")
            ctes[relation] = build_sql_definition(base_name, _VARIANTS[variant])
        elif has_sql_definition(relation):
            for dependency in re.findall(
                r'\b(?:FROM|JOIN)\s+"?([\w@]+)', _files()[relation]
            ):
                add_cte(dependency)
            ctes[relation] = _files()[relation]

    add_cte(name)
    cte_sql = ",\n".join(
        f'"{cte_name}" AS MATERIALIZED (\n{sql}\n)' for cte_name, sql in ctes.items()
    )
    return f'WITH {cte_sql}\nSELECT * FROM "{name}"'
