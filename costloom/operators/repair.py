"""Normalize formatting, array order and billing code names so that costing does not drop or split valid rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, struct

from costloom.operators.alike import merge_duplicates
from costloom.sources.schemas import NEGOTIATED_RATES
from costloom.sources.scratch import materialize

_CODE_KEY = ["billing_code", "billing_code_type"]
_KEYWORD_COLUMNS = (
    "tin_type",
    "billing_class",
    "negotiation_arrangement",
    "negotiated_type",
)
_NORMALIZE_ARRAY_TEMPLATE = "sort_array(array_distinct(transform(array_compact({}), code -> upper(trim(code)))))"

# Normalization expressions by column. A rate without modifiers applies to the whole service.
_NORMALIZATION_EXPRS = {
    "tin_value": "translate(tin_value, '- ', '')",
    **{column: f"lower(trim({column}))" for column in _KEYWORD_COLUMNS},
    **{column: f"upper(trim({column}))" for column in _CODE_KEY},
    "billing_code_modifier": f"coalesce(nullif({_NORMALIZE_ARRAY_TEMPLATE.format('billing_code_modifier')}, array()), array(''))",
    "service_codes": _NORMALIZE_ARRAY_TEMPLATE.format("service_codes"),
}
_REPAIRED_COLUMNS = (*_NORMALIZATION_EXPRS, "name")


def normalize_rates(rates: DataFrame) -> DataFrame:
    """Normalize rates and apply each code's most frequent name, keeping the original values in a ``before`` struct.

    Ties go to the name that sorts first. Rows with a null code or code type keep their original name.
    """
    normalized_cols = {
        column: expr(expression) for column, expression in _NORMALIZATION_EXPRS.items()
    }
    normalized = rates.withColumn("before", struct(*_REPAIRED_COLUMNS)).withColumns(
        normalized_cols
    )
    name_counts = (
        normalized.groupBy(*_CODE_KEY, "name").count().filter("name IS NOT NULL")
    )
    canonical_names = materialize(
        name_counts.groupBy(*_CODE_KEY).agg(
            expr("min(struct(-count, name)).name AS commonest")
        )
    )
    repaired = normalized.join(canonical_names, _CODE_KEY, "left").withColumn(
        "name", coalesce("commonest", "name")
    )
    return repaired.select(*NEGOTIATED_RATES, "before")


def deduplicate_repaired(repaired: DataFrame) -> DataFrame:
    """Deduplicate repaired rates, recording each rate's input row count in ``source_rows``."""
    return merge_duplicates(
        repaired,
        lambda df: df.groupBy(*NEGOTIATED_RATES).agg(expr("count(*) AS source_rows")),
    )


def count_changes(repaired: DataFrame) -> DataFrame:
    """Count the changed rows for each rate column, returning ``column_name`` and ``changed_rows``."""
    predicates = {
        column: f"NOT {column} <=> before.{column}" for column in _REPAIRED_COLUMNS
    }
    counts = repaired.selectExpr(
        *(
            f"count_if({predicates.get(name, 'false')}) AS {name}"
            for name in NEGOTIATED_RATES
        )
    )
    return counts.unpivot([], list(NEGOTIATED_RATES), "column_name", "changed_rows")
