"""Parse and flatten the nested JSON rate files published by payers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from costloom.operators.joins import salted_join

_PROVIDER_GROUPS_DDL = "provider_groups: array<struct<npi: array<bigint>, tin: struct<type: {text}, value: {text}>>>"
_PRICE_DDL = """
    negotiated_type: {text}, negotiated_rate: double, expiration_date: {text}, billing_class: {text},
    service_code: array<{text}>, billing_code_modifier: array<{text}>
"""
_PAYLOAD_SCHEMAS = {
    "provider_reference": f"struct<provider_group_id: bigint, {_PROVIDER_GROUPS_DDL}>",
    "in_network": f"""struct<
        negotiation_arrangement: {{text}}, name: {{text}}, billing_code_type: {{text}},
        billing_code_type_version: {{text}}, billing_code: {{text}}, description: {{text}},
        negotiated_rates: array<struct<
            provider_references: array<bigint>, {_PROVIDER_GROUPS_DDL}, negotiated_prices: array<struct<{_PRICE_DDL}>>
        >>
    >""",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_SERVICE_COLUMNS = (
    "billing_code",
    "billing_code_type",
    "billing_code_type_version",
    "negotiation_arrangement",
    "name",
    "description",
)
_FLAT_KEY = (
    "file_name",
    "npi",
    "tin_value",
    "tin_type",
    "billing_class",
    "billing_code",
    "billing_code_type",
    "billing_code_type_version",
    "billing_code_modifier",
    "service_codes",
    "negotiation_arrangement",
    "negotiated_type",
)
_FLAT_TEXT_COLUMNS = ("name", "description", "expiration_date")

# Provider group IDs are scoped to their file.
_GROUP_KEY = ["file_name", "provider_group_id"]


def parse_payloads(documents: DataFrame) -> DataFrame:
    """Parse each payload into the column named after its ``doc_kind``. Only malformed records retain ``payload``.

    Spark's JSON parser is too permissive in two ways. First, it ignores content after the first value. To require
    exactly one value, the payload is wrapped both in an object with a trailing sentinel field and in an array that
    must have length 1. Second, it coerces any value to a string, so string fields are parsed as variants and then
    type-checked.
    """
    is_single_value = "json_array_length(concat('[', payload, ']')) = 1"
    wrapped_payload = f"""if({is_single_value}, concat('{{"content":', payload, ',"ended":true}}'), NULL)"""
    parsed_columns, validated_columns = {}, {}
    for kind, schema_template in _PAYLOAD_SCHEMAS.items():
        variant_schema = schema_template.format(text="variant")
        envelope_schema = f"content {variant_schema}, ended boolean, fault string"
        parsed_columns[kind] = from_json(
            expr(f"if(doc_kind = '{kind}', {wrapped_payload}, NULL)"),
            envelope_schema,
            _STRICT_JSON_OPTIONS,
        )
        has_valid_types = _variants_are_text(
            f"{kind}.content", DataType.fromDDL(variant_schema)
        )
        validated_columns[kind] = expr(
            f"if({kind}.ended AND {kind}.fault IS NULL AND {has_valid_types},"
            f" CAST({kind}.content AS {schema_template.format(text='string')}), NULL)"
        )
    is_malformed = " AND ".join(f"{kind} IS NULL" for kind in _PAYLOAD_SCHEMAS)
    return (
        documents.withColumns(parsed_columns)
        .withColumns(validated_columns)
        .withColumns(
            {
                "unreadable": expr(is_malformed),
                "payload": expr(f"if({is_malformed}, payload, NULL)"),
            }
        )
    )


def _variants_are_text(value: str, data_type: DataType, depth: int = 0) -> str:
    """Build a SQL predicate that checks that every variant nested in ``value`` is a string or null."""
    if isinstance(data_type, VariantType):
        return f"({value} IS NULL OR schema_of_variant({value}) IN ('STRING', 'VOID'))"
    if isinstance(data_type, ArrayType):
        item = f"item{depth}"
        return f"forall({value}, {item} -> {_variants_are_text(item, data_type.elementType, depth + 1)}) IS NOT FALSE"
    if isinstance(data_type, StructType):
        return " AND ".join(
            _variants_are_text(f"{value}.{field.name}", field.dataType, depth)
            for field in data_type
        )
    return "true"


def quarantine(parsed: DataFrame) -> DataFrame:
    """Return the raw documents whose payloads are malformed, such as truncated JSON or mismatched types."""
    return parsed.filter("unreadable").selectExpr(
        "doc_id", "file_name", "doc_kind", "payload"
    )


def flatten(parsed: DataFrame) -> DataFrame:
    """Flatten parsed documents to one row per provider, service and contract terms, with its distinct prices."""
    rate_entries = _explode_negotiated_rates(parsed)
    rate_columns = ("file_name", *_SERVICE_COLUMNS, "negotiated_prices")
    inline_provider_rates = _explode_provider_groups(rate_entries, *rate_columns)
    group_refs = rate_entries.selectExpr(
        *rate_columns,
        "explode(array_distinct(provider_references)) AS provider_group_id",
    )
    # A large, frequently referenced group can skew the join. Deduplicate both sides first so duplicates don't fan out.
    group_members = _explode_provider_groups(
        _get_group_definitions(parsed), *_GROUP_KEY
    ).distinct()
    referenced_provider_rates = salted_join(
        group_refs.distinct(), group_members, _GROUP_KEY
    ).drop("provider_group_id")
    prices = (
        inline_provider_rates.unionByName(referenced_provider_rates)
        .selectExpr("* EXCEPT (negotiated_prices)", "inline(negotiated_prices)")
        .filter("negotiated_rate IS NOT NULL")
        .selectExpr(
            "* EXCEPT (service_code, billing_code_modifier)",
            "service_code AS service_codes",
            "if(size(billing_code_modifier) > 0, billing_code_modifier, array('')) AS billing_code_modifier",
        )
    )
    return (
        prices.groupBy(*_FLAT_KEY, *_FLAT_TEXT_COLUMNS)
        .agg(expr("sort_array(collect_set(negotiated_rate)) AS negotiated_rates_list"))
        .selectExpr(
            *_FLAT_KEY,
            "negotiated_rates_list",
            "array_max(negotiated_rates_list) AS negotiated_rates_max",
            "array_min(negotiated_rates_list) AS negotiated_rates_min",
            *_FLAT_TEXT_COLUMNS,
        )
    )


def find_undefined_groups(parsed: DataFrame) -> DataFrame:
    """Return provider groups that a file references but does not define, with the reference count in ``mentions``."""
    group_refs = _explode_negotiated_rates(parsed).selectExpr(
        "file_name", "explode(provider_references) AS provider_group_id"
    )
    ref_counts = group_refs.groupBy(*_GROUP_KEY).agg(expr("count(*) AS mentions"))
    return ref_counts.join(_get_group_definitions(parsed), _GROUP_KEY, "left_anti")


def _explode_negotiated_rates(parsed: DataFrame) -> DataFrame:
    services = parsed.selectExpr("file_name", "in_network.*")
    return services.selectExpr(
        "file_name", *_SERVICE_COLUMNS, "inline(negotiated_rates)"
    )


def _get_group_definitions(parsed: DataFrame) -> DataFrame:
    return parsed.filter("provider_reference IS NOT NULL").selectExpr(
        "file_name", "provider_reference.*"
    )


def _explode_provider_groups(df: DataFrame, *carry: str) -> DataFrame:
    """Explode ``provider_groups`` to one row per provider, passing through the ``carry`` columns."""
    groups = df.selectExpr(*carry, "inline(provider_groups)")
    return groups.selectExpr(
        *carry, "tin.value AS tin_value", "tin.type AS tin_type", "explode(npi) AS npi"
    )
