"""Enrich rates with provider registry data and specialties."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from costloom.columns import PROVIDER_DETAIL_COLUMNS, SPECIALTY_COLUMNS, STATE
from costloom.functions.providers import TAXONOMY_CODES
from costloom.functions.text import normalize_place_name
from costloom.operators.alike import deduplicate_rates
from costloom.sources.schemas import NEGOTIATED_RATES


def with_registry(df: DataFrame, registry: DataFrame, *expressions: str) -> DataFrame:
    """Inner join ``df`` to the registry on NPI, adding ``expressions`` evaluated on the registry entry."""
    entries = registry.selectExpr("npi_int", *expressions)
    return df.join(entries, expr("npi = npi_int")).drop("npi_int")


def with_state(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the provider's normalized ``state``, dropping rows for unregistered providers."""
    return with_registry(df, registry, f"{normalize_place_name(STATE)} AS state")


def explode_specialties(
    registry: DataFrame,
    taxonomy: DataFrame,
    extra_cols: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Return one row per provider and distinct taxonomy code, joined to the taxonomy with join type ``how``."""
    codes = registry.selectExpr(
        "npi_int AS npi", *extra_cols, f"explode({TAXONOMY_CODES}) AS listed_code"
    )
    return codes.join(taxonomy, expr("listed_code = code"), how)


def build_specialty_lists(
    registry: DataFrame, taxonomy: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per provider with its known specialties as sorted arrays, which are null if it has none."""
    # Collect structs to preserve null classifications and names, which collect_list on the column would drop.
    specialty_struct = (
        "if(code IS NULL, NULL, struct(code, classification, display_name))"
    )
    per_provider = (
        explode_specialties(registry, taxonomy, extra_cols, how="left")
        .groupBy("npi", *extra_cols)
        .agg(
            expr(
                f"if(count(code) = 0, NULL, collect_list({specialty_struct})) AS known"
            )
        )
    )
    return per_provider.selectExpr(
        "npi",
        *extra_cols,
        "array_sort(known.code) AS nucc_list",
        "array_size(known) AS nucc_cnt",
        "array_sort(array_distinct(known.classification)) AS specialty_list",
        "array_sort(array_distinct(known.display_name)) AS display_list",
    )


def merge_with_providers(
    rates: DataFrame, registry: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Return the distinct rates of registered providers, enriched with provider details and specialty lists.

    Providers without a known specialty cannot be matched to a service downstream, so their rates are kept with a
    null NPI. Only those rows can become duplicates again, so only they are shuffled with the detail columns.
    """
    provider_cols = ("entity_type_code", *PROVIDER_DETAIL_COLUMNS)
    enriched = deduplicate_rates(rates).join(
        build_specialty_lists(registry, taxonomy, provider_cols), "npi"
    )
    without_specialty = enriched.filter("nucc_list IS NULL").withColumn(
        "npi", expr("bigint(NULL)")
    )
    return enriched.filter("nucc_list IS NOT NULL").unionByName(
        without_specialty.distinct()
    )


def get_performed_services(
    specialty_map: DataFrame, trim_billing_codes: bool
) -> DataFrame:
    """Return the specialty map with its ``specialty`` and ``billing_code`` join keys."""
    return specialty_map.selectExpr(
        "ltrim(specialty_code) AS specialty",
        f"{'ltrim(service_code)' if trim_billing_codes else 'service_code'} AS billing_code",
        "specialty_code",
        "name AS specialty_name",
    )


def join_performing_specialties(
    rates: DataFrame,
    registry: DataFrame,
    services: DataFrame,
    ignore_repeats: bool = False,
) -> DataFrame:
    """Join each rate to the ``services`` rows matching its billing code and one of its provider's specialties.

    Exploding a provider's few specialties allows a plain equi-join and avoids searching a billing code's
    specialties, which can number in the hundreds. If ``ignore_repeats`` is set, the provider specialties and
    ``services`` are deduplicated first.
    """
    specialties = registry.selectExpr(
        "npi_int", "entity_type_code", f"explode({TAXONOMY_CODES}) AS specialty"
    )
    if ignore_repeats:
        specialties = specialties.distinct()
        services = services.distinct()
    rates_with_specialty = with_registry(
        rates, specialties, "entity_type_code", "specialty"
    )
    return rates_with_specialty.join(services, ["billing_code", "specialty"])


def match_specialties(
    rates: DataFrame, registry: DataFrame, taxonomy: DataFrame, services: DataFrame
) -> DataFrame:
    """Return distinct pairs of a rate and a known specialty under which its provider performs the service.

    Each side is deduplicated before matching, so the joins carry only the columns needed downstream.
    """
    known_services = services.join(taxonomy, expr("specialty = code"), "left_semi")
    matched = join_performing_specialties(
        deduplicate_rates(rates), registry, known_services, ignore_repeats=True
    )
    return matched.selectExpr(
        *rates.columns, "entity_type_code", "specialty_code", "specialty_name"
    )


def with_provider_descriptions(
    matched_rates: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Add provider names, addresses and specialty lists from :func:`build_specialty_lists` to matched rates.

    These columns depend only on the NPI, so they are left out of matching and deduplication.
    """
    return matched_rates.join(descriptions, "npi").selectExpr(
        *NEGOTIATED_RATES,
        "entity_type_code",
        *PROVIDER_DETAIL_COLUMNS,
        *SPECIALTY_COLUMNS,
        "specialty_code",
        "specialty_name",
    )
