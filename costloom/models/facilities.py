"""Entity resolution for facilities registered under multiple NPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from costloom import columns
from costloom.functions.providers import ORGANIZATION
from costloom.functions.text import is_in, normalize_place_name, normalize_text
from costloom.operators.graph import connected_components
from costloom.operators.joins import prepare_for_skew_join
from costloom.sources.inputs import Inputs
from costloom.sources.scratch import materialize

# Legal suffixes and stop words, which do not help identify a facility.
_NOISE_WORDS = (
    "and",
    "co",
    "corp",
    "corporation",
    "inc",
    "llc",
    "llp",
    "ltd",
    "of",
    "pc",
    "pllc",
    "the",
)

# Name suffixes that denote part of a facility rather than a separate facility.
_BRANCH_WORDS = (
    "annex",
    "building",
    "campus",
    "east",
    "main",
    "north",
    "pavilion",
    "south",
    "west",
    "wing",
)

# The postal abbreviations of common words in street addresses.
_STREET_ABBREVIATIONS = {
    "avenue": "ave",
    "boulevard": "blvd",
    "circle": "cir",
    "court": "ct",
    "drive": "dr",
    "east": "e",
    "highway": "hwy",
    "lane": "ln",
    "north": "n",
    "parkway": "pkwy",
    "place": "pl",
    "road": "rd",
    "south": "s",
    "street": "st",
    "west": "w",
}

# Minimum lengths for fuzzy matching. Below these, a one-letter difference means a different name, not a typo.
_SHORTEST_NAME, _SHORTEST_WORD = 12, 4

# A name and street line match across cities if at most this many other facilities are expected to share both.
_CHANCE_MATCH_THRESHOLD = 0.05


def match_facility_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign a shared ``facility_id`` and name to each facility's registry records to deduplicate listings.

    Two records match if they have the same street address, share a city, postal area or TIN, and have similar
    names: equal after normalizing spelling, legal form and suffixes such as "East Wing", or one typo apart. A
    typo is one wrong, missing, extra or misplaced letter or space; numbers and short words must match exactly.
    Records with the same name and street line also match across cities, unless both are common enough to
    coincide by chance. Matching is transitive.

    Returns one row per facility record. ``facility_id`` is the facility's lowest NPI, and ``facility_name`` is
    its shortest name. ``is_listed`` flags the record to display, which is the one with the most rates.
    """
    inputs = Inputs(spark, input_dir)
    records = materialize(
        _standardize_facilities(
            inputs.registry.filter(f"entity_type_code = '{columns.FACILITY}'")
        )
    )
    rate_counts = inputs.rates.groupBy(
        "npi", expr(f"{ORGANIZATION} AS organization")
    ).count()
    rate_counts = materialize(rate_counts.join(records, "npi", "left_semi"))

    components = connected_components(_find_matches(records, rate_counts))
    matched = materialize(
        records.join(components, expr("npi = node"), "left")
        .join(
            rate_counts.groupBy("npi").agg(expr("sum(count) AS rates")), "npi", "left"
        )
        .selectExpr(
            "npi",
            "coalesce(root, npi) AS facility_id",
            "registered_name",
            "coalesce(rates, 0) AS rate_rows",
        )
    )
    name_sort_key = "struct(registered_name IS NULL, length(registered_name), npi)"
    facilities = matched.groupBy("facility_id").agg(
        expr("count(*) AS facility_records"),
        expr(f"min_by(registered_name, {name_sort_key}) AS facility_name"),
        expr("min_by(npi, struct(-rate_rows, npi)) AS listed_npi"),
    )
    return matched.join(prepare_for_skew_join(facilities), "facility_id").selectExpr(
        "npi",
        "registered_name",
        "facility_id",
        "facility_name",
        "facility_records",
        "rate_rows",
        "npi = listed_npi AS is_listed",
    )


def _standardize_facilities(facilities: DataFrame) -> DataFrame:
    """Normalize each record's names, street, city and postal area, using null for missing or empty values."""

    def name_expr(column: str) -> str:
        cleaned = f"array_join(filter({normalize_text(column)}, word -> NOT {is_in('word', _NOISE_WORDS)}), ' ')"
        return f"nullif(regexp_replace({cleaned}, '( ({'|'.join(_BRANCH_WORDS)})){{1,4}}$', ''), '')"

    cases = " ".join(
        f"WHEN '{word}' THEN '{abbreviation}'"
        for word, abbreviation in _STREET_ABBREVIATIONS.items()
    )
    street = f"transform({normalize_text(columns.ADDRESS_1)}, word -> CASE word {cases} ELSE word END)"
    digits = f"regexp_replace({columns.POSTAL_CODE}, '[^0-9]', '')"
    # A ZIP code with four or eight digits is missing its leading zero.
    postal_area = f"if(length({digits}) IN (4, 8), '0' || left({digits}, 4), nullif(left({digits}, 5), ''))"
    return facilities.selectExpr(
        "npi_int AS npi",
        f"{columns.ORGANIZATION_NAME} AS registered_name",
        f"array({name_expr(columns.ORGANIZATION_NAME)}, {name_expr(columns.OTHER_ORGANIZATION_NAME)}) AS names",
        f"nullif(array_join({street}, ' '), '') AS street",
        f"{normalize_place_name(columns.CITY)} || ', ' || {normalize_place_name(columns.STATE)} AS town",
        f"{postal_area} AS postal_area",
    )


def _find_matches(records: DataFrame, rate_counts: DataFrame) -> DataFrame:
    """Return edges between NPIs that connect all matching records, directly or transitively."""
    npi_names = records.selectExpr(
        "npi", "street", "explode(array_distinct(names)) AS name"
    ).dropna()
    name_counts = npi_names.groupBy("street", "name").agg(expr("count(*) AS entries"))
    rare_pairs = (
        name_counts.filter("entries > 1")
        .join(
            prepare_for_skew_join(
                name_counts.groupBy("name").agg(expr("count(*) - 1 AS other_streets"))
            ),
            "name",
        )
        .join(
            prepare_for_skew_join(
                name_counts.groupBy("street").agg(expr("count(*) AS street_names"))
            ),
            "street",
        )
        .filter(
            f"other_streets * street_names <= {_CHANCE_MATCH_THRESHOLD * name_counts.count()}D"
        )
    )
    localities = records.selectExpr(
        "npi",
        "explode(array('town ' || town, 'postal area ' || postal_area)) AS locality",
    ).unionByName(
        rate_counts.selectExpr("npi", "'tax number ' || organization AS locality")
    )
    cross_city = npi_names.join(rare_pairs, ["street", "name"], "left_semi").selectExpr(
        "*", "'anywhere' AS locality"
    )
    candidates = materialize(
        npi_names.join(localities.dropna(), "npi").unionByName(cross_city)
    )

    site_key = ["street", "locality"]
    names = candidates.groupBy(*site_key, "name").agg(expr("min(npi) AS npi"))
    typo_keys = materialize(
        names.filter("locality != 'anywhere'").selectExpr(
            "npi", f"explode({_typo_blocking_keys()}) AS slip"
        )
    )
    return _link_to_min_npi(candidates, [*site_key, "name"]).unionByName(
        _link_to_min_npi(typo_keys, ["slip"])
    )


def _typo_blocking_keys() -> str:
    """Build SQL for blocking keys: hashes of the site with the name and with each single-character deletion of it.

    Two names are within one typo if and only if they share a key. This avoids pairwise comparison regardless of
    how many records a site has, and a match does not depend on the other names at the site.
    """
    reversed_prefix = "regexp_extract(reverse(left(name, at)), '^[^ ]*', 0)"
    word = f"{reversed_prefix} || substring_index(substr(name, at + 1), ' ', 1)"
    is_deletable = rf"""
        if(substr(name, at, 1) = ' ', NOT substr(name, at - 1, 3) RLIKE r'\p{{N}} \p{{N}}',
           {word} RLIKE r'^\p{{L}}{{{_SHORTEST_WORD},}}$')
    """
    deletions = f"transform(filter(sequence(1, length(name)), at -> {is_deletable}), at -> overlay(name, '', at, 1))"
    variants = f"if(length(name) >= {_SHORTEST_NAME}, array_union(array(name), {deletions}), array())"
    return f"transform({variants}, spelling -> unhex(md5(concat_ws('|', street, locality, spelling))))"


def _link_to_min_npi(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return an edge from each row's NPI to the lowest NPI with the same ``keys``, skipping single-NPI groups."""
    min_npis = (
        rows.groupBy(*keys)
        .agg(expr("min(npi) AS other"), expr("max(npi) AS last"))
        .filter("other < last")
    )
    return rows.join(prepare_for_skew_join(min_npis), keys).select("npi", "other")
