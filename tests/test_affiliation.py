"""Test matching professionals to actual facilities against hand-computed rows and a brute-force search."""

import random

from costloom.operators import affiliation
from costloom.sources.scratch import materialize, measures
from tests.building import make_df
from tests.comparing import rows

COSTS_SCHEMA = """
    npi bigint, entity_type_code string, med double, tin_value string, state string, city string,
    service_codes array<string>, encounter_code string, encounter_variation_code string, aggregation_type int
"""


def cost(
    npi,
    median,
    tin=None,
    city=None,
    places=("11",),
    state="QA",
    encounter="E1",
    of="V1",
    aggregation=None,
):
    """Build a cost row. NPIs of 1000 and above are facilities."""
    entity_type = 1 + (npi >= 1000)
    return (
        npi,
        str(entity_type),
        float(median),
        tin,
        state,
        city,
        places,
        encounter,
        of,
        aggregation or entity_type,
    )


def get_affiliated_facilities(session, costs, medians=()):
    contributing_schema = (
        "encounter_code string, encounter_variation_code string, median double"
    )
    contributing_df = make_df(
        session, [("E1", "V1", median) for median in medians], contributing_schema
    )
    covered_df = make_df(
        session,
        [("V1", 1), ("V1", 2), ("V2", 1)],
        "encounter_variation_code string, entity_type int",
    )
    partners_df = affiliation.find_best_partners(
        make_df(session, costs, COSTS_SCHEMA), contributing_df, covered_df
    )
    return rows(
        partners_df, "prof_npi", "affiliation", "facility_npi", "price", "facilities"
    )


def test_prefers_tin_match_over_city_then_lowest_price_then_lowest_npi(spark):
    facilities = [
        cost(1001, 500.00004, "T1", places=["11", "22"]),
        cost(1002, 500.00001, "T1"),
        cost(1002, 900, "T2"),
        cost(1003, 50, "T9", "TOWN"),
        cost(1004, 60, None, "TOWN", ["22", "11", None]),
        cost(1005, 1, "", ""),
        cost(1006, 1, "T1", "TOWN", aggregation=3),
        cost(1007, 1, "T1", "TOWN", encounter=None),
    ]
    professionals = [
        cost(1, 10, "T1", "TOWN", ["11", "22"]),
        cost(1, 5, "T2", "TOWN"),
        cost(2, 10, None, "TOWN"),
        cost(3, 10, "", ""),
        cost(4, 10, "T1", "TOWN", [None, "21"]),
        cost(5, 10, None, "TOWN", state="QB"),
        cost(6, 10, "T1", encounter=None),
        cost(7, 10.00002, "T1"),
        cost(8, 10, "T1", of="V2"),
    ]
    assert get_affiliated_facilities(
        spark, facilities + professionals, medians=[7.0, 3.0]
    ) == [
        (1, "tin", 1001, 513, 2),
        (2, "city", 1003, 63, 2),
        *((npi, None, None, None, 0) for npi in (3, 4, 5, 6)),
        (7, "tin", 1002, 513, 2),
    ]


def test_partners_match_brute_force_without_join_explosion_on_hot_tin(
    crowded, monkeypatch
):
    rng = random.Random(1)
    join_results = []
    original_join = affiliation.salted_join
    monkeypatch.setattr(
        affiliation,
        "salted_join",
        lambda *args: join_results.append(materialize(original_join(*args)))
        or join_results[0],
    )

    def generate_costs(npi):
        city = rng.choice(["TOWN", "TOWN", "VILLE", None])
        for tin in rng.sample(["HOT", "HOT", "T2", f"own{npi}", None], 2):
            places = rng.sample(["11", "21", "22"], rng.randint(1, 2))
            yield cost(npi, rng.randint(1, 300) / 10, tin, city, places)

    def reference_best_partner(prof_costs):
        pairs = [
            (
                not (prof[3] and prof[3] == facility[3]),
                round(prof[2] + facility[2], 4),
                facility[0],
            )
            for prof in prof_costs
            for facility in facilities
            if set(prof[6]) & set(facility[6])
            and (
                prof[3] and prof[3] == facility[3] or prof[5] and prof[5] == facility[5]
            )
        ]
        if not pairs:
            return prof_costs[0][0], None, None, None, 0
        by_city, price, npi = min(pairs)
        return (
            prof_costs[0][0],
            ("tin", "city")[by_city],
            npi,
            price,
            len({pair[2] for pair in pairs if pair[0] == by_city}),
        )

    professionals = [list(generate_costs(npi)) for npi in range(600)]
    facilities = [row for npi in range(1000, 1600) for row in generate_costs(npi)]
    actual = get_affiliated_facilities(
        crowded, sum(professionals, facilities), medians=[None, 4.0]
    )
    assert actual == list(map(reference_best_partner, professionals))
    assert measures(join_results[0])["rows"] < sum(count for *_, count in actual) / 40


def test_compares_estimates_with_actual_prices_where_both_exist(spark):
    key_schema = (
        "prof_npi bigint, encounter_code string, encounter_variation_code string"
    )
    actual_prices = [(npi, "E1", "V1", "tin", 100.0) for npi in (1, 2, 3, 4)]
    actual_prices += [(5, "E1", "V1", "city", 70.0), (6, "E1", "V1", None, None)]
    components = [
        (1, 90.0, 10.0),
        (1, 500.0, 10.0),
        (2, 120.0, None),
        (2, 120.0, None),
        (3, 40.0, 0.0),
        (6, 1.0, 1.0),
    ]
    estimates = [
        (npi, "E1", "V1", 10.0, facility_med, contributing_med)
        for npi, facility_med, contributing_med in components
    ]
    errors_df = affiliation.compute_market_proxy_errors(
        make_df(
            spark, actual_prices, f"{key_schema}, affiliation string, price double"
        ),
        make_df(
            spark,
            estimates,
            f"{key_schema}, prof_med double, facility_med double, contributing_med double",
        ),
        tolerance=0.1,
    )
    assert rows(errors_df) == [
        ("E1", "V1", "city", 1, 0, 0, 0, None, None, None, None),
        ("E1", "V1", "tin", 4, 3, 1, 1, 100, 290 / 3, 30, 50),
    ]
