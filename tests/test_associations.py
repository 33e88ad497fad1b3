"""Test specialty-service association mining against hand-computed rows."""

from costloom.quality.specification import (
    mine_specialty_services,
    specialty_proposal_gains,
)
from costloom.sources.warehouse import Warehouse
from tests.building import line, provider, rate, write_inputs
from tests.comparing import rows


def test_lift_threshold_is_inclusive_and_unmapped_pairs_are_proposed(spark, tmp_path):
    """Providers 0-6 have specialty S1, 7-20 have S2, and 21-23 are excluded from the counts."""
    registry = [
        provider(npi, specialties=["S1", "S1", "S2"][2 * (npi > 6) :])
        for npi in range(22)
    ]
    registry.append(provider(22, specialties=["unknown"]))
    npis_by_code = {
        "everyone": [*range(21), 22, 23],
        "twice": [*range(6), 7, 8, 9, 22, 23],
        "nearly twice": [*range(7), 7, 8, 9, 10],
        "mapped": [0, 1, 2],
        "misspelled": [0, 1, 2, 3],
    }
    rates = [
        rate(10, code, npi=npi, tin_value=f"T{npi}")
        for code, npis in npis_by_code.items()
        for npi in npis
    ] * 2
    rates += [
        rate(10, "one practice", npi=npi, tin_value=["T1", "T2", None][npi % 3])
        for npi in range(7)
    ]
    rates += [
        rate(10, "mapped", ["26"], npi=0, tin_value="T9"),
        rate(0, "twice", npi=10),
    ]
    mappings = [
        (" S1", "mapped"),
        ("S1", "mapped"),
        ("S1", " misspelled"),
        ("\tS1", "misspelled"),
        (None, "twice"),
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        negotiated_rates=rates,
        encounter_structure=[line(code) for code in [*npis_by_code, "one practice"]],
        provider_registry=registry,
        provider_taxonomy=[
            {"code": "S1", "display_name": "Radiologist"},
            {"code": "S2"},
        ],
        specialty_code_map=[
            {"specialty_code": specialty, "service_code": code}
            for specialty, code in mappings
        ],
    )
    assert rows(mine_specialty_services(spark, input_dir, tmp_path / "out")) == [
        ("S1", "mapped", 3, 4, 3 / 7, 3, True),
        ("S1", "misspelled", 4, 4, 4 / 7, 3, False),
        ("S1", "twice", 6, 6, 6 / 7, 2, False),
    ]
    proposals_df = Warehouse(spark, tmp_path / "out" / "base").read(
        "specialty_map_proposals"
    )
    assert rows(proposals_df, "specialty_code", "service_code", "name", "lift") == [
        ("S1", "misspelled", "Radiologist", 3),
        ("S1", "twice", "Radiologist", 2),
    ]
