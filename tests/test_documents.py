"""Tests for flattening JSON rate files."""

import json
from pathlib import Path

from costloom.operators import documents as flattening
from costloom.plans.ingest import flatten_rate_documents
from costloom.sources.warehouse import Warehouse
from tests.building import write_inputs
from tests.comparing import rows


def make_provider_group(*npis, tin="T1"):
    return {"npi": list(npis), "tin": {"type": "ein", "value": tin}}


def make_provider_reference_doc(group_id, *groups, file="a.json"):
    payload = json.dumps({"provider_group_id": group_id, "provider_groups": groups})
    return {"file_name": file, "doc_kind": "provider_reference", "payload": payload}


def make_in_network_doc(*prices, file="a.json", code="A", **provider_fields):
    rate_entry = {**provider_fields, "negotiated_prices": prices}
    payload = json.dumps(
        {"billing_code": code, "unknown field": [{}], "negotiated_rates": [rate_entry]}
    )
    return {"file_name": file, "doc_kind": "in_network", "payload": payload}


def flatten(spark, base_dir, documents):
    documents_with_ids = [
        {"doc_id": doc_id, **document} for doc_id, document in enumerate(documents)
    ]
    return flatten_rate_documents(
        spark,
        write_inputs(base_dir / "in", rate_documents=documents_with_ids),
        base_dir / "out",
    )


def test_resolves_provider_references_within_same_file(spark, tmp_path):
    price = {"negotiated_rate": 5}
    documents = [
        make_in_network_doc(
            price,
            provider_references=[1, 1, 9],
            provider_groups=[make_provider_group(10)],
        ),
        make_provider_reference_doc(1, make_provider_group(11, 12)),
        make_provider_reference_doc(1, make_provider_group(13, tin=None)),
        make_provider_reference_doc(9, make_provider_group(14), file=""),
        make_in_network_doc(price, provider_references=[9], file=""),
    ]
    assert rows(
        flatten(spark, tmp_path, documents), "file_name", "npi", "tin_value"
    ) == [
        ("", 14, "T1"),
        ("a.json", 10, "T1"),
        ("a.json", 11, "T1"),
        ("a.json", 12, "T1"),
        ("a.json", 13, None),
    ]
    assert rows(Warehouse(spark, tmp_path / "out").read("unknown_provider_groups")) == [
        ("a.json", 9, 1)
    ]


def test_arbitrary_file_names_get_distinct_partitions(spark, tmp_path):
    file_names = ["007", "7", "plans/2025: a=b?.json", "Zoë's plan", "long " * 100]
    documents = [
        make_in_network_doc(
            {"negotiated_rate": 5}, provider_groups=[make_provider_group(10)], file=name
        )
        for name in file_names
    ]
    assert rows(flatten(spark, tmp_path, documents), "file_name") == [
        (name,) for name in sorted(file_names)
    ]
    table_dir = Path(Warehouse(spark, tmp_path / "out").current("flat_rates").path)
    assert len(list(table_dir.glob("file=*"))) == len(file_names)


def test_aggregates_prices_with_same_terms_into_one_row(spark, tmp_path):
    prices = [
        {"negotiated_rate": 7.5},
        {"negotiated_rate": 3, "billing_code_modifier": []},
        {"negotiated_rate": 7.5, "billing_code_modifier": [""]},
        {
            "negotiated_rate": 2,
            "billing_code_modifier": ["26"],
            "service_code": ["11", None],
        },
        {"negotiated_rate": None, "billing_code_modifier": ["TC"]},
    ]
    flattened_df = flatten(
        spark,
        tmp_path,
        [make_in_network_doc(*prices, provider_groups=[make_provider_group(10)])] * 2,
    )
    output_cols = (
        "billing_code_modifier",
        "service_codes",
        "negotiated_rates_list",
        "negotiated_rates_max",
    )
    assert rows(flattened_df, *output_cols) == [
        ([""], None, [3, 7.5], 7.5),
        (["26"], ["11", None], [2], 2),
    ]


def test_duplicate_documents_do_not_fan_out_join(spark, tmp_path, monkeypatch):
    join_results = []
    original_join = flattening.salted_join
    monkeypatch.setattr(
        flattening,
        "salted_join",
        lambda *args: join_results.append(original_join(*args)) or join_results[0],
    )
    duplicates = [
        make_in_network_doc({"negotiated_rate": 5}, provider_references=[1])
    ] * 50_000
    assert (
        flatten(
            spark,
            tmp_path,
            [
                make_provider_reference_doc(1, make_provider_group(*range(100))),
                *duplicates,
            ],
        ).count()
        == 100
    )
    assert join_results[0].count() == 100


def test_invalid_payloads_produce_no_rows_and_are_quarantined(spark, tmp_path):
    price = {"negotiated_rate": 5}
    providers = [make_provider_group(10)]
    valid_doc = make_in_network_doc(price, provider_groups=providers)
    text = valid_doc["payload"]
    # Payloads corrupted on purpose for this test.
    malformed_payloads = [
        None,
        "",
        "null",
        "7",
        text[:-1],
        text + " and more",
        text + "}",
        f"[{text}]",
        text.replace('"', "'"),
    ]
    malformed_payloads += [
        text + ',"x":1',
        text + ',"ended":true} junk',
        'null,"content":' + text,
        text + "],[1",
        f"{text},{text}",
    ]
    type_mismatch_docs = [
        make_in_network_doc(price, provider_groups=providers, code=99213),
        make_in_network_doc(price, {"negotiated_rate": "5"}, provider_groups=providers),
        make_in_network_doc(
            price, {"negotiated_rate": "NaN"}, provider_groups=providers
        ),
        make_in_network_doc({**price, "service_code": [11]}, provider_groups=providers),
        make_in_network_doc({**price, "service_code": "11"}, provider_groups=providers),
        make_in_network_doc(price, provider_groups=[make_provider_group(10, "11")]),
        make_in_network_doc(
            price, provider_groups=[make_provider_group(10, tin={"number": 1})]
        ),
        make_provider_reference_doc(1.5, make_provider_group(10)),
    ]
    documents = [
        *({**valid_doc, "payload": payload} for payload in malformed_payloads),
        *type_mismatch_docs,
    ]
    assert rows(flatten(spark, tmp_path, documents)) == []
    quarantine_df = Warehouse(spark, tmp_path / "out").read("unreadable_documents")
    assert rows(quarantine_df, "doc_id", "payload") == list(
        enumerate(document["payload"] for document in documents)
    )
