"""Test Merkle manifests against an in-memory reference tree."""

import hashlib
import random
from itertools import groupby

import pytest

from costloom.llm import merkle
from costloom.llm.merkle import Layout, ParentNode
from tests.building import make_df
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_prose, with_clashing_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in doc
        )
    )


def build_reference_tree(nodes, fanout):
    """Return the Merkle root of the given digests and an inclusion proof for each."""
    proofs = [[] for _ in nodes]
    positions = list(range(len(nodes)))
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for i, position in enumerate(positions):
            positions[i], slot = divmod(position, fanout)
            siblings = sibling_groups[positions[i]]
            proofs[i].append((slot, "".join(siblings[:slot] + siblings[slot + 1 :])))
        nodes = [sha256("".join(siblings)) for siblings in sibling_groups]
    return nodes[0], proofs


def reference_proofs(docs, fanout=8):
    def sort_key(doc):
        return (
            doc[2] is not None,
            (doc[2] or "").encode(),
            doc[0] is not None,
            doc[0],
            leaf_of(doc),
        )

    partitions = [
        list(partition)
        for _, partition in groupby(sorted(docs, key=sort_key), lambda doc: doc[2])
    ]
    subtrees = [
        build_reference_tree(list(map(leaf_of, partition)), fanout)
        for partition in partitions
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (doc[0], leaf_of(doc), subroot, root, proof + subroot_proof, root, True)
        for partition, (subroot, proofs), subroot_proof in zip(
            partitions, subtrees, subroot_proofs
        )
        for doc, proof in zip(partition, proofs)
    ]


def collect_sorted_tuples(verification_df):
    return sorted(
        (
            (*row[:4], list(map(tuple, row.proof)), *row[5:])
            for row in verification_df.collect()
        ),
        key=repr,
    )


def make_corpus(counts_by_lang):
    rng = random.Random(1)
    languages = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    ids = rng.sample(range(-5000, 5000), len(languages))
    return [
        (doc_id, "web", lang, 20, random_prose(rng, 4))
        for doc_id, lang in zip(ids, languages)
    ]


@pytest.mark.parametrize(
    "layout",
    [Layout(), Layout(fanout=3, tile_levels=2)],
    ids=["one tile", "three tiers"],
)
def test_digests_and_proofs_match_reference_tree(strained, layout):
    docs = make_corpus(
        {"en": 513, "de": 82, "": 9, None: 8, "￿": 1, "😀": 2}
        | {f"x{n}": 1 for n in range(5)}
    )
    docs += [
        (6000 + i, None, "en", None, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 400_000])
    ]
    docs += [docs[0]] * 3 + [
        (docs[0][0], "web", "de", 1, "same id"),
        (None, None, "en", 0, "no id"),
        (None,) * 5,
    ]
    df = with_clashing_columns(make_df(strained, docs, DOCUMENTS_SCHEMA)).selectExpr(
        "*", "1 AS id", "2 AS leaf"
    )
    verification_df = merkle.verify(
        df, merkle.build_manifest(df.repartition(5), layout=layout)
    )
    assert collect_sorted_tuples(verification_df) == sorted(
        reference_proofs(docs, layout.fanout), key=repr
    )


def test_changed_missing_and_added_rows_fail_verification_against_stored_manifest(
    spark, tmp_path
):
    docs = sorted(make_corpus({"en": 70, "de": 3}))
    merkle.build_manifest(make_df(spark, docs, DOCUMENTS_SCHEMA), str(tmp_path))
    changed_doc = (*docs[0][:4], "another text")
    tampered_df = make_df(
        spark,
        [changed_doc, *docs[2:], docs[2], (9999, "web", "en", 3, "new")],
        DOCUMENTS_SCHEMA,
    )
    verification_df = merkle.verify(tampered_df, merkle.load(spark, str(tmp_path)))
    assert rows(
        verification_df.filter("NOT verified"), "doc_id", "leaf", "folded_root"
    ) == [
        (
            docs[0][0],
            leaf_of(docs[0]),
            reference_proofs([changed_doc, *docs[1:]])[0][3],
        ),
        (docs[1][0], leaf_of(docs[1]), None),
        (docs[2][0], None, None),
        (9999, None, None),
    ]
    verified_rows = verification_df.filter("verified").collect()
    assert len(verified_rows) == 71 and all(
        merkle.compute_root_from_proof(row.leaf, row.proof) == row.root
        for row in verified_rows
    )


def test_parent_node_reuses_hash_state_without_rehashing_left_siblings():
    children = [sha256(letter) for letter in "abcde"]
    parent = ParentNode("".join(children))
    parent.run = "?" * 192 + parent.run[192:]
    assert (
        parent.with_child(2, children[2]) == parent.digest == sha256("".join(children))
    )
    assert parent.with_child(2, children[0]) == sha256(
        "".join(children[:2] + children[:1] + children[3:])
    )


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    (doc,) = make_corpus({"en": 1})
    single_row_df = make_df(spark, [doc], DOCUMENTS_SCHEMA)
    empty_df = make_df(spark, [], DOCUMENTS_SCHEMA)
    assert collect_sorted_tuples(
        merkle.verify(single_row_df, merkle.build_manifest(single_row_df))
    ) == [(doc[0], *[leaf_of(doc)] * 3, [], leaf_of(doc), True)]
    empty_manifest = merkle.build_manifest(empty_df)
    assert (
        empty_manifest.root is None
        and merkle.verify(empty_df, empty_manifest).collect() == []
    )


def test_update_matches_full_rebuild_and_diff_lists_affected_rows(strained, tmp_path):
    layout = Layout(fanout=3, tile_levels=2)
    docs = [(doc_id, "web", "en", 4, f"text {doc_id}") for doc_id in range(40)] + [
        (50, None, None, 0, None)
    ]
    docs += [(None, "web", "de", 0, ""), docs[30]]
    before = merkle.build_manifest(
        make_df(strained, docs, DOCUMENTS_SCHEMA), str(tmp_path), layout
    )
    upserts = [
        (3, "web", "en", 4, "edited"),
        (50, None, "fr", 0, None),
        (99, "web", "en", 3, "new"),
        *[docs[35]] * 2,
    ]
    deletes_df = make_df(
        strained, [(30,), (30,), (None,), (3,), (777,)], "doc_id bigint"
    )
    after = merkle.update(
        before,
        with_clashing_columns(make_df(strained, upserts, DOCUMENTS_SCHEMA)),
        deletes_df,
        str(tmp_path),
    )

    updated_docs = [
        doc for doc in docs if doc[0] not in (3, 30, 35, 50, None)
    ] + upserts
    verification_df = merkle.verify(
        make_df(strained, updated_docs, DOCUMENTS_SCHEMA),
        merkle.load(strained, str(tmp_path)),
    )
    assert collect_sorted_tuples(verification_df) == sorted(
        reference_proofs(updated_docs, layout.fanout), key=repr
    )
    assert rows(merkle.diff_manifests(before, after)) == [
        (3, "changed"),
        (30, "removed"),
        (35, "added"),
        (50, "changed"),
        (99, "added"),
        (None, "removed"),
    ]
    with pytest.raises(ValueError, match="same layout"):
        merkle.diff_manifests(before, after._replace(layout=Layout()))


def test_deleting_the_only_row_leaves_an_empty_manifest(spark):
    (doc,) = make_corpus({"en": 1})
    single_row_df = make_df(spark, [doc], DOCUMENTS_SCHEMA)
    empty_df = make_df(spark, [], DOCUMENTS_SCHEMA)
    before = merkle.build_manifest(single_row_df)
    after = merkle.update(before, empty_df, deleted=single_row_df)
    assert after.root is None and rows(merkle.diff_manifests(before, after)) == [
        (doc[0], "removed")
    ]
    assert merkle.diff_manifests(after, after).collect() == []
