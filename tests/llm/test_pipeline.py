"""Test the pipeline on a synthetic corpus with known cases. The "toxic" word is a harmless placeholder."""

import random

import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

import corpus_pipeline
from costloom.llm.queries import tokenizer_file
from costloom.sources.folders import Folder
from costloom.sources.scratch import materialize, new_path
from tests.building import make_df
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_prose,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "This footer stands under very many texts"


def write_tables(spark, directory, docs, labels):
    make_df(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{directory}/documents.parquet"
    )
    make_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input and each stage's output by name, adding clashing columns before each stage runs."""
    rng = random.Random(1)
    texts = {doc_id: f"{random_prose(rng, 150)}\n{FOOTER}" for doc_id in range(300)}
    texts |= {
        doc_id: " grumpkin ".join(random_prose(rng, 30) for _ in range(5))
        for doc_id in range(300, 360)
    }
    texts |= {
        400: texts[0],
        401: apply_random_edits(rng, texts[1].split("\n")[0], 1),
        402: random_prose(rng, 100_000),
    }
    texts[399] = f"{FOOTER}\n "
    docs = [
        (n, text, "en" if n % 4 else "de", "hot" if n % 5 else "rare", len(text))
        for n, text in texts.items()
    ]
    docs += [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS, 500), (None, "no id")]
    ]
    labels = [
        (doc_id, int(doc_id % 7 > 0), int(doc_id >= 300)) for doc_id in range(0, 360, 2)
    ]
    corpus_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        docs + docs[2:3],
        [*labels, (None, None, None)],
    )

    results = {"input": spark.read.parquet(f"{corpus_dir}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(
            stage(spark, with_clashing_columns([*results.values()][-1]), corpus_dir)
        )
    return results


def lost(before_df, after_df):
    return [
        doc_id
        for (doc_id,) in rows(
            before_df.select("doc_id").exceptAll(after_df.select("doc_id"))
        )
    ]


def test_all_stages_except_last_preserve_input_schema(results):
    assert all(df.dtypes == results["input"].dtypes for df in [*results.values()][:-1])


def test_drops_only_toxic_documents_whether_labelled_or_not(results):
    assert lost(results["input"], results["toxicity"]) == list(range(300, 360))


def test_line_dedup_keeps_common_line_once_and_drops_only_emptied_documents(results):
    cleaned_df = results["line_dedup"]
    assert lost(results["toxicity"], cleaned_df) == [399]
    assert rows(cleaned_df.filter(f"text LIKE '%{FOOTER}'"), "doc_id") == [(400,)]
    assert cleaned_df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_keeps_one_document_per_near_duplicate_group(results):
    assert lost(results["line_dedup"], results["jaccard_join"]) == [2, 400, 401]


def test_mixing_upsamples_rare_source_using_only_input_rows(results):
    count_before, count_after = (
        results[name].filter("source = 'rare'").count()
        for name in ("jaccard_join", "mixing")
    )
    assert count_after > 2 * count_before
    assert results["mixing"].subtract(results["jaccard_join"]).isEmpty()


def test_tokenizes_every_resampled_row(results):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    assert rows(results["bpe"], "doc_id", "token_ids") == [
        (doc_id, reference_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows(results["mixing"], "doc_id", "text")
    ]


def test_run_has_bounded_job_count_and_cleans_up_scratch_tables_and_broadcasts(
    spark, sample, monkeypatch
):
    sc, broadcasts = spark.sparkContext, []
    original_broadcast = sc.broadcast
    monkeypatch.setattr(
        sc,
        "broadcast",
        lambda value: broadcasts.append(original_broadcast(value)) or broadcasts[-1],
    )
    scratch_dir = Folder(spark, new_path(spark).rpartition("/")[0])
    tables_before = set(scratch_dir.names())
    jobs_before = sc._jsc.sc().dagScheduler().numTotalJobs()
    result_df = corpus_pipeline.run(spark, sample)
    assert sc._jsc.sc().dagScheduler().numTotalJobs() - jobs_before <= 170
    (remaining_table,) = set(scratch_dir.names()) - tables_before
    assert remaining_table in result_df.inputFiles()[0] and result_df.count() > 0
    assert broadcasts and not any(
        broadcast._jbroadcast.isValid() for broadcast in broadcasts
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )


def test_resumed_run_skips_completed_stages_unless_their_input_changed(spark, tmp_path):
    corpus_dir = write_tables(
        spark, tmp_path, [(doc_id, "text", "en", "web", 4) for doc_id in range(5)], []
    )
    started_stages = []

    def make_drop_stage(doc_id):
        def stage(session, docs, input_dir):
            started_stages.append(doc_id)
            return docs.filter(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    def publish(stages, label=""):
        started_stages.clear()
        versions = corpus_pipeline.publish(
            spark, corpus_dir, f"{corpus_dir}/out", label, stages
        )
        return started_stages, [version.rows for version in versions.values()]

    stages = [make_drop_stage(0), make_drop_stage(1), make_drop_stage(2)]
    failing_stage = (
        "without_1",
        lambda session, docs, input_dir: docs.filter("assert_true(doc_id < 4) IS NULL"),
    )
    with pytest.raises(PySparkException):
        publish([stages[0], failing_stage, stages[2]])
    assert publish(stages) == ([1, 2], [4, 3, 2])
    assert publish(stages) == ([], [4, 3, 2])
    assert publish(stages[::2]) == ([2], [4, 3])
    assert publish(stages, "again") == ([0, 1, 2], [4, 3, 2])
    make_df(spark, [(9, "more", "en", "web", 4)], DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet", "append"
    )
    assert publish(stages, "again") == ([0, 1, 2], [5, 4, 3])
