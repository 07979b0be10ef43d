"""End-to-end tests of the documents-to-tokens pipeline, using a small corpus with injected cases."""

import shutil
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from guildhall.llm import queries
from guildhall.storage.scratch import materialize
from tests.llm.corpus import collect_sorted, with_conflicting_columns

JUNK, COPY, NEAR_COPY, LEAK, PRIVATE, NO_TEXT = range(10_000, 10_006)


@pytest.fixture(scope="module")
def planted_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", data_dir / f"{name}.parquet")
    docs = pq.read_table(f"{small_dir}/documents.parquet")
    labelled = docs.join(pq.read_table(data_dir / "labels.parquet"), "doc_id").sort_by(
        "doc_id"
    )
    good_texts = [
        row["text"]
        for row in labelled.to_pylist()
        if row["quality"] and row["n_chars"] > 1500
    ]
    benchmark_text = pq.read_table(data_dir / "benchmark.parquet")["text"][0].as_py()
    # The email address is fictitious.
    texts = {
        JUNK: "buy " * 400,
        COPY: good_texts[0],
        NEAR_COPY: good_texts[0] + " And the end.",
        LEAK: f"{good_texts[1][:700]} {benchmark_text}",
        PRIVATE: f"{good_texts[2][:700]} ann@mail.example",
        NO_TEXT: None,
    }
    rows = [
        {"doc_id": n, "text": text, "n_chars": text and len(text)}
        for n, text in texts.items()
    ]
    injected_docs = pa.Table.from_pylist(2 * rows, docs.schema)
    pq.write_table(
        pa.concat_tables([docs, injected_docs]), data_dir / "documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, planted_dir):
    docs = with_conflicting_columns(
        queries.read_table(spark, planted_dir, "documents"), "score"
    )
    rows_by_stage = {}
    rows_by_stage["documents"] = collect_sorted(docs)
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, planted_dir))
        rows_by_stage[name] = collect_sorted(docs)
    return rows_by_stage


def test_each_stage_removes_its_injected_documents(outputs):
    def get_injected_ids(stage):
        return [row.doc_id for row in outputs[stage] if JUNK <= row.doc_id < NO_TEXT]

    assert get_injected_ids("quality") == sorted(2 * [COPY, NEAR_COPY, LEAK, PRIVATE])
    assert get_injected_ids("near_duplicates") == [LEAK, PRIVATE]
    assert (
        get_injected_ids("decontamination") == get_injected_ids("tokens") == [PRIVATE]
    )
    assert len(outputs["tokens"]) > 0.6 * len(outputs["documents"])


def test_filters_do_not_modify_rows(outputs):
    assert set(outputs["decontamination"]) <= set(outputs["documents"])
    assert (
        outputs["personal_data"][0].asDict().keys()
        == outputs["documents"][0].asDict().keys()
    )


def test_tokens_decode_to_masked_texts(outputs):
    [masked_row] = (row for row in outputs["personal_data"] if row.doc_id == PRIVATE)
    assert masked_row.text.endswith(" [EMAIL]") and masked_row.n_chars == len(
        masked_row.text
    )
    digests = [
        sha256((row.text or "").encode()).hexdigest()
        for row in outputs["personal_data"]
    ]
    assert [row.decoded_sha256 for row in outputs["tokens"]] == digests


def test_full_run_matches_stage_by_stage_output(spark, planted_dir, outputs):
    assert collect_sorted(corpus_pipeline.run(spark, planted_dir)) == outputs["tokens"]


def test_every_stage_handles_empty_input(spark, planted_dir):
    empty_df = materialize(queries.read_table(spark, planted_dir, "documents").limit(0))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, planted_dir).collect() == []
