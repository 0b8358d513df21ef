import pytest

import corpus_pipeline
from glasshouse.llm.token_shards import read_token_shards
from glasshouse.scratch import materialize
from tests.llm.support import make_edge_case_corpus, random_text
from tests.support import values

# A made-up word that stands in for a toxic term.
INSULT = "grobwazzock"

CLEAN_DOCS = {doc_id: random_text(doc_id, 80) for doc_id in range(100, 160)}
TOXIC_DOCS = {
    doc_id: f"{random_text(doc_id, 80)} {INSULT}" for doc_id in range(200, 220)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: f"{CLEAN_DOCS[101]} and more"}
CONTAMINATED_DOCS = {400: f"{random_text(400, 60)} {random_text(9, 20)}"}


@pytest.fixture
def folder(spark, tmp_path):
    rows = [
        (doc_id, text, "ab"[doc_id % 2])
        for doc_id, text in (
            CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
        ).items()
    ]
    tables = {
        "documents": (rows, "doc_id long, text string, source string"),
        "labels": (
            [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(1, random_text(9, 20))], "item_id long, text string"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def ids_after_each_stage(spark, documents, input_dir):
    input_dtypes, stage_ids = documents.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        documents = materialize(stage(spark, documents, input_dir))
        assert documents.dtypes == input_dtypes or name == "token_output"
        stage_ids.append(values(documents, "doc_id"))
    return stage_ids


def test_stages_drop_expected_documents_and_run_writes_remaining_rows(spark, folder):
    stage_ids = ids_after_each_stage(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert stage_ids[:3] == [
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS],
        [*CLEAN_DOCS, *CONTAMINATED_DOCS],
        [*CLEAN_DOCS],
    ]
    assert (
        stage_ids[3]
        == stage_ids[4]
        == sorted([*CLEAN_DOCS, *(doc_id for doc_id in CLEAN_DOCS if doc_id % 2 == 0)])
    )
    assert (
        values(corpus_pipeline.run(spark, folder, f"{folder}/out"), "doc_id")
        == stage_ids[4]
    )
    assert (
        values(read_token_shards(spark, f"{folder}/out/tokens"), "doc_id")
        == stage_ids[4]
    )


def test_all_stages_handle_edge_case_rows_and_empty_corpus(spark, folder):
    toxicity, near_dedup, decontamination, mixing, tokens = ids_after_each_stage(
        spark, make_edge_case_corpus(spark), folder
    )
    assert toxicity == [None, 1, 2, 4, 4, 5, 6, 7]
    assert near_dedup == decontamination == [None, 1, 4, 6, 7]
    assert set(mixing) == {None, 4, 6, 7} and tokens == mixing
    assert (
        ids_after_each_stage(spark, make_edge_case_corpus(spark).limit(0), folder)
        == [[]] * 5
    )
