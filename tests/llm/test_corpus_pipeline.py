from pathlib import Path

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from playtally.workspace import materialize, get_checkpoint_dir
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_rows, rows_of

FOOTER = "\nSubscribe to our newsletter."


def test_every_stage_takes_effect(spark):
    # The email address is synthetic.
    pii_text = f"{generate_text(30, 20)} ann [at] example [dot] org"
    rows = [
        *((doc_id, generate_text(40, doc_id) + FOOTER) for doc_id in range(10)),
        (20, pii_text),
        (21, generate_text(2000, 21)),
        (22, generate_text(2000, 21) + " more"),
        (23, "too short"),
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == expected_dtypes
    expected_texts = {doc_id: generate_text(40, doc_id) for doc_id in range(10)}
    expected_texts |= {
        20: f"{generate_text(30, 20)} [EMAIL]",
        21: generate_text(2000, 21),
    }
    assert_rows(
        docs.select("doc_id", "text", "n_chars", "kept_text"),
        [(doc_id, text, len(text), "extra") for doc_id, text in expected_texts.items()],
    )
    packing_plan = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {doc_id for (doc_id,) in rows_of(packing_plan.select("doc_id"))} == set(
        expected_texts
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.line_dedup, corpus_pipeline.personal_data]
)
def test_editing_stages_preserve_clean_edge_case_documents(spark, stage):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    assert_rows(stage(spark, docs, ""), rows_of(docs))


@pytest.mark.parametrize(
    ("rows", "kept"), [(EDGE_CASE_DOCUMENTS, [None, 5, 6, 6, -8]), ([], [])]
)
def test_run_cleans_up_intermediate_tables(spark, tmp_path, rows, kept):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.glob("step-*"))
    packing_plan = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows(packing_plan.filter("piece = 0").select("doc_id"), zip(kept))
    assert len(set(checkpoint_dir.glob("step-*")) - paths_before) == 1
