"""Tests that each pipeline stage applies its filtering and handles edge cases and empty input."""

import pytest
from pyspark.sql.functions import asc_nulls_last, col, length

import corpus_pipeline
from casario.sinks.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text


def test_each_stage_removes_expected_rows_and_lines(spark, tmp_path):
    footer = "All rights reserved by the site"
    shared_line = random_text(50, 20)
    rows = [
        *(
            (doc_id, f"{random_text(doc_id, 80)}\n{footer}", "aa", "site")
            for doc_id in range(6)
        ),
        (10, "far too short", "aa", "site"),
        (11, random_text(11, 80, "абвгдежз"), None, "site"),
        (12, f"{random_text(12, 80)}\n{shared_line}", "aa", "other"),
        (13, f"{shared_line}!\n{random_text(13, 80)}", "aa", "other"),
        (14, random_text(0, 80).upper(), "aa", "other"),
    ]
    docs = input_df = make_documents_df(spark, rows)
    texts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        texts_by_stage.append(
            dict(
                docs.filter(length("text") == col("n_chars"))[
                    "doc_id", "text"
                ].collect()
            )
        )
    clean_texts = {doc_id: random_text(doc_id, 80) for doc_id in range(6)}
    assert texts_by_stage[0] == clean_texts | {row[0]: row[1] for row in rows[7:]}
    assert set(texts_by_stage[0]) - set(texts_by_stage[1]) == {11}
    assert texts_by_stage[2] == texts_by_stage[1] | {13: random_text(13, 80)}
    assert set(texts_by_stage[2]) - set(texts_by_stage[3]) == {14}


@pytest.mark.parametrize(
    ("rows", "packed"), [(EDGE_CASE_ROWS, [-7, 12, 50, 50, None]), ([], [])]
)
def test_pipeline_end_to_end(spark, tmp_path, rows, packed):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    first_pieces_df = pieces_df.filter("start = 0").orderBy(asc_nulls_last("doc_id"))
    assert [row.doc_id for row in first_pieces_df.collect()] == packed
