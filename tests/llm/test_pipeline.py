"""Tests that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quayside.llm.tokens import decode_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_corpus_df,
    sort_rows,
    generate_text,
)
from tests.support import tuples

BENCHMARK_QUESTION = generate_text("question", 14)


def write_inputs(spark, data_dir, rows, trusted_ids):
    create_corpus_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    ids = pa.array(trusted_ids, pa.int64())
    labels = {"doc_id": ids, "quality": pa.array([1] * len(ids), pa.int32())}
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_pipeline_removes_low_quality_duplicate_and_contaminated_text(spark, tmp_path):
    clean_rows = [
        (n, f"{generate_text(n, 40)}\n{generate_text(f'more {n}', 40)}")
        for n in range(150)
    ]
    words = clean_rows[1][1].split()
    dirty_rows = [
        (
            200,
            " ".join(f"{word.upper()}!!" for word in generate_text("junk", 40).split()),
        ),
        (201, clean_rows[0][1]),
        (202, f"{generate_text(2, 40)}\n{generate_text('own', 40)}"),
        (
            203,
            "\n".join(
                " ".join(words[start : start + 16]) for start in range(0, 80, 16)
            ),
        ),
        (204, f"{generate_text('leak', 60)} {BENCHMARK_QUESTION}"),
    ]
    data_dir = write_inputs(
        spark, tmp_path, clean_rows + dirty_rows + EDGE_CASE_ROWS[:9], range(150)
    )
    decoded_df = decode_documents(corpus_pipeline.run(spark, data_dir))
    expected = {*clean_rows, (202, generate_text("own", 40)), *EDGE_CASE_ROWS[3:9]} - {
        (None, None)
    }
    assert tuples(decoded_df, "doc_id", "text") == sort_rows(expected)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (
            "quality_classifier",
            [(901, None), (902, ""), (903, " \t\n\n"), (None, None)],
        ),
        ("line_dedup", [(2, BENCHMARK_QUESTION)]),
        (
            "ngram_jaccard_join",
            [(2, BENCHMARK_QUESTION), (904, generate_text("twice", 30))],
        ),
        (
            "benchmark_decontamination",
            [(1, BENCHMARK_QUESTION), (2, BENCHMARK_QUESTION)],
        ),
    ],
)
def test_filter_stage_handles_edge_case_rows(spark, tmp_path, stage, dropped):
    rows = [(1, BENCHMARK_QUESTION), (2, BENCHMARK_QUESTION), *EDGE_CASE_ROWS]
    docs = create_corpus_df(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, docs, write_inputs(spark, tmp_path, [], [])
    )
    assert_columns_preserved(result_df, docs)
    for row in dropped:
        rows.remove(row)
    assert tuples(result_df, "doc_id", "text") == sort_rows(rows)


def test_encoding_stage_handles_edge_case_rows(spark, tmp_path):
    encoded_df = corpus_pipeline.encode_tokens(
        spark, create_corpus_df(spark, EDGE_CASE_ROWS), str(tmp_path)
    )
    expected = sort_rows((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    assert tuples(decode_documents(encoded_df), "doc_id", "text") == expected


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).collect()
        == []
    )
