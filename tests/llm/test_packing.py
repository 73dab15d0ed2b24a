"""Tests that sequence packing keeps every token exactly once and follows best-fit decreasing."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
import tokenizers

from quayside.llm import bpe, queries
from quayside.llm.packing import as_matrix, pack_best_fit, write_packed
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df

EOS_TOKEN_ID = 50256


@pytest.mark.parametrize("length", [1, 7, 64, 100])
def test_assigns_each_chunk_to_best_fit_sequence(length):
    sizes = sorted(
        random.Random(length).choices(range(1, length + 1), k=400), reverse=True
    )
    free_capacities = []
    for size, sequence_id in zip(sizes, pack_best_fit(sizes, length)):
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= size), default=None
        )
        if best_fit is None:
            free_capacities.append(best_fit := length)
        assert free_capacities[sequence_id] == best_fit
        free_capacities[sequence_id] -= size


def assert_lossless(sequences, rows, length):
    tokenizer = tokenizers.Tokenizer.from_file(bpe.default_tokenizer_path())
    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        ids = (
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        )
        expected.update(
            (doc_id, n, ids[n : n + length]) for n in range(0, len(ids), length)
        )
    matrices = (
        as_matrix(sequences, name).tolist() for name in ("input_ids", "position_ids")
    )
    for row, ids, positions in zip(sequences.to_pylist(), *matrices):
        bounds = row["cu_seqlens"]
        assert (bounds[0], bounds[-1], len(ids)) == (0, row["n_tokens"], length)
        assert set(ids[bounds[-1] :]) <= {EOS_TOKEN_ID} and not any(
            positions[bounds[-1] :]
        )
        for doc_id, offset, start, end in zip(
            row["doc_ids"], row["doc_offsets"], bounds, bounds[1:]
        ):
            actual[doc_id, offset, tuple(ids[start:end])] += 1
            assert positions[start:end] == list(range(end - start))
    assert actual == expected
    assert len(sequences["sequence_id"].unique()) == len(sequences)


def test_packs_edge_case_rows_with_small_pools(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (1, " a" * 63), (2, " a" * 64), (3, " a" * 127)]
    packed_df = write_packed(
        create_corpus_df(spark, rows), str(tmp_path / "out"), length=64, pool_tokens=100
    )
    assert_lossless(packed_df.toArrow(), rows, 64)


def test_empty_input(spark, tmp_path):
    assert (
        as_matrix(
            write_packed(create_corpus_df(spark, []), str(tmp_path / "out")).toArrow()
        ).size
        == 0
    )


def test_query_is_lossless_with_low_padding(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    sequences = queries.packed_sequences(spark, sample_dir).toArrow()
    assert_lossless(sequences, zip(docs["doc_id"], docs["text"]), 2048)
    assert sum(sequences["n_tokens"].to_pylist()) > 0.99 * 2048 * len(sequences)
