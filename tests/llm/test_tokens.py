"""Tests for the backtracking encoder against the tokenizers library and naive BPE merging."""

import hashlib
import os
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from quayside.llm import bpe, queries
from quayside.llm.tokens import decode_documents, encode_documents, round_trip
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_corpus_df,
    sort_rows,
)
from tests.support import collect_as_dicts, tuples

TEXT_FRAGMENTS = [" ", " ", "  ", "\n", "\n\n", "\t", "\xa0", "\x85", "\x1c", "\x00"]
TEXT_FRAGMENTS += [
    "'",
    "'s",
    "'ll",
    "'T",
    "a",
    "the",
    "ing",
    "É",
    "ß",
    "漢字",
    "😀",
    "12",
    "½",
]
TEXT_FRAGMENTS += ["!", "...", "<", "<|endoftext|>", "<|endof"]
# Wide spaces, a combining accent, and letters from recent versions of Unicode.
TEXT_FRAGMENTS += map(chr, [0x2003, 0x3000, 0x301, 0x1C89, 0xA7CE, 0x323B0])


@pytest.fixture(scope="module")
def ours():
    return bpe.Tokenizer(bpe.default_tokenizer_path())


@pytest.fixture(scope="module")
def theirs():
    return tokenizers.Tokenizer.from_file(bpe.default_tokenizer_path())


def test_encode_matches_reference_on_edge_cases_and_full_vocab(ours, theirs):
    rng = random.Random(0)
    vocab = [theirs.decode([token]) for token in range(theirs.get_vocab_size())]
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(5000)] + vocab
    texts += ["".join(rng.choices(vocab, k=4)).replace(" ", "") for _ in range(5000)]
    texts += [char * length for char in "a=- 0\n" for length in (*range(70), 20_001)]
    expected = [
        encoding.ids
        for encoding in theirs.encode_batch(texts, add_special_tokens=False)
    ]
    ids = ours.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert ours.decode(ids).to_pylist() == texts


def test_decode_matches_reference_on_arbitrary_ids(ours, theirs):
    id_lists = [
        random.Random(n).choices([*range(260), 50256, 99_999], k=6) for n in range(500)
    ]
    expected = theirs.decode_batch(id_lists, skip_special_tokens=False)
    assert ours.decode(pa.array([*id_lists, None, [None, -1]])).to_pylist() == [
        *expected,
        "",
        "",
    ]


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_on_random_merge_rules(seed):
    rng = random.Random(seed)
    vocab = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(range(len(vocab)), k=2)
        if len(joined := vocab[left] + vocab[right]) < 7 and joined not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(joined)
    encoder = bpe.BacktrackingEncoder(vocab, merges)
    for _ in range(100):
        tokens = rng.choices([0, 1], k=rng.randint(1, 20))
        piece = b"".join(vocab[token] for token in tokens)
        merged = bytes(tokens)
        for left, right, token in merges:
            merged = merged.replace(bytes([left, right]), bytes([token]))
        assert encoder.encode(piece) == list(merged)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark):
    docs = create_corpus_df(spark, EDGE_CASE_ROWS)
    decoded_df = decode_documents(encode_documents(docs)).drop("token_ids")
    assert tuples(decoded_df, "doc_id", "text") == sort_rows(
        (n, text or "") for n, text in EDGE_CASE_ROWS
    )
    assert_columns_preserved(decoded_df, docs)
    assert round_trip(create_corpus_df(spark, [])).collect() == []
    assert tuples(
        round_trip(create_corpus_df(spark, [(None, None)])), "token_ids", "decoded"
    ) == [([], "")]


def test_query_digests_match_reference(spark, sample_dir, theirs):
    expected = {}
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = theirs.encode(doc["text"], add_special_tokens=False).ids
        contents = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        expected[doc["doc_id"]] = [
            len(ids),
            *(hashlib.sha256(c).hexdigest() for c in contents),
        ]
    rows = collect_as_dicts(queries.token_round_trip(spark, sample_dir))
    assert {row.pop("doc_id"): list(row.values()) for row in rows} == expected
