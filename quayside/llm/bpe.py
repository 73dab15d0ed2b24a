"""Byte-level BPE encoding by backtracking, equivalent to applying the merge rules in rank order.

Two tokens are compatible if BPE-encoding their concatenated bytes yields the same two tokens. The
BPE encoding of a pre-token is the unique segmentation in which all adjacent tokens are compatible.
The encoder searches for it from left to right: it takes the longest Aho-Corasick match at the
current position, falls back to shorter tokens until one is compatible, and backtracks if none is.
Failed positions are never revisited, so the running time is linear in the pre-token length.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from quayside.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from quayside.llm.words import byte_classes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Byte-level pre-tokenization pattern. Merges never cross pre-token boundaries.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
MAX_CACHE_ENTRIES = 340_000
MAX_CACHE_KEY_BYTES = 40
# A prime, so that token pairs hash evenly across the slots of the compatibility cache.
PAIR_SLOTS = 524_287

_regex_pretokenize = regex.compile(PRETOKENIZE_PATTERN).findall


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


class _BoundedCache(dict):
    """A size-bounded cache that computes missing values with a loader function.

    When full, it evicts the newest entries, since frequent keys tend to be inserted first.
    """

    def __init__(self, loader: Callable, should_cache: Callable) -> None:
        super().__init__()
        self.function = loader
        self.worth_keeping = should_cache

    def __missing__(self, key):
        value = self.function(key)
        if self.worth_keeping(key):
            if len(self) >= MAX_CACHE_ENTRIES:
                for _ in range(MAX_CACHE_ENTRIES // 4):
                    self.popitem()
            self[key] = value
        return value


class BacktrackingEncoder:
    """Encodes single pre-tokens. ``merges`` holds (left, right, merged) token ids in rank order."""

    def __init__(self, vocab: list[bytes], merges: list[tuple[int, int, int]]) -> None:
        self.count = len(vocab)
        self.lengths = [len(token_bytes) for token_bytes in vocab]
        pairs = (left * self.count + right for left, right, _ in merges)
        self.rank_of_pair = {pair: rank for rank, pair in enumerate(pairs)}
        # Direct-mapped cache: each slot holds its latest pair, with compatibility in the low bit.
        self.verdicts = array("q", [-1]) * PAIR_SLOTS

        # A token can only be emitted if applying the merges to its own bytes produces it.
        self.made = {
            token: (-1, token, token) for token, n in enumerate(self.lengths) if n == 1
        }
        for rank, (left, right, token) in enumerate(merges):
            if (
                left in self.made
                and right in self.made
                and self._stay_apart(left, right, rank)
            ):
                self.made[token] = rank, left, right
        reachable = {vocab[token]: token for token in self.made}

        self.shorter = [-1] * self.count
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_bytes, token in reachable.items():
            prefixes = (token_bytes[:end] for end in range(len(token_bytes) - 1, 0, -1))
            self.shorter[token] = next(
                (reachable[p] for p in prefixes if p in reachable), -1
            )
            self.automaton.add_word(token_bytes.decode("latin-1")[::-1], token)
        self.automaton.make_automaton()

    def encode(self, pretoken: bytes) -> list[int]:
        """Return the token ids of a single pre-token."""
        # Positions index the reversed input, where a match ends at its token's first byte. Among
        # matches with the same end position, the automaton yields the longest first.
        longest_match = dict(
            reversed(list(self.automaton.iter(pretoken.decode("latin-1")[::-1])))
        )
        lengths = self.lengths
        next_prefix = self.shorter
        is_compatible = self._compatible
        tokens, failed_positions = [], set()
        pos = len(pretoken) - 1
        token = longest_match[pos]
        while True:
            next_pos = pos - lengths[token]
            if next_pos not in failed_positions and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if next_pos < 0:
                    return tokens
                pos, token = next_pos, longest_match[next_pos]
                continue
            while next_prefix[token] < 0:
                failed_positions.add(pos)
                token = tokens.pop()
                pos += lengths[token]
            token = next_prefix[token]

    def _compatible(self, left: int, right: int) -> int:
        pair = left * self.count + right
        entry = self.verdicts[pair % PAIR_SLOTS]
        if entry >> 1 != pair:
            entry = self.verdicts[pair % PAIR_SLOTS] = pair << 1 | self._stay_apart(
                left, right
            )
        return entry & 1

    def _stay_apart(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoes their merges in reverse order, checking the pair at the boundary after each step.
        Merges of equal rank apply from left to right.
        """
        while (
            self.rank_of_pair.get(left * self.count + right, rank_limit) >= rank_limit
        ):
            left_rank, _, left_suffix = self.made[left]
            right_rank, right_prefix, _ = self.made[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


class Tokenizer:
    """A byte-level BPE tokenizer for Arrow arrays, loaded from a ``tokenizer.json``.

    It is small enough to broadcast, and builds its automaton lazily on first use.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        self.special = {
            added["content"].encode(): added["id"] for added in config["added_tokens"]
        }
        id_to_bytes = {
            token: bytes(byte_decoder[c] for c in text) for text, token in vocab.items()
        }
        id_to_bytes |= {
            token: token_bytes for token_bytes, token in self.special.items()
        }
        # Lookup table indexed by token id, stored as concatenated token bytes plus offsets.
        vocab_bytes = [
            id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)
        ]
        self.table = pa.array(vocab_bytes, pa.large_binary())
        self.id_type = np.dtype("H" if len(vocab_bytes) <= 1 << 16 else "I")
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.merges = np.array(merges, self.id_type)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Nulls count as empty; special tokens map to their ids.

        Texts are first split into roughly word-sized chunks; each distinct chunk is encoded once.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = self._sure_borders(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_array(data, boundaries).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            list(map(self._known.__getitem__, distinct_chunks)), pa.large_binary()
        )
        id_bytes, chunk_offsets = flatten_bytes(encoded.take(chunks.indices))
        row_offsets = (
            chunk_offsets[boundaries.searchsorted(offsets)] // self.id_type.itemsize
        )
        return list_array(id_bytes.view(self.id_type), row_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.table))
        )
        data, offsets = flatten_bytes(
            self.table.take(pc.if_else(in_vocab, flat_ids, None))
        )
        texts = binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _sure_borders(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the pre-token boundaries that two adjacent bytes alone guarantee."""
        raw_bytes = data.tobytes()

        def byte_mask(pattern: bytes, exclude: bytes = b"") -> np.ndarray:
            table = np.frombuffer(byte_classes(pattern), bool).copy()
            table[list(exclude)] = False
            return np.frombuffer(raw_bytes.translate(table.tobytes()), bool)

        is_boundary = np.zeros(len(data) + 1, bool)
        # A space followed by a byte that cannot start whitespace or a special token.
        special_first_bytes = bytes(token_bytes[0] for token_bytes in self.special)
        is_non_space = byte_mask(
            rb"[^\x00-\x20\xc2\xe1-\xe3]", exclude=special_first_bytes
        )
        is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
        # An ASCII letter followed by an ASCII non-letter that appears in no special token.
        is_non_letter = byte_mask(
            rb"[^A-Za-z\x80-\xff]", exclude=b"".join(self.special)
        )
        is_boundary[1:-1] |= byte_mask(rb"[A-Za-z]")[:-1] & is_non_letter[1:]
        return is_boundary

    @cached_property
    def _backtracker(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self.table.to_pylist(), self.merges.tolist())

    @cached_property
    def _known(self) -> _BoundedCache:
        return _BoundedCache(
            self._encode_chunk, lambda chunk: len(chunk) <= MAX_CACHE_KEY_BYTES
        )

    @cached_property
    def _split_at_special(self) -> Callable[[bytes], list[bytes]]:
        longest_first = sorted(self.special, key=len, reverse=True)
        alternation = b"|".join(map(regex.escape, longest_first)) or b"(?!)"
        return regex.compile(b"(%s)" % alternation).split

    def _encode_chunk(self, chunk: bytes) -> bytes:
        if chunk in self.special:
            return array(self.id_type.char, [self.special[chunk]]).tobytes()
        text = chunk.decode()
        if not text.removeprefix(" ").isalpha():
            parts = [part for part in self._split_at_special(chunk) if part]
            if len(parts) == 1:
                parts = [pretoken.encode() for pretoken in _pretokenize(text)]
            if len(parts) > 1:
                return b"".join([self._known[part] for part in parts])
        return array(self.id_type.char, self._backtracker.encode(chunk)).tobytes()


def _pretokenize(text: str) -> list[str]:
    if text.isascii() or "Cn" not in map(unicodedata.category, text):
        return _regex_pretokenize(text)
    # Whether a recently assigned code point is a letter depends on the regex engine's Unicode
    # version, so use the engine from `tokenizers`, which these vocabularies normally run on.
    splitter = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(PRETOKENIZE_PATTERN), "isolated"
    )
    return [pretoken for pretoken, _ in splitter.pre_tokenize_str(text)]


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to byte values. Printable bytes represent themselves."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    remapped = {chr(256 + i): byte for i, byte in enumerate(unprintable)}
    return {chr(byte): byte for byte in range(256)} | remapped


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported))
        or any(
            " " in added["content"]
            or added["lstrip"]
            or added["rstrip"]
            or added["single_word"]
            for added in config["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
