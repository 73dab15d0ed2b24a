"""Detection and redaction of leaked credentials, including multi-part credentials.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong candidates are
always reported. A weak candidate, such as a username, a host or a high-entropy string, is ordinary
text on its own. It is reported only if a complementary part occurs within ``max_distance``
characters in the same scope (a paragraph or a config file section).

Scopes never span documents, so the interval join runs map-side, without a shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import documents
from quayside.llm.workers import apply_arrow_udf, map_batches

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200
MIN_ENTROPY_BITS = 3.5
FINDINGS_SCHEMA = (
    "findings array<struct<kind: string, role: string, start: long, end: long, "
    "strong: boolean, credential: int>>"
)


def _is_high_entropy(word: str) -> bool:
    """Return whether a word has lowercase, uppercase and digits, and high Shannon entropy."""
    probs = [count / len(word) for count in Counter(word).values()]
    has_all_classes = all(
        any(map(pred, word)) for pred in (str.islower, str.isupper, str.isdigit)
    )
    return has_all_classes and -sum(p * math.log2(p) for p in probs) >= MIN_ENTROPY_BITS


@dataclass(frozen=True)
class Detector:
    """Detects one kind of candidate: leftmost, non-overlapping matches filtered by ``accepts``.

    The pattern must behave identically in Python's ``re`` and in RE2, which prefilters the texts.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    accepts: Callable[[re.Match], bool] = bool
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the candidate spans as end-exclusive code point offsets."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (match.span(self.group) for match in matches if self.accepts(match))


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"""[^\s"',;]"""
# Detectors for credentials and their parts. This order breaks ties between equal start offsets.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        True,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    Detector("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, True, r"[0-9a-f]{24,}"),
    Detector(
        "user",
        IDENTIFIER,
        False,
        rf"(?i)(user(_?name)?|login|uid|(client|account|app|key)_?id){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
    ),
    Detector("url_user", IDENTIFIER, False, r"://([^\s/:@]+):[^\s/@]+@", group=1),
    Detector("url_password", SECRET, False, r"://[^\s/:@]*:([^\s/@]+)@", group=1),
    Detector(
        "passphrase",
        SECRET,
        False,
        rf"(?i)(pass(word|wd|phrase)?|pwd|secret(_?access)?(_?key)?){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{3,}}",
    ),
    Detector(
        "random",
        SECRET,
        False,
        r"[A-Za-z0-9+/_-]{20,}=*",
        lambda match: _is_high_entropy(match[0]),
    ),
    Detector(
        "url_host",
        ENDPOINT,
        False,
        r"://([^\s/@]*@)?([A-Za-z0-9.-]+(:[0-9]+)?)",
        group=2,
    ),
    Detector(
        "host",
        ENDPOINT,
        False,
        rf"(?i)(host(name)?|server|endpoint){_ASSIGNMENT_PATTERN}[A-Za-z0-9.-]+(:[0-9]+)?",
    ),
)
# A blank line, a [section] header or a line of dashes starts a new scope.
SCOPE_DELIMITER_PATTERN = re.compile(
    r"^(?:\[[^\[\]\n]*\]|-{3,})?[ \t\r]*$", re.MULTILINE
)
URL_PATTERN = re.compile(r"://\S+")


class _Candidate(NamedTuple):
    start: int
    listed: int
    end: int

    @property
    def detector(self) -> Detector:
        return DETECTORS[self.listed]


def find_credentials(
    docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` per input row, with findings ordered by start, then kind.

    Each finding has a kind, a role, an end-exclusive span in code points and a ``strong`` flag.
    Linked parts share a zero-based ``credential`` index, which is null for an unlinked strong
    finding. ``max_distance`` is inclusive. Secret values are not returned.

    Null or empty texts have no findings, and there is no limit on text length. Null and duplicate
    ids are passed through, other columns are ignored, and empty input gives empty output.
    """

    def scan_batch(batch: pa.RecordBatch) -> dict:
        findings_by_row = {
            row: findings for row, _, findings in _scan(batch["text"], max_distance)
        }
        findings = [findings_by_row.get(row, []) for row in range(len(batch))]
        return {"doc_id": batch["doc_id"], "findings": findings}

    df = docs.select(documents.doc_id(), documents.sanitized_text())
    return map_batches(df, scan_batch, f"doc_id long, {FINDINGS_SCHEMA}")


def redact_credentials(
    docs: DataFrame, mask: str = "[REDACTED]", max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Replace each finding in ``docs`` with ``mask``. Overlapping findings share a single mask.

    All rows and columns are preserved, and texts without findings are unchanged.
    """

    def redact(texts: pa.Array) -> dict:
        redacted = [None] * len(texts)
        for row, text, findings in _scan(texts, max_distance):
            segments, position = [], 0
            for finding in findings:
                if finding["start"] >= position:
                    segments += [text[position : finding["start"]], mask]
                position = max(position, finding["end"])
            redacted[row] = "".join(segments) + text[position:]
        return {"text": redacted}

    redacted = apply_arrow_udf(
        docs.sparkSession, redact, "text string", documents.sanitized_text()
    )
    df = docs.select(documents.row_struct(), redacted.alias("redacted"))
    return documents.with_new_text(df, F.col("redacted.text"))


def _scan(texts: pa.Array, max_distance: int) -> Iterator[tuple[int, str, list[dict]]]:
    """Yield the row index, text and findings for each text with at least one finding."""
    match_mask = np.array(
        [
            pc.match_substring_regex(texts, detector.pattern).fill_null(False)
            for detector in DETECTORS
        ]
    )
    for row in np.flatnonzero(match_mask.any(axis=0)).tolist():
        text = texts[row].as_py()
        candidates = [
            _Candidate(start, detector_idx, end)
            for detector_idx in np.flatnonzero(match_mask[:, row]).tolist()
            for start, end in DETECTORS[detector_idx].spans(text)
        ]
        if findings := _link_candidates(
            text, _drop_spurious_candidates(text, sorted(candidates)), max_distance
        ):
            yield row, text, findings


class _IntervalIndex:
    """The build side of an interval join. Spans must be sorted by start offset."""

    def __init__(self, spans: list[tuple[int, int]]) -> None:
        self.starts = [start for start, _ in spans]
        self.furthest = list(
            accumulate((end for _, end in spans), max, initial=-math.inf)
        )

    def has(self, max_start: int, min_end: int) -> bool:
        """Return whether any span has ``start <= max_start`` and ``end >= min_end``."""
        return self.furthest[bisect_right(self.starts, max_start)] >= min_end


def _drop_spurious_candidates(
    text: str, candidates: list[_Candidate]
) -> list[_Candidate]:
    """Drop weak candidates contained in a strong one, and high-entropy strings inside URLs."""
    strong_spans = _IntervalIndex(
        [(c.start, c.end) for c in candidates if c.detector.strong]
    )
    url_spans = _IntervalIndex([match.span() for match in URL_PATTERN.finditer(text)])

    def is_spurious(weak: _Candidate) -> bool:
        is_random_in_url = weak.detector.kind == "random" and url_spans.has(
            weak.start, weak.end
        )
        return is_random_in_url or strong_spans.has(weak.start, weak.end)

    return [c for c in candidates if c.detector.strong or not is_spurious(c)]


def _link_candidates(
    text: str, candidates: list[_Candidate], max_distance: int
) -> list[dict]:
    """Link secrets to identifiers and endpoints per scope, and return linked or strong findings."""
    scope_boundaries = [
        match.start() for match in SCOPE_DELIMITER_PATTERN.finditer(text)
    ]
    candidates_by_scope = defaultdict(list)
    for candidate in candidates:
        candidates_by_scope[bisect_right(scope_boundaries, candidate.start)].append(
            candidate
        )

    findings, credential_idx = [], -1
    for parts in candidates_by_scope.values():
        secrets = _IntervalIndex(
            [(p.start, p.end) for p in parts if p.detector.role == SECRET]
        )
        non_secrets = _IntervalIndex(
            [(p.start, p.end) for p in parts if p.detector.role != SECRET]
        )
        linked_until = -math.inf
        for part in parts:
            detector = part.detector
            complements = non_secrets if detector.role == SECRET else secrets
            is_linked = complements.has(
                part.end + max_distance, part.start - max_distance
            )
            if is_linked:
                credential_idx += part.start > linked_until
                linked_until = max(linked_until, part.end + max_distance)
            if is_linked or detector.strong:
                findings.append(
                    {
                        "kind": detector.kind,
                        "role": detector.role,
                        "start": part.start,
                        "end": part.end,
                        "strong": detector.strong,
                        "credential": credential_idx if is_linked else None,
                    }
                )
    return findings
