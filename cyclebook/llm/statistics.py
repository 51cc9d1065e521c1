"""Statistics of a document's form: what it is made of, not what it says."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

NAMES = ("log_words", "word_length", "longest_word", "distinct_words", "top_word", "upper", "digits", "sentence_marks",
         "other_marks", "marks_inside", "other_bytes", "log_lines", "line_length", "repeated_lines", "capital_words",
         "marked_words", "stop_ends", "byte_entropy")

_LOWER, _UPPER, _DIGIT, _SPACE, _SENTENCE, _OTHER, _HIGH = range(7)


def _kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    for kind, members in ((_LOWER, b"abcdefghijklmnopqrstuvwxyz"), (_UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                          (_DIGIT, b"0123456789"), (_SPACE, b" \t\n\v\f\r"), (_SENTENCE, b".,;:'\"-()")):
        kinds[list(members)] = kind
    kinds[128:] = _HIGH
    return kinds


KINDS = _kinds()


def document_statistics(text: str) -> list[float]:
    """The statistics in the order of NAMES; all are 0 for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(NAMES)
    n = len(words)
    data = np.frombuffer(text.encode(), np.uint8)
    seen = np.bincount(data, minlength=256)
    kind = np.bincount(KINDS, weights=seen, minlength=7)
    solid = max(1.0, len(data) - kind[_SPACE])
    share = seen[seen > 0] / len(data)
    lines = [x for x in text.split("\n") if x.strip()]
    counts = Counter(words)
    lengths = list(map(len, words))
    marked = sum(not w[-1].isalnum() for w in words)
    ends = sum(w[-1] in ".,;:" for w in words)
    return [
        math.log1p(n), sum(lengths) / n, math.log1p(max(lengths)), len(counts) / n ** 0.8, max(counts.values()) / n,
        kind[_UPPER] / solid, kind[_DIGIT] / solid, kind[_SENTENCE] / solid, kind[_OTHER] / solid,
        (kind[_SENTENCE] + kind[_OTHER]) / n, kind[_HIGH] / solid, math.log1p(len(lines)), math.log1p(n / len(lines)),
        1 - len(set(lines)) / len(lines), sum(map(str.isupper, words)) / n, marked / n, ends / n,
        float(-(share * np.log2(share)).sum()),
    ]
