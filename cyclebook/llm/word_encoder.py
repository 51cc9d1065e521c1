"""Exact token ids of many texts at once, by a byte-pair tokenizer that works within words.

A slice of texts is cut into words with Arrow. Each distinct word is encoded once, all words
of letters together: every round finds the first merge of each word and makes it in all of them.
The ids are then gathered in the order of the texts. Words with digits or other signs, very
long ones, and texts whose lower case or normal form is not plain go to the tokenizer's
library one by one, and repeated ones are remembered.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from .common import Remembered

CACHED_WORDS = 200_000
# Words with more bytes than this would make too many rounds for all others.
LONGEST_WORD = 48
# First byte of the letters from U+0500 on; which of those count as letters is left to the library.
LATE_LETTERS = 0xD4
# Byte-level vocabularies write bytes that aren't visible in Latin-1 as the code points from 256 on.
BYTE_SIGNS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class MergeTable:
    """The merges of a vocabulary, made in many words at the same time."""

    NONE = 1 << 62
    SPREAD = 0x9E3779B97F4A7C1

    def __init__(self, definition: bytes) -> None:
        model = json.loads(definition)["model"]
        ids, merges = model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        signs = [chr(BYTE_SIGNS.get(b, b)) for b in range(256)]
        # Ids of the bytes inside words, then of those at their ends.
        self.symbols = np.array([ids[s + end] for end in ("", model["end_of_word_suffix"]) for s in signs])
        self.merged = np.array([ids[a + b] for a, b in merges])
        self.size = len(ids)
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges])
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]
        # Most pairs have no merge, and a look at a hash of theirs rules out nearly all of those.
        self.hashes = np.zeros(1 << 20, bool)
        self.hashes[self.pairs * self.SPREAD >> 40 & 0xFFFFF] = True
        self.byte_pairs = self._keys(np.repeat(self.symbols[:256], 512), np.tile(self.symbols, 256))

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, above 32 bits left free; NONE if there is none."""
        pair = left * self.size + right
        likely = np.flatnonzero(self.hashes[pair * self.SPREAD >> 40 & 0xFFFFF])
        at = np.minimum(np.searchsorted(self.pairs, pair[likely]), len(self.pairs) - 1)
        keys = np.full(len(pair), self.NONE)
        keys[likely] = np.where(self.pairs[at] == pair[likely], self.ranks[at] << 32, self.NONE)
        return keys

    def encode(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words whose bytes are joined in ``data``, and how many each word has."""
        ends = np.cumsum(sizes)
        starts, first = ends - sizes, ends - sizes
        sign = data.astype(np.int64)
        sign[ends - 1] += 256
        symbol, places = self.symbols[sign], np.arange(len(data))
        before, after = places - 1, places + 1
        before[starts], after[ends - 1] = -1, -1
        # By the place of its left symbol, each pair's rank and place, so that the least is the next to merge.
        pair = np.full(len(data), self.NONE)
        left = np.flatnonzero(after >= 0)
        pair[left] = self.byte_pairs[sign[left] % 256 * 512 + sign[left + 1]] + left
        while len(starts):
            least = np.minimum.reduceat(pair, starts)
            # What is left of a finished word holds no merges, so it may count to the word before it.
            starts, least = starts[least < self.NONE], least[least < self.NONE]
            at = least & 0xFFFFFFFF
            gone = after[at]
            following = after[gone]
            symbol[at], after[at] = self.merged[least >> 32], following
            symbol[gone], pair[gone], pair[at] = -1, self.NONE, self.NONE
            a, b = at[following >= 0], following[following >= 0]
            before[b], pair[a] = a, self._keys(symbol[a], symbol[b]) + a
            a, b = before[at], at
            a, b = a[a >= 0], b[a >= 0]
            pair[a] = self._keys(symbol[a], symbol[b]) + a
        kept = symbol >= 0
        return symbol[kept].astype(np.uint32), np.add.reduceat(kept, first, dtype=np.int64) if len(first) else sizes


class WordEncoder:
    """Ids of texts by a tokenizer that drops white space and lower-cases.

    The tokenizer cuts texts into letters, single digits and runs of other signs before it
    looks up tokens, so no token spans white space. Words are taken in lower case and without
    the comma or full stop behind them.
    """

    # Words of letters, digits and plain signs, and their parts. The library cuts others, also
    # those with an apostrophe, for which it has rules of its own.
    PLAIN = re.compile(r"[\w!-&(-/:-@\[-`{-~]+")
    PARTS = re.compile(r"[^\W_]+|[\W_]+")
    # A comma or full stop that other signs stand before, with which it is one part.
    RUN = re.compile(r"[,.](?<=[^\w ].|_.) ")
    # Special tokens and letters whose lower case depends on others or is longer.
    ODD = ("<|", "Σ", "İ")

    def __init__(self, definition: bytes) -> None:
        # Spark runs a task for each core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenize = self.tokenizer.model.tokenize
        self.merges = MergeTable(definition)
        self.words = Remembered(self._word, CACHED_WORDS)
        self.odd_words = Remembered(self._odd_word, CACHED_WORDS // 4)

    def _word(self, word: str) -> bytes:
        """Ids of a word in lower case."""
        if word.isalpha():
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(BYTE_SIGNS)
            return array("I", [t.id for t in self.tokenize(word)]).tobytes()
        parts = self.PARTS.findall(word) if self.PLAIN.fullmatch(word) else []
        return b"".join(map(self.words.__getitem__, parts)) if len(parts) > 1 else self._odd_word(word)

    def _odd_word(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _distinct(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the words, and where those of each word start and how many they are."""
        _, offsets, data = words.buffers()
        data = np.frombuffer(data or b"", np.uint8)
        offsets = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1]
        sizes, late = np.diff(offsets), np.concatenate([[0], np.cumsum(data >= LATE_LETTERS)])[offsets]
        plain = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False) & (sizes <= LONGEST_WORD) & (late[1:] == late[:-1])
        together, found = self.merges.encode(data[offsets[0]:offsets[-1]][np.repeat(plain, sizes)], sizes[plain])
        others = [self.words[w] for w in words.filter(pa.array(~plain)).to_pylist()]
        count = np.empty(len(words), np.int32)
        count[plain], count[~plain] = found, np.fromiter(map(len, others), np.int32, len(others)) // 4
        start = np.empty_like(count)
        start[plain], start[~plain] = np.cumsum(found) - found, len(together) + np.cumsum(count[~plain]) - count[~plain]
        return np.concatenate([together, np.frombuffer(b"".join(others), np.uint32)]), start, count

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        plain, odd = [], {}
        for i, text in enumerate(texts):
            text = text.replace("\n", " ")
            if any(o in text for o in self.ODD) or not is_normalized("NFC", text):
                odd[i], text = text, ""
            text = text.lower()
            if not self.RUN.search(text):
                text = text.replace(", ", " , ").replace(". ", " . ")
            plain.append(text)
        words = pc.split_pattern(pa.array(plain, pa.string()), " ")
        coded = words.values.dictionary_encode()
        ids, start, count = self._distinct(coded.dictionary)
        word = coded.indices.to_numpy()
        count = count[word]
        through = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
        ids = ids[np.repeat(start[word] - through[:-1], count) + np.arange(through[-1], dtype=np.int32)]
        found = np.split(ids, through[words.offsets.to_numpy()[1:-1]])
        for i, text in odd.items():
            found[i] = np.frombuffer(b"".join(map(self.odd_words.__getitem__, text.split(" "))), np.uint32)
        return found[:len(texts)]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]
