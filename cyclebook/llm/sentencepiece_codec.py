"""SentencePiece BPE encoding and decoding.

Byte-pair encoding repeatedly merges the adjacent pair whose union has the best score.
The same result is found here without a merge queue: a sequence of vocabulary pieces is
the encoding of its text exactly when every two neighbours, taken alone, merge back into
just those two. So the encoder walks through the text with the longest piece an
Aho-Corasick automaton finds, checks it against the piece before by re-merging the two,
and steps back to shorter pieces where they disagree; a bitfield keeps the positions from
which no encoding can go on, so none is tried twice.

Texts are encoded in stretches that no piece of the vocabulary can cross (a word with the
spaces before it), and stretches seen before come from a bounded cache.

Every row is encoded on its own, repeated ones too. Null and empty texts have no ids. Text
outside the vocabulary becomes byte pieces, so decoding gives back the text.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import SLICE_ROWS, Remembered, text_slices

SPACE = "▁"
CACHED_STRETCHES = 600_000
CACHED_PAIRS = 200_000


def _one_replacement_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace-each-byte", _one_replacement_per_byte)


class PieceDecoder:
    """The vocabulary of a SentencePiece BPE model, and decoding with it."""

    def __init__(self, model: bytes) -> None:
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        self.score: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        self.spelling: list[bytes] = [b""] * size
        for i in range(size):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                byte = int(piece[3:5], 16)
                self.byte_ids[byte] = i
                self.spelling[i] = bytes([byte])
            elif lib.is_unknown(i):
                self.spelling[i] = " ⁇ ".encode()
            elif not lib.is_control(i):
                self.score[piece] = lib.get_score(i)
                self.ids[piece] = i
                self.spelling[i] = piece.replace(SPACE, " ").encode()
        self.control = frozenset(i for i in range(size) if lib.is_control(i))
        self.word_starts = frozenset(i for p, i in self.ids.items() if p[0] == SPACE)

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence of ids; the space put before the first word goes."""
        runs = [ids.tolist()]
        if not self.control.isdisjoint(runs[0]):
            # A control id has no text, but ends a sequence of bytes.
            runs = [list(run) for control, run in groupby(runs[0], self.control.__contains__) if not control]
        text = "".join(b"".join(map(self.spelling.__getitem__, run)).decode("utf-8", "replace-each-byte") for run in runs)
        return text[1:] if runs and runs[0] and runs[0][0] in self.word_starts else text


class PieceCodec(PieceDecoder):
    """Encodes and decodes with the vocabulary of a SentencePiece BPE model."""

    def __init__(self, model: bytes) -> None:
        super().__init__(model)
        self.automaton = ahocorasick.Automaton()
        for piece in self.score:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.cut = self._stretch_pattern().findall
        self.pairs: dict[tuple[str, str], bool] = {}
        self.widest = max(map(len, self.score))
        # Pieces that merging their own characters gives; no other can be part of an encoding.
        self.reachable = {p for p in self.score if len(self._merged(p)) == 1}
        self.edges: tuple[dict, dict] = ({}, {})
        self.joined = {p[i:i + 2] for p in self.score for i in range(len(p) - 1)}
        self.stretches = Remembered(self._stretch, CACHED_STRETCHES)

    def _stretch_pattern(self) -> re.Pattern[str]:
        """Cuts where no piece reaches across: before a space mark after other text, and
        around line breaks, unless some piece joins them to their neighbours."""
        long = [p for p in self.score if len(p) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in long):
            return re.compile(r"(?s).+")
        if any("\n" in p for p in long):
            return re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        return re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")

    def _merged(self, text: str, until: int = 1) -> list[str]:
        """Merges a short text by score, the leftmost of equals first, down to ``until`` parts."""
        parts = list(text)
        while len(parts) > until:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]] | None:
        """The parts that stand at one end of a piece while it is merged (side 0: its start,
        1: its end), each with the scores at which it is formed and merged into the next.

        None if scores don't fall from merge to merge, so that they don't tell the order.
        """
        known = self.edges[side].get(piece, 0)
        if known == 0:
            known, part, absorbed = [], piece, -inf
            while known is not None:
                formed = self.score.get(part, -inf) if len(part) > 1 else inf
                if formed <= absorbed:
                    known = None
                    break
                known.append((part, formed, absorbed))
                if len(part) == 1:
                    break
                part, absorbed = self._merged(part, until=2)[-side], formed
            self.edges[side][piece] = known
        return known

    def _compatible(self, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are when merged from their characters.

        They don't if, at some moment of the merging, the part at the end of the left one
        and the part at the start of the right one have a better score together than either
        has with its own side.
        """
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            ends, starts = self._edge(left, 1), self._edge(right, 0)
            if ends is None or starts is None:
                known = self._merged(left + right) == [left, right]
            else:
                known = True
                for x, x_formed, x_absorbed in ends:
                    for y, y_formed, y_absorbed in starts:
                        score = self.score.get(x + y)
                        if score is not None and x_formed > y_absorbed and y_formed > x_absorbed:
                            if score in (x_absorbed, y_absorbed):
                                known = self._merged(left + right) == [left, right]
                            elif score > x_absorbed and score > y_absorbed:
                                known = False
            self.pairs[left, right] = known
        return known

    def _pieces(self, text: str) -> list[str]:
        """Backtracking encoding of one stretch."""
        size, widest, reachable, longest = len(text), self.widest, self.reachable, self.automaton.longest_prefix
        failed = bytearray(size // 8 + 1)
        tokens: list[str] = []
        pos = 0
        length = longest(text[:widest])
        while pos < size:
            # From the longest match down; a single character is always possible.
            length = length or 1
            while length:
                end = pos + length
                piece = text[pos:end]
                if ((piece in reachable or length == 1) and not failed[end >> 3] >> (end & 7) & 1
                        and (not tokens or self._compatible(tokens[-1], piece))):
                    tokens.append(piece)
                    pos = end
                    length = longest(text[pos:pos + widest])
                    break
                length -= 1
            else:
                while not length:
                    failed[pos >> 3] |= 1 << (pos & 7)
                    length = len(tokens.pop())
                    pos -= length
                    length -= 1
        return tokens

    def _stretch(self, stretch: str) -> bytes:
        """Ids of a stretch, cut further where two characters stand together in no piece."""
        cuts = [i for i in range(1, len(stretch)) if stretch[i - 1:i + 1] not in self.joined]
        if cuts:
            return b"".join(self.stretches[stretch[a:b]] for a, b in pairwise([0, *cuts, len(stretch)]))
        ids = array("i")
        for piece in self._pieces(stretch):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[b] for b in piece.encode())
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without begin or end ids."""
        if not text:
            return np.empty(0, np.int32)
        stretches = self.cut(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.stretches.__getitem__, stretches)), np.int32)


@lru_cache(maxsize=2)
def _decoder(model: bytes) -> PieceDecoder:
    return PieceDecoder(model)


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode(text: str | Column, model: bytes) -> Column:
    """Ids of every text as ``array<int>``; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for texts in (texts for batch in batches for texts in text_slices(batch)):
            encoded = [codec.encode(t) for t in texts]
            ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate(encoded))

    return ids_of(text)


def decode(ids: str | Column, model: bytes) -> Column:
    """Text of every ``array<int>`` of ids; null and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(model)
        for some in (batch.slice(start, SLICE_ROWS) for batch in batches for start in range(0, len(batch), SLICE_ROWS)):
            yield pa.array((decoder.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in some),
                           pa.string())

    return text_of(ids)
