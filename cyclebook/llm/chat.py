"""Conversations as token sequences with a loss mask.

Each turn is put together from tokens: a reserved id that opens it, the role, a reserved
id that starts the text, the text, and a reserved id that closes it. Role and text are
encoded on their own, so no token spans a border, and their text can't produce a reserved
id. The mask covers the text of the trained role and comes from marks at the borders of
the parts, added up along the tokens.

Strings that chat templates use for control may occur in texts. There a backslash is put
after their first character (one more if there are some already), so that formatted text
never contains them by accident; reading back removes it.

Null roles and texts count as empty. Turns with the same number are ordered by role and
text. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import text_slices

# Reserved ids follow the tokenizer's own ids in this order.
OPEN, TEXT, CLOSE = MARKS = ("<|turn|>", "<|text|>", "<|done|>")
CONTROL = (*MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<|system|>", "<|user|>", "<|assistant|>", "<|end|>",
           "<s>", "</s>", "[INST]", "[/INST]")
_BODIES = {first: "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first) for first in "<["}
_PLAIN = re.compile("|".join(rf"{re.escape(f)}(?=\\*(?:{b}))" for f, b in _BODIES.items()))
_ESCAPED = re.compile("|".join(rf"{re.escape(f)}\\(?=\\*(?:{b}))" for f, b in _BODIES.items()))


def escape(text: str) -> str:
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0], text)


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True  # their strings in a text are then ordinary text
    return tokenizer


def format_turns(turns: DataFrame, definition: bytes, trained_role: str = "assistant", conv_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn: ``conv_id``, ``place`` (from 0), ``start`` (tokens of the
    conversation before it), ``ids`` and ``loss`` (0 or 1 for each id).

    The ids of a conversation's rows in order of ``place`` are its sequence. ``definition``
    is a byte-level tokenizer.
    """

    @F.arrow_udf("struct<ids:array<int>,loss:array<tinyint>>")
    def tokens(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(definition)
        opens, starts, closes = (tokenizer.get_vocab_size() + i for i in range(len(MARKS)))
        for roles, texts in batches:
            ids, ends, marks = [], [0], []
            for role_part, text_part in zip(text_slices(roles), text_slices(texts), strict=True):
                encoded = tokenizer.encode_batch_fast([escape(t) for t in [*role_part, *text_part]], add_special_tokens=False)
                for role, head, body in zip(role_part, encoded[:len(role_part)], encoded[len(role_part):], strict=True):
                    turn = [opens, *head.ids, starts, *body.ids, closes]
                    if role == trained_role:
                        marks.append((ends[-1] + len(head.ids) + 2, ends[-1] + len(turn) - 1))
                    ids.append(np.array(turn, np.int32))
                    ends.append(ends[-1] + len(turn))
            borders = np.zeros(ends[-1] + 1, np.int8)
            for first, last in marks:
                borders[first] += 1
                borders[last] -= 1
            ends = pa.array(ends, pa.int32())
            flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(ends, flat), pa.ListArray.from_arrays(ends, np.cumsum(borders[:-1], dtype=np.int8))], ["ids", "loss"])

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text"), tokens(role_col, text_col).alias("tokens"))
    return rows.select("conv_id", (F.row_number().over(order) - 1).alias("place"),
                       F.coalesce(F.sum(F.size("tokens.ids")).over(before), F.lit(0)).alias("start"), "tokens.ids", "tokens.loss")


def read_turns(ids: str | Column, loss: str | Column, definition: bytes) -> Column:
    """What the tokens of a turn say: ``role``, ``text``, ``trained`` (the text under the
    mask), and ``formatted`` (everything as one string, with reserved ids by name)."""

    @F.arrow_udf("struct<role:string,text:string,trained:string,formatted:string>")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(definition)
        size = tokenizer.get_vocab_size()
        for id_rows, loss_rows in batches:
            rows = []
            for ids, loss in zip(id_rows, loss_rows, strict=True):
                ids, loss = ids.values.to_numpy(), loss.values.to_numpy()
                at = np.flatnonzero(ids >= size)
                parts = [ids[at[0] + 1:at[1]], ids[at[1] + 1:at[2]], ids[(loss == 1) & (ids < size)]]
                role, text, trained = tokenizer.decode_batch([p.tolist() for p in parts], skip_special_tokens=False)
                rows.append((unescape(role), unescape(text), unescape(trained), f"{OPEN}{role}{TEXT}{text}{CLOSE}"))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], ["role", "text", "trained", "formatted"])

    return read(ids, loss)


def conversation_digests(formatted: DataFrame, definition: bytes) -> DataFrame:
    """Per conversation, read back from its tokens: ``n_turns``, ``turns_sha256`` (role and
    text of each turn, each followed by a line break), ``loss_chars`` and ``loss_sha256``
    (all text under the mask), and ``formatted_chars``.

    Turns pass one by one, so a conversation of any length takes little memory.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conv_type = formatted.schema["conv_id"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None

        def closed() -> pa.RecordBatch:
            conv, turns, said, chars, trained, shown = current
            return pa.RecordBatch.from_pylist([dict(zip(columns, [conv, turns, said.hexdigest(), chars, trained.hexdigest(), shown],
                                                        strict=True))])

        for batch in batches:
            done = []
            for conv, role, text, trained, shown in zip(*(batch.column(c).to_pylist() for c in batch.schema.names), strict=True):
                if current is None or current[0] != conv:
                    if current is not None:
                        done.append(closed())
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(trained)
                current[4].update(trained.encode())
                current[5] += shown
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if current is not None:
            yield closed()

    read = formatted.select("conv_id", "place", read_turns("ids", "loss", definition).alias("said"))
    return (read.select("conv_id", "place", "said.role", "said.text", "said.trained", F.length("said.formatted").cast("long").alias("shown"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
            .mapInArrow(digests, f"conv_id {conv_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                 "formatted_chars long"))
