import zlib

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cyclebook.llm import packing
from cyclebook.llm.common import tokenizer_file
from cyclebook.llm.word_encoder import WordEncoder

DEFINITION = tokenizer_file("word_bpe_49k.json")
LIBRARY = Tokenizer.from_str(DEFINITION.decode())
ENCODER = WordEncoder(DEFINITION)
PARTS = ["The", "the", " ", "\n", "\t", "'s", "'", "'RE", "İ", "Σ", "ΑΣ", "é", "é", "12", "_", ".", "!?", "<|endoftext|>", "<|", "😀", "中文",
         " ", "\x1c", "\x85", "ß", "ing", "́", "​", "½", "Ⅷ"]


@settings(max_examples=400, deadline=None)
@example("A\U00013460")
@given(st.one_of(st.text(max_size=50), st.lists(st.sampled_from(PARTS), max_size=20).map("".join)))
def test_ids_equal_the_library(text):
    assert ENCODER.encode(text).tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@example([])
@example(["", " ", "a" * 100, "the wordings " * 3])
@given(st.lists(st.one_of(st.text("abcdeinorst éßñжя,.", max_size=60), st.lists(st.sampled_from(PARTS), max_size=9).map("".join)), max_size=8))
def test_texts_encoded_together_keep_their_own_ids(texts):
    found = ENCODER.encode_all(texts)
    assert [ids.tolist() for ids in found] == [LIBRARY.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), min_size=1, max_size=200), st.integers(2, 64), st.integers(64 * 64, 3 * 64 * 64))
def test_best_fit_keeps_every_limit(lengths, max_documents, max_attention):
    lengths = np.array(lengths)
    sequence, offset = packing.best_fit(lengths, 64, max_documents, max_attention)
    for s in np.unique(sequence):
        own = np.argsort(offset[sequence == s])
        sizes = lengths[sequence == s][own]
        assert (offset[sequence == s][own] == np.cumsum([0, *sizes[:-1]])).all()
        assert sizes.sum() <= 64 and len(sizes) <= max_documents and (sizes**2).sum() <= max_attention


def test_best_fit_is_close_to_the_least_number_of_sequences():
    lengths = np.random.default_rng(1).integers(1, 1500, 5000)
    sequence, _ = packing.best_fit(lengths, 4096, 4096, 4096**2)
    assert len(np.unique(sequence)) <= 1.005 * lengths.sum() / 4096 + 1


def test_pieces_cover_all_documents(spark):
    rows = [(1, "one two three"), (2, None), (3, ""), (4, "word " * 9_000), (5, "one two three"), (6, "a" * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = packing.pack(docs, DEFINITION).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, text in rows:
        ids = np.array([*LIBRARY.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = got[got.doc_id == doc_id]
        assert own.start.tolist() == list(range(0, len(ids), 4096)) and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s:s + 4096].tobytes()) for s in own.start]
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 4096 and own.offset.tolist() == [0, *own.length.cumsum()[:-1]]


@pytest.mark.parametrize("share_sequences", [1, 2048])
def test_shares_use_separate_sequences(spark, share_sequences):
    docs = spark.range(300).selectExpr("id as doc_id", "repeat('word ', cast(id as int)) as text")
    got = packing.pack(docs, DEFINITION, share_sequences=share_sequences).toPandas()
    assert len(got) == 300 and got.groupby("sequence_id").length.sum().max() <= 4096


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), DEFINITION).count() == 0
