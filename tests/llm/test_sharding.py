import random
import zlib
from collections import defaultdict

import pytest

from cyclebook.llm import sharding


def cut(spark, texts, shards):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = sharding.cut_into_shards(docs, shards).collect()
    by_shard = defaultdict(list)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        by_shard[r.shard].append(r)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts))) and set(by_shard) <= set(range(shards))
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    return by_shard


@pytest.mark.parametrize("seed", [1, 2])
def test_sizes_differ_by_no_more_than_a_document(spark, seed):
    rng = random.Random(seed)
    texts = ["é" * rng.randrange(300) + str(i) for i in range(3000)] + ["copied text"] * 1500 + [None, "", ""]
    sizes = [sum(r["size"] for r in own) for own in cut(spark, texts, 12).values()]
    assert len(sizes) == 12 and max(sizes) - min(sizes) <= 2 * 616


def test_large_documents_get_shards_of_their_own(spark):
    texts = ["x" * 50_000, "y" * 90_000] + [f"text {i} " * 10 for i in range(500)]
    by_shard = cut(spark, texts, 10)
    alone = [own[0].doc_id for own in by_shard.values() if len(own) == 1]
    rest = [sum(r["size"] for r in own) for own in by_shard.values() if len(own) > 1]
    assert sorted(alone) == [0, 1] and len(rest) == 8 and max(rest) - min(rest) < 250


def test_copies_stay_together_unless_they_exceed_a_shard(spark):
    texts = [f"text {i % 400} " * 9 for i in range(2000)]
    split = defaultdict(set)
    for shard, own in cut(spark, texts, 8).items():
        for r in own:
            split[texts[r.doc_id]].add(shard)
    assert sum(len(s) > 1 for s in split.values()) <= 7


def test_fewer_documents_than_shards_and_none(spark):
    assert sorted(len(own) for own in cut(spark, ["a", "b" * 99, None], 40).values()) == [1, 1, 1]
    assert cut(spark, [], 40) == {}


def test_ids_may_repeat_or_be_null(spark):
    docs = spark.createDataFrame([(None, "a", 1), (None, "a", 2), (7, "b", 3), (7, "b", 3)], "id long, text string, shard int")
    rows = sharding.cut_into_shards(docs, 2, id_col="id").collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(0, 0), (0, 1), (1, 0), (1, 1)]
