import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cyclebook.llm.exact_dedup import content_hash, drop_exact_duplicates, exact_groups

TEXTS = ["a b", "ab", "a\n\tb ", "", None, " \v\f\r", "c", "a b", "A b", "x" * 50_000, "x" * 50_000 + " ", "é", "é"]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}


@pytest.mark.parametrize("hash_of", [content_hash, lambda sha: F.substring(sha, 1, 1)], ids=["full hash", "colliding hash"])
def test_groups_equal_brute_force(spark, hash_of):
    rows = [(i, TEXTS[i * 7 % len(TEXTS)]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("hash", F.lit("clash")).withColumn("bare", F.lit(1))
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_groups(docs, hash_of=hash_of).collect()}
    assert got == brute_force(rows)


def test_kept_documents_have_all_their_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 5), (2, "ab", 6), (3, "c", 7)], "doc_id long, text string, keep_id int")
    assert sorted(map(tuple, drop_exact_duplicates(docs).collect())) == [(1, "a b", 5), (3, "c", 7)]


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
