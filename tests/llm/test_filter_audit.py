from itertools import permutations

from cyclebook.llm import jobs
from cyclebook.llm.filter_audit import filter_interactions
from pyspark.sql import functions as F
from tests.llm.tables import write_tables

# Made up for the test, with copies, signs, capitals and repeated words.
TEXTS = ["a b " * 120, "a b " * 120, None, "", " ", "X Y", "costs 5 $", " ".join(f"w{i}" for i in range(200)),
         " ".join(f"W{i}" for i in range(250)) + " #", "\t" + " ".join(f"w{i % 99}" for i in range(199)), "\x0bone\x1ctwo", "\x0bone\x1ctwo"]


def removed_one_by_one(docs, names):
    """Per part, order and step what the filters do when they run one after the other."""
    rows = {}
    for part in {d["part"] for d in docs}:
        own = [d for d in docs if d["part"] == part]
        credit = dict.fromkeys(names, 0)
        for order in map("".join, permutations(names)):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d["fails"]]
                failing = sum(name in d["fails"] for d in own)
                left = [d for d in left if name not in d["fails"]]
                credit[name] += len(gone)
                rows[part, order, step] = [len(left), len(gone), failing - len(gone), sum(d["fails"] == {name} for d in own),
                                           sum(d["good"] for d in gone), sum(d["toxic"] for d in gone)]
        for key in [k for k in rows if k[0] == part]:
            rows[key].append(credit[key[1][key[2] - 1]])
    return rows


def test_every_order_equals_running_the_filters_in_it(spark, tmp_path):
    documents = [(i, TEXTS[i * 7 % len(TEXTS)], ["x", "y", None][i % 3]) for i in range(60)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 60, 3)] + [(1, None, None)]
    folder = write_tables(spark, tmp_path, documents=(documents, "doc_id long, text string, source string"),
                          labels=(labels, "doc_id long, quality int, toxic int"))
    known, docs = {i: (q, t) for i, q, t in labels}, []
    for i, text, source in documents:
        text = text or ""
        words = text.encode().split()
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
                 "D": bool(set(text) & set("#$%&*|")), "E": any((t or "") == text for _, t, _ in documents[:i])}
        docs.append({"part": source or "", "fails": {f for f in fails if fails[f]}, "good": known.get(i, (0, 0))[0] == 1,
                     "toxic": known.get(i, (0, 0))[1] == 1})
    found = jobs.filter_interactions(spark, folder).collect()
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r.part, r.filter_order, r.step): [r[c] for c in columns] for r in found} == removed_one_by_one(docs, "ABCDE")
    assert len(found) == 3 * 120 * 5


def test_null_conditions_pass_and_parts_keep_their_names(spark):
    docs = spark.createDataFrame([(None, None), (None, True), (3, False)], "part int, failed boolean")
    rows = filter_interactions(docs, "part", {"F": F.col("failed")}, {"part_sum": F.col("part")}).collect()
    assert {(r.part, r.kept, r.removed, r.part_sum) for r in rows} == {(None, 1, 1, 0), (3, 1, 0, 0)}
    assert filter_interactions(docs.limit(0), "part", {"F": F.col("failed")}, {}).count() == 0
