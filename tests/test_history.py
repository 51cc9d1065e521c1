"""Versions of customers over a sequence of made-up exports."""

import datetime as dt
import random

import pytest

from cyclebook.plans.history import merge_customer_export
from cyclebook.sources.store import VersionedTable


def test_versions_in_force_are_those_of_each_export(spark, tmp_path):
    table, rng, exports = VersionedTable(spark, str(tmp_path / "history")), random.Random(6), {}

    def merge(day):
        merge_customer_export(table, spark.createDataFrame(list(exports[day].items()), "customer_id int, customer_name string"), day)
        return sorted(map(tuple, table.read().collect()), key=str)

    for month in range(1, 6):
        day = dt.date(2024, month, 1)
        exports[day] = {c: rng.choice([None, "A", "a", "A "]) for c in range(30) if rng.random() < 0.8}
        rows = merge(day)
        assert merge(day) == rows
    for day, customers in exports.items():
        assert {c: name for c, start, end, name in rows if start <= day and (end is None or end > day)} == customers
    assert len({row[:2] for row in rows}) == len(rows)
    # A version ends only where the next export differs.
    days = sorted(exports)
    for c, start, end, name in rows:
        if end is not None:
            assert exports[end].get(c, "missing") != name or c not in exports[end]
            assert all(exports[d].get(c, "missing") == name for d in days if start <= d < end)

    exports[day] = {1: "corrected"}
    assert [r for r in merge(day) if r[2] is None] == [(1, day, None, "corrected")]
    with pytest.raises(ValueError, match="too late"):
        merge(dt.date(2024, 2, 1))
