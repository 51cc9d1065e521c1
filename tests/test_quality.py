"""Checks of the raw exports on small made-up tables."""

import json

from cyclebook.plans.quality import CHECKS, key_orphan_checks, quarantine_rows
from tests.builders import D, T, raw_tables


def test_each_check_finds_its_rows(spark):
    raw = raw_tables(
        spark,
        customers=[("cus_1", "Acme Test Co"), ("cus_1", "Again"), ("cus_2\n", "Line break"), ("cus_3", None)],
        subscriptions=[("sub_1", "cus_1", D(2024, 1, 1)), ("sub_2", "cus_9", D(2024, 1, 1))],
        items=[("si_1b", "sub_1", "prod_102"), ("si_5a", "sub_5", "prod_999")],
        usage=[("si_1b", T(2024, 1, 2), 1)] * 3 + [("si_404b", T(2024, 1, 2), None)],
        payments=[("pay_1", "sub_1", "cus_3", D(2024, 1, 2), 100), ("pay_2", "sub_8", "cus_8", None, 100)])
    rows = [tuple(r) for r in quarantine_rows(raw).collect()]
    found = {check: [json.loads(text) for c, _, text in rows if c == check] for check in CHECKS}
    # A parent key that occurs twice must not repeat or drop rows of the check.
    assert {c: len(r) for c, r in found.items()} == {
        "customer_id_repeated": 2, "subscription_no_customer": 1, "item_no_subscription": 1, "item_no_product": 1,
        "tier_no_product": 0, "usage_no_item": 1, "payment_no_subscription": 1, "payment_no_customer": 1,
        "payment_other_customer": 1, "usage_repeated_row": 2, "id_bad_format": 1}
    assert found["id_bad_format"] == [{"customer_id": "cus_2\n", "customer_name": "Line break"}]
    assert ("usage_no_item", "usage_records",
            '{"subscription_item_id":"si_404b","timestamp":"2024-01-02 12:00:00.000000","quantity":null}') in rows
    counts = {r.check_name: r.violating_rows for r in key_orphan_checks(quarantine_rows(raw)).collect()}
    assert counts == {c: len(r) for c, r in found.items()}
