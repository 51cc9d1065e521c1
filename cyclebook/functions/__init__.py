"""Column expressions shared by the billing jobs. All are built-in Spark expressions."""

from cyclebook.functions.ids import id_to_int, strip_id_prefix
from cyclebook.functions.money import cents_to_dollars, rounded_percent
from cyclebook.functions.dates import (
    billing_cycle_date,
    cycle_bounds,
    month_label,
    overage_quantity,
)

__all__ = [
    "id_to_int",
    "strip_id_prefix",
    "cents_to_dollars",
    "rounded_percent",
    "billing_cycle_date",
    "cycle_bounds",
    "month_label",
    "overage_quantity",
]
