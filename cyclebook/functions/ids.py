"""Id cleaning: raw ids are a text prefix and a number (``cus_1716``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of the raw ids, by entity.
CUSTOMER, SUBSCRIPTION, ITEM, PRODUCT, PAYMENT = "cus_", "sub_", "si_", "prod_", "pay_"


def strip_id_prefix(col: Column | str, prefix: str) -> Column:
    """Remove the first occurrence of ``prefix`` (case-sensitive, anywhere in the text).

    Only the first match goes, so ``si_si_1`` becomes ``si_1``. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    pos = F.instr(c, prefix)
    return F.when(pos > 0, F.overlay(c, F.lit(""), pos, F.lit(len(prefix)))).otherwise(c)


def id_to_int(col: Column | str, prefix: str) -> Column:
    """Strip ``prefix`` and read the rest as int; a rest that is not an integer fails
    the job, whatever the session's ANSI setting."""
    stripped = strip_id_prefix(col, prefix)
    value = stripped.try_cast("int")
    return F.when(
        stripped.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed id (prefix {prefix}): "), stripped)),
    ).otherwise(value).cast("int")
