"""Rupee amounts written as text, read into exact decimals.

Accepted: an optional currency mark (₹, Rs., Rs or INR, any case) and optional
spaces, an optional minus, digits with commas between digit groups in any
grouping (Indian 1,25,000 and Western 125,000 alike) and an optional point
with one or two decimals. Anything else is NULL. Values are never rescaled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"

_AMOUNT_RE = r"^(?i)(?:₹|rs\.|rs|inr)? *(-?[0-9]+(?:,[0-9]+)*(?:\.[0-9]{1,2})?)$"


def parse_rupees(raw: Column) -> Column:
    """DECIMAL(18,2) amount of a rupee text, NULL when it is not a plain amount."""
    text = F.trim(raw)
    number = F.regexp_replace(F.regexp_extract(text, _AMOUNT_RE, 1), ",", "")
    return F.when(text.rlike(_AMOUNT_RE), number.try_cast(AMOUNT_TYPE))


def line_revenue(unit_price: Column, quantity: Column, discount_pct: Column) -> Column:
    """``unit_price × quantity × (1 − discount_pct/100)`` rounded half away from zero to paise.

    All arithmetic is decimal, so the sum of line revenues does not depend on
    how rows are partitioned. A NULL discount counts as no discount.
    """
    # A discount beyond three digits gives NULL; validation sets such lines aside.
    factor = F.lit(100) - F.coalesce(discount_pct, F.lit(0.0)).try_cast("decimal(7,4)")
    hundredths = (unit_price * quantity.cast("decimal(10,0)") * factor).try_cast("decimal(32,6)")
    return F.round(hundredths * F.lit(0.01).cast("decimal(2,2)"), 2).try_cast(AMOUNT_TYPE)
