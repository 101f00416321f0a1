"""Canonical spellings of the free-typed labels in the order extracts.

Text is trimmed and inner runs of white space collapse to one space; empty text
is NULL; matching ignores case. Unmatched text is kept, trimmed and collapsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product categories: canonical names, then extra aliases (lower case) for them.
CATEGORIES = ["Electronics", "Fashion", "Home & Kitchen", "Beauty & Personal Care",
              "Books", "Sports & Fitness", "Grocery & Gourmet", "Toys & Games"]
CATEGORY_ALIASES = {
    "electronic": "Electronics",
    "fashions": "Fashion",
    "home and kitchen": "Home & Kitchen",
    "beauty": "Beauty & Personal Care",
    "book": "Books",
    "sports": "Sports & Fitness",
    "grocery": "Grocery & Gourmet",
    "toys": "Toys & Games",
}

# Payment methods: canonical names, then extra aliases (lower case) for them.
PAYMENT_METHODS = ["UPI", "Cash on Delivery", "Credit Card", "Debit Card",
                   "Net Banking", "Wallet", "EMI", "Pay Later"]
PAYMENT_ALIASES = {
    "cod": "Cash on Delivery",
    "cc": "Credit Card",
    "dc": "Debit Card",
    "netbanking": "Net Banking",
    "e-wallet": "Wallet",
    "no cost emi": "EMI",
    "bnpl": "Pay Later",
}

# Order statuses as the extracts should spell them.
ORDER_STATUSES = ["Delivered", "Returned", "Cancelled", "Return Requested"]

# Membership flags as typed in the extracts (lower case).
MEMBER_TRUE = ["y", "yes", "true", "1"]
MEMBER_FALSE = ["n", "no", "false", "0"]


def clean_text(col: Column) -> Column:
    """Trim, collapse inner white space to one space, and turn empty text into NULL."""
    text = F.trim(F.regexp_replace(col, r"\s+", " "))
    return F.when(text != "", text)


def map_clean(text: Column, canonical: list[str], aliases: dict[str, str]) -> Column:
    """Canonical label of already cleaned text (see ``clean_text``); unmatched text is kept."""
    key = F.lower(text)
    table = {name.lower(): name for name in canonical}
    table.update(aliases)
    expr = None
    for k, v in table.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr.otherwise(text)


def standard_category(col: Column) -> Column:
    return map_clean(clean_text(col), CATEGORIES, CATEGORY_ALIASES)


def standard_payment(col: Column) -> Column:
    return map_clean(clean_text(col), PAYMENT_METHODS, PAYMENT_ALIASES)


def standard_status(col: Column) -> Column:
    return map_clean(clean_text(col), ORDER_STATUSES, {})


def title_words(col: Column) -> Column:
    """Each space-separated word capitalised (first letter upper case, the rest lower)."""
    return F.initcap(clean_text(col))


def standard_state(col: Column) -> Column:
    return title_words(col)


def flag_clean(text: Column) -> Column:
    """Boolean membership of already cleaned text; NULL when it is no known flag."""
    key = F.lower(text)
    return (F.when(key.isin(*MEMBER_TRUE), F.lit(True))
            .when(key.isin(*MEMBER_FALSE), F.lit(False)))


def member_flag(col: Column) -> Column:
    """Boolean membership from Y/N, Yes/No, TRUE/false or 1/0 text; NULL otherwise."""
    return flag_clean(clean_text(col))


def member_label(col: Column) -> Column:
    """Membership as canonical text ('true'/'false'), unmatched text kept cleaned."""
    flag = member_flag(col)
    return F.when(flag.isNotNull(), flag.cast("string")).otherwise(clean_text(col))
