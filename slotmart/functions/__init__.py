"""Column expressions shared by the jobs."""

from slotmart.functions.money import (
    commission_of,
    exact_mean,
    fits_money,
    money_text,
)
from slotmart.functions.text import (
    canonical_enum,
    enum_ok,
    fold_text,
    over_capacity,
    text_size,
)

__all__ = [
    "canonical_enum",
    "commission_of",
    "enum_ok",
    "exact_mean",
    "fits_money",
    "fold_text",
    "money_text",
    "over_capacity",
    "text_size",
]
