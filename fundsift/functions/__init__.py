"""Column expressions shared by every operator."""

from fundsift.functions.text import (
    NULL_TOKENS,
    WHITESPACE,
    blank_to_null,
    fold_case_and_spaces,
    is_blank,
    is_null_token,
    normalise_text,
    strip_whitespace,
    title_case,
)
from fundsift.functions.money import MONEY, money, money_round, parse_money
from fundsift.functions.dates import parse_deal_date
from fundsift.functions.hashing import uniform

__all__ = [
    "NULL_TOKENS",
    "WHITESPACE",
    "blank_to_null",
    "fold_case_and_spaces",
    "is_blank",
    "is_null_token",
    "normalise_text",
    "strip_whitespace",
    "title_case",
    "MONEY",
    "money",
    "money_round",
    "parse_money",
    "parse_deal_date",
    "uniform",
]
