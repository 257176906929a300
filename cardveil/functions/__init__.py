"""Column-level building blocks: card detection, keys, Luhn, names, SQL functions."""

from cardveil.functions.cards import (
    CANDIDATE_PATTERN,
    ascii_digits,
    card_candidates,
    card_key,
    is_valid_candidate,
    luhn_valid,
    mask_digits,
    overlong,
    rebuild_text,
    rewrite_text,
    segment_text,
    strip_separators,
    substitute_token,
    valid_candidate_keys,
)
from cardveil.functions.sql import register_sql_functions

__all__ = [
    "CANDIDATE_PATTERN",
    "ascii_digits",
    "card_candidates",
    "card_key",
    "is_valid_candidate",
    "luhn_valid",
    "mask_digits",
    "overlong",
    "rebuild_text",
    "register_sql_functions",
    "rewrite_text",
    "segment_text",
    "strip_separators",
    "substitute_token",
    "valid_candidate_keys",
]
