"""Column expressions that find, normalize and check card numbers.

Everything here is a native Spark ``Column`` expression, so it runs inside
whole-stage code generation (or, for the higher-order functions, inside the
JVM interpreter) and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A card-number candidate: not touching another ASCII digit on either side;
# up to two extra leading zeros; then either 14-16 contiguous digits or four
# digit groups of 4, 4, 4 and 2-4 digits joined by exactly one hyphen or ASCII
# whitespace character. Matches are leftmost and non-overlapping.
SEPARATOR_CLASS = "[-\\t\\n\\x0B\\f\\r ]"
CANDIDATE_PATTERN = (
    "(?<![0-9])0{0,2}(?:[0-9]{14,16}|(?:[0-9]{4}" + SEPARATOR_CLASS + "){3}[0-9]{2,4})(?![0-9])"
)
# The characters of the shortest candidate.
MIN_CANDIDATE_LENGTH = 14

KEY_LENGTH = 16


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def card_candidates(text: Column | str, pattern: str = CANDIDATE_PATTERN) -> Column:
    """All candidates in ``text`` in reading order; NULL for NULL text."""
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def strip_separators(candidate: Column | str) -> Column:
    """The candidate without hyphens and ASCII whitespace."""
    return F.regexp_replace(_col(candidate), SEPARATOR_CLASS, "")


def ascii_digits(value: Column | str) -> Column:
    """Only the ASCII digits 0-9 of ``value``."""
    return F.regexp_replace(_col(value), "[^0-9]", "")


def card_key(value: Column | str) -> Column:
    """The 16-digit lookup key: ASCII digits only, the last 16, zero-padded left.

    A value without digits (such as ``N/A``) gives sixteen zeros. No Luhn test.
    NULL stays NULL.
    """
    return F.lpad(F.right(ascii_digits(value), F.lit(KEY_LENGTH)), KEY_LENGTH, "0")


def trimmed(value: Column | str) -> Column:
    """``value`` without white space at either end, tabs and line breaks included."""
    return F.btrim(_col(value), F.lit(" \t\n\v\f\r"))


def luhn_valid(value: Column | str) -> Column:
    """True when ``value`` is non-empty, all ASCII digits and passes Luhn mod 10.

    False (never NULL) for NULL, empty or non-digit input. Built on Spark's
    native ``luhn_check``; the ASCII test is needed because ``luhn_check``
    accepts other Unicode digits.
    """
    v = _col(value)
    return F.coalesce(v.rlike("^[0-9]+$") & F.call_function("luhn_check", v), F.lit(False))


def digit_count_between(digits: Column | str, min_len: int, max_len: int) -> Column:
    return F.length(_col(digits)).between(min_len, max_len)


def is_valid_candidate(candidate: Column | str, min_len: int = 14, max_len: int = 18) -> Column:
    """A candidate whose digits lie in the length range and whose key passes Luhn.

    Leading zeros never change a Luhn sum, so testing the padded key and the
    raw digits is the same for candidates of up to 16 digits.
    """
    digits = strip_separators(candidate)
    return digit_count_between(digits, min_len, max_len) & luhn_valid(card_key(digits))


def mask_digits(digits: Column | str, keep: int = 4) -> Column:
    """``digits`` with all but the last ``keep`` characters replaced by ``*``."""
    d = _col(digits)
    return F.concat(
        F.repeat(F.lit("*"), F.greatest(F.length(d) - keep, F.lit(0))),
        F.right(d, F.lit(keep)),
    )


def segment_text(text: Column | str, pattern: str = CANDIDATE_PATTERN) -> Column:
    """Split text into ordered ``struct(gap, candidate)`` pairs, losslessly.

    ``split`` with limit -1 yields one more gap than there are candidates; the
    gaps are zipped with the candidates plus a trailing NULL, so concatenating
    ``gap || candidate`` over all elements rebuilds the text exactly. NULL text
    gives NULL; empty text gives one element with an empty gap.
    """
    t = _col(text)
    gaps = F.split(t, pattern, -1)
    cands = F.concat(card_candidates(t, pattern), F.array(F.lit(None).cast("string")))
    return F.zip_with(gaps, cands, lambda g, c: F.struct(g.alias("gap"), c.alias("candidate")))


def rebuild_text(segments: Column | str) -> Column:
    """Concatenate ``gap || candidate`` over ordered segments."""
    return F.array_join(
        F.transform(_col(segments), lambda s: F.concat(s["gap"], F.coalesce(s["candidate"], F.lit("")))),
        "",
    )


def valid_candidate_keys(text: Column | str, min_len: int = 14, max_len: int = 18) -> Column:
    """Distinct keys of the valid candidates in ``text`` (empty array for NULL)."""
    keys = F.transform(
        F.filter(
            F.coalesce(card_candidates(text), F.array().cast("array<string>")),
            lambda c: is_valid_candidate(c, min_len, max_len),
        ),
        lambda c: card_key(strip_separators(c)),
    )
    return F.array_distinct(keys)


def rewrite_text(text: Column | str, tokens: Column | str, min_len: int = 14, max_len: int = 18) -> Column:
    """Replace each valid candidate of ``text`` by its token from the map ``tokens``.

    ``tokens`` is a ``map<string,string>`` from key to token. Invalid
    candidates, candidates without a token, and all other text are kept. NULL
    text stays NULL.
    """
    t = _col(text)
    m = _col(tokens)

    def piece(seg: Column) -> Column:
        cand = seg["candidate"]
        tok = F.when(
            cand.isNotNull() & is_valid_candidate(cand, min_len, max_len),
            F.try_element_at(m, card_key(strip_separators(cand))),
        )
        return F.concat(seg["gap"], F.coalesce(tok, cand, F.lit("")))

    return F.array_join(F.transform(segment_text(t), piece), "")


def substitute_token(raw: Column | str, token: Column | str) -> Column:
    """The token for a non-null cell, NULL for a NULL cell."""
    return F.when(_col(raw).isNotNull(), _col(token))


def overlong(value: Column | str, max_chars: int = KEY_LENGTH) -> Column:
    """True for a non-null cell longer than ``max_chars`` characters."""
    v = _col(value)
    return v.isNotNull() & (F.length(v) > max_chars)
