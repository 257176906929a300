"""Finding raw card numbers that are still present in a table.

Cells are unpivoted into ``(…, column_name, value)`` rows (a narrow,
shuffle-free step), candidates are extracted with their position in the cell,
and only those whose key passes Luhn survive. Known tokens also pass Luhn
about one time in ten, so findings are anti-joined with the Luhn-valid stored
tokens only — a tenth of the map — instead of the whole map. Findings never
carry the raw number: only its last four digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardveil.functions.cards import (
    MIN_CANDIDATE_LENGTH,
    card_candidates,
    card_key,
    luhn_valid,
    mask_digits,
    strip_separators,
)
from cardveil.functions.names import file_date, month_string, table_name, year_string
from cardveil.operators.policy import SKIP, TABLE, with_policy
from cardveil.operators.token_map import TOKEN


def unpivot_cells(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """``(id_cols…, column_name, value)`` for every non-null cell of ``value_cols``, cast to string."""
    if not value_cols:
        raise ValueError("no columns to scan")
    cast = df.select(*id_cols, *[F.col(c).cast("string").alias(c) for c in value_cols])
    return cast.unpivot(list(id_cols), list(value_cols), "column_name", "value").where(F.col("value").isNotNull())


def candidates_in(cells: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per candidate occurrence: ``ordinal`` (1-based), ``candidate``, ``digits``, ``card_key``."""
    # Most cells are too short for a candidate, which their length tells faster than the pattern.
    exploded = cells.where(F.length(value_col) >= MIN_CANDIDATE_LENGTH).select(
        *[c for c in cells.columns if c != value_col],
        F.posexplode(card_candidates(F.col(value_col))).alias("__pos", "candidate"),
    )
    digits = strip_separators(F.col("candidate"))
    return exploded.select(
        *[c for c in exploded.columns if c not in ("__pos", "candidate")],
        (F.col("__pos") + 1).cast("int").alias("ordinal"),
        F.col("candidate"),
        digits.alias("digits"),
        card_key(digits).alias("card_key"),
    )


def valid_candidates(cells: DataFrame, value_col: str = "value", min_len: int = 14, max_len: int = 18) -> DataFrame:
    """Candidates whose digit count lies in the range and whose key passes Luhn."""
    c = candidates_in(cells, value_col)
    return c.where(F.length("digits").between(min_len, max_len) & luhn_valid(F.col("card_key")))


def luhn_token_set(token_map: DataFrame) -> DataFrame:
    """Distinct stored tokens that pass Luhn, as ``card_key`` — the only ones a scan could confuse."""
    return token_map.select(F.col(TOKEN).alias("card_key")).where(luhn_valid(F.col("card_key"))).distinct()


def exclude_known_tokens(findings: DataFrame, token_map: DataFrame | None) -> DataFrame:
    if token_map is None:
        return findings
    return findings.join(luhn_token_set(token_map), "card_key", "left_anti")


def policy_scanned_cells(df: DataFrame, policies: DataFrame, delivery_col: str = "delivery") -> DataFrame:
    """Cells of every column except the delivery and its policy's exempt columns."""
    value_cols = [c for c in df.columns if c != delivery_col]
    tagged = with_policy(df, policies, delivery_col)
    cells = unpivot_cells(tagged, [delivery_col, TABLE, SKIP], value_cols)
    return cells.where(~F.array_contains(F.col(SKIP), F.col("column_name"))).drop(SKIP)


def scan_for_leaks(
    df: DataFrame, policies: DataFrame, token_map: DataFrame | None, delivery_col: str = "delivery"
) -> DataFrame:
    """Masked findings ``(delivery, column_name, ordinal, masked)`` in non-exempt columns."""
    cells = policy_scanned_cells(df, policies, delivery_col)
    findings = exclude_known_tokens(valid_candidates(cells), token_map)
    return findings.select(delivery_col, "column_name", "ordinal", mask_digits(F.col("digits")).alias("masked"))


def summarize_leaks(findings: DataFrame, delivery_col: str = "delivery") -> DataFrame:
    """Finding counts per delivery and column; any row refuses its delivery."""
    return findings.groupBy(delivery_col, "column_name").agg(F.count(F.lit(1)).alias("findings"))


def leaks_by_month(findings: DataFrame) -> DataFrame:
    """Findings per table, column and month of the delivery's date, with the distinct masked numbers.

    A masked number shows four digits, so a set of them stays small.
    """
    day = file_date(F.col("delivery"))
    keys = [table_name(F.col("delivery")).alias("table_name"), F.col("column_name"), year_string(day).alias("year"), month_string(day).alias("month")]
    return findings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("delivery").alias("deliveries"),
        F.array_sort(F.collect_set("masked")).alias("masked"),
    )


def leak_report(tables: Sequence[DataFrame], policies: DataFrame, token_map: DataFrame | None) -> DataFrame:
    """Exposure per table and column over all deliveries, exempt columns included."""
    parts = []
    for df in tables:
        value_cols = [c for c in df.columns if c != "delivery"]
        tagged = with_policy(df, policies)
        parts.append(unpivot_cells(tagged, ["delivery", TABLE, SKIP], value_cols))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    exempt = F.array_contains(F.col(SKIP), F.col("column_name"))
    # A number that is everywhere is one row per delivery and column before it meets the tokens.
    found = valid_candidates(cells).groupBy("delivery", TABLE, "column_name", "card_key")
    found = found.agg(F.count(F.lit(1)).alias("times"), F.max(exempt).alias("exempt"))
    return exclude_known_tokens(found, token_map).groupBy(F.col(TABLE).alias("table_name"), "column_name").agg(
        F.sum("times").alias("findings"),
        F.count_distinct("delivery").alias("deliveries"),
        F.max("exempt").alias("exempt"),
    )


def scan_text(df: DataFrame, id_cols: Sequence[str], text_col: str) -> DataFrame:
    """Luhn-valid candidates of one text column: ids, ``ordinal`` among all candidates, ``masked``, ``length``."""
    cells = df.select(*id_cols, F.col(text_col).alias("value")).where(F.col("value").isNotNull())
    found = valid_candidates(cells)
    return found.select(
        *id_cols,
        "ordinal",
        mask_digits(F.col("digits")).alias("masked"),
        F.length("digits").cast("int").alias("length"),
    )
