"""Per-table policies: which columns hold cards, which hold free text, which are exempt.

A policy table has one row per table: ``table_name``, ``container``,
``cc_columns``, ``free_text_columns``, ``skip_check_columns`` and
``delimiter``. It is a small configuration table (one row per table kind), so
it is broadcast after its size is checked, and each data row is tagged with
its policy's arrays; operators then decide per row with ``array_contains``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardveil.functions.names import table_name

# Largest policy table that is broadcast; there is one row per table kind.
MAX_POLICY_ROWS = 100_000

TABLE = "__cv_table"
CC = "__cv_cc"
TEXT = "__cv_text"
SKIP = "__cv_skip"
CONTAINER = "__cv_container"
POLICY_FOUND = "__cv_has_policy"
DELIMITER = "__cv_delim"
POLICY_COLUMNS = (TABLE, CC, TEXT, SKIP, CONTAINER, POLICY_FOUND)


def policy_rows(policies: DataFrame) -> DataFrame:
    """The policy table with NULL arrays read as empty and its size checked for broadcasting."""
    empty = F.array().cast("array<string>")
    p = policies.select(
        F.col("table_name").alias(TABLE),
        F.col("container").alias(CONTAINER),
        F.coalesce(F.col("cc_columns"), empty).alias(CC),
        F.coalesce(F.col("free_text_columns"), empty).alias(TEXT),
        F.coalesce(F.col("skip_check_columns"), empty).alias(SKIP),
        F.lit(True).alias(POLICY_FOUND),
        F.col("delimiter").alias(DELIMITER),
    )
    if policies.count() > MAX_POLICY_ROWS:
        return p
    return F.broadcast(p)


def with_policy(df: DataFrame, policies: DataFrame, delivery_col: str = "delivery") -> DataFrame:
    """Tag each row with its delivery's policy arrays (empty when the table has none)."""
    empty = F.array().cast("array<string>")
    tagged = df.withColumn(TABLE, table_name(F.col(delivery_col))).join(policy_rows(policies), TABLE, "left")
    return tagged.select(
        *[F.col(c) for c in df.columns],
        F.col(TABLE),
        F.coalesce(F.col(CC), empty).alias(CC),
        F.coalesce(F.col(TEXT), empty).alias(TEXT),
        F.coalesce(F.col(SKIP), empty).alias(SKIP),
        F.col(CONTAINER),
        F.coalesce(F.col(POLICY_FOUND), F.lit(False)).alias(POLICY_FOUND),
    )


def project_by_policy(columns_by_table: dict[str, Sequence[str]], policies: DataFrame) -> DataFrame:
    """Each input column's role under its table's policy, plus role columns the input lacks.

    ``columns_by_table`` maps a policy name to the ordered input columns it
    applies to. Names compare exactly; positions count from 1.
    """
    spark = policies.sparkSession
    rows = [(t, c, i + 1) for t, cols in columns_by_table.items() for i, c in enumerate(cols)]
    inputs = spark.createDataFrame(rows, "table_name string, column_name string, segment_no int")
    p = policy_rows(policies).select(
        F.col(TABLE).alias("table_name"), F.col(CC).alias("cc"), F.col(TEXT).alias("tx"), F.col(SKIP).alias("sk")
    ).where(F.col("table_name").isin(list(columns_by_table)))
    present = inputs.join(p, "table_name", "left").select(
        "table_name",
        "column_name",
        "segment_no",
        F.when(F.array_contains(F.coalesce("cc", F.array()), F.col("column_name")), "card")
        .when(F.array_contains(F.coalesce("tx", F.array()), F.col("column_name")), "text")
        .otherwise("plain")
        .alias("role"),
        (~F.coalesce(F.array_contains("sk", F.col("column_name")), F.lit(False))).alias("scanned"),
    )
    listed = p.select(
        "table_name", F.explode(F.array_distinct(F.concat("cc", "tx", "sk"))).alias("column_name")
    )
    missing = listed.join(inputs, ["table_name", "column_name"], "left_anti").select(
        "table_name",
        "column_name",
        F.lit(None).cast("int").alias("segment_no"),
        F.lit("missing").alias("role"),
        F.lit(None).cast("boolean").alias("scanned"),
    )
    return present.unionByName(missing)
