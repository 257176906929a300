"""Reading the JSON policy file: column roles, exemptions, delimiter and container per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POLICY_FILE_SCHEMA = (
    "map<string, struct<container: string, cc_columns: array<string>, free_text_columns: array<string>, "
    "skip_check_columns: array<string>, delimiter: string>>"
)


def read_policy_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per table of a policy file, an object with one member per table.

    Missing lists are empty, a missing delimiter is a comma, and members of
    other names are ignored. A file that is not valid JSON is an error.
    """
    whole = spark.read.text(path, wholetext=True)
    tables = F.from_json("value", POLICY_FILE_SCHEMA, {"mode": "FAILFAST"})
    rows = whole.select(F.explode(tables).alias("table_name", "policy"))
    listed = lambda name: F.coalesce(F.col(f"policy.{name}"), F.array().cast("array<string>")).alias(name)
    return rows.select(
        "table_name",
        "policy.container",
        listed("cc_columns"),
        listed("free_text_columns"),
        listed("skip_check_columns"),
        F.coalesce("policy.delimiter", F.lit(",")).alias("delimiter"),
    )
