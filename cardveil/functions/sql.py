"""SQL-callable functions registered in a session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Body of the SQL function: non-empty, ASCII digits only, Luhn mod 10; false for NULL.
LUHN_CHECKSUM_BODY = "coalesce(s RLIKE '^[0-9]+$' AND luhn_check(s), false)"


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``luhn_checksum(string) -> boolean`` callable from SQL in this session.

    It is a SQL function over Spark's native ``luhn_check``, so queries that
    call it keep whole-stage code generation, unlike a Python UDF.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION luhn_checksum(s STRING) RETURNS BOOLEAN "
        f"RETURN {LUHN_CHECKSUM_BODY}"
    )
