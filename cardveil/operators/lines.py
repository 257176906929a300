"""Delimited text line by line, so that rows which don't fit their header are set aside.

Spark's own reader cuts long rows and fills up short ones. Here each line is
split by one regular expression inside the scan, and its fields are compared
with the header of its file. A field that begins with a quote ends at the next
single quote, with ``""`` standing for one quote inside; elsewhere quotes are
ordinary characters. A quoted field cannot hold a line break.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardveil.operators.tokenize import bounded_broadcast
from cardveil.session import shared_dir


def split_fields(line: Column, delimiter: str) -> Column:
    """The fields of a line as written; NULL if a quoted field isn't closed or goes on after its closing quote."""
    d = re.escape(delimiter)
    field = rf'{d}("[^"]*+(?:""[^"]*+)*+"(?={d}|\z)|(?!")[^{d}]*+)'
    # With a delimiter in front every field is found by the same pattern; what it skips is damaged.
    whole = F.concat(F.lit(delimiter), line)
    found = F.regexp_extract_all(whole, F.lit(field), F.lit(0))
    return F.when(F.length(F.array_join(found, "")) == F.length(whole), F.transform(found, lambda f: F.substring(f, 2, F.length(f))))


def field_value(field: Column) -> Column:
    """A field without its outer quotes; empty ones are NULL."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def parse_lines(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Data lines of ``lines`` (delivery, line_no, line) as ``delivery, line_no, fields, header, problem``.

    Blank lines are skipped and each delivery's first other line is its header.
    ``problem`` is NULL for a line that fits, else ``quotes``, ``too many
    fields``, ``too few fields``, or ``header`` if the header's own quotes are
    damaged.
    """
    shared_dir(lines.sparkSession)
    text = lines.where(~F.col("line").rlike(r"\A[ \t]*\z")).select("delivery", "line_no", "line")
    first = text.groupBy("delivery").agg(F.min_by("line", "line_no").alias("header"), F.min("line_no").alias("first_no"))
    first = first.withColumn("header", split_fields(F.col("header"), delimiter)).checkpoint()
    data = text.join(bounded_broadcast(first), "delivery").where(F.col("line_no") > F.col("first_no"))
    data = data.withColumn("fields", split_fields(F.col("line"), delimiter))
    surplus = F.size("fields") - F.size("header")
    problem = (
        F.when(F.col("header").isNull(), "header")
        .when(F.col("fields").isNull(), "quotes")
        .when(surplus > 0, "too many fields")
        .when(surplus < 0, "too few fields")
    )
    return data.select("delivery", "line_no", "fields", "header", problem.alias("problem"))


def damaged_rows(parsed: DataFrame) -> DataFrame:
    """``delivery, line_no, problem, fields``: damaged data lines with their number of fields, without their text."""
    count = F.when(~F.col("problem").isin("header", "quotes"), F.size("fields"))
    return parsed.where("problem is not null").select("delivery", "line_no", "problem", count.alias("fields"))
