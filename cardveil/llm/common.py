"""Pieces that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardveil.session import new_run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The files cut the lineage, so a lost executor costs one task and not the
    whole job, and later plans know the table's real size.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
