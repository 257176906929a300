"""Converting delimited files whose columns vary from file to file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardveil.functions.names import table_name
from cardveil.operators.lines import damaged_rows, field_value, parse_lines
from cardveil.operators.tokenize import bounded_broadcast
from cardveil.plans.protect import ProtectRun, protect_deliveries
from cardveil.sources.ledger import append_events
from cardveil.sources.token_store import TokenStore


def column_names(header: list[str]) -> list[str]:
    """Distinct column names for a header; an unnamed or repeated one gets its position added."""
    names, taken = [], {"delivery"}
    for i, name in enumerate(header, 1):
        names.append(name if name and name.lower() not in taken else f"{name or 'column'}#{i}")
        taken.add(names[-1].lower())
    return names


def convert_lines(
    lines: DataFrame, delimiter: str, policies: DataFrame, store: TokenStore, secret: bytes | None, work_dir: str,
    lake_root: str | None = None, ledger_path: str | None = None,
) -> list[ProtectRun]:
    """Protect the deliveries in ``lines`` (delivery, line_no, line), one run for each set of column names.

    Headers that name the same columns in another order share a run, which
    writes the columns in the order of the first of them. Damaged lines are
    listed without their text under ``<work_dir>/damaged`` and left out; every
    column of a header is kept. A delivery without an undamaged row is recorded
    as failed.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines, delimiter)
    damaged_rows(parsed).write.parquet(f"{work_dir}/damaged")
    good = parsed.where("problem is null")
    headers = good.select("header").distinct().select("header", F.transform("header", field_value).alias("plain"))
    layouts: dict[frozenset[str], list[str]] = {}
    placed = []
    for row in headers.orderBy("header").collect():
        names = column_names(row["plain"])
        columns = layouts.setdefault(frozenset(names), names)
        placed.append((row["header"], list(layouts).index(frozenset(names)), [names.index(c) for c in columns]))
    places = bounded_broadcast(spark.createDataFrame(placed, "header array<string>, layout int, places array<int>"))
    laid_out = good.join(places, "header")
    runs = []
    for i, columns in enumerate(layouts.values()):
        values = [field_value(F.col("fields")[F.col("places")[at]]).alias(name) for at, name in enumerate(columns)]
        table = laid_out.where(F.col("layout") == i).select("delivery", *values)
        runs.append(protect_deliveries(table, policies, store, secret, f"{work_dir}/header-{i}", lake_root, ledger_path))
    if ledger_path:
        lost = lines.select("delivery").distinct().join(good.select("delivery").distinct(), "delivery", "left_anti")
        event = [table_name("delivery").alias("table_name"), F.lit("failed").alias("status"), F.lit(None).cast("bigint").alias("row_count")]
        append_events(lost.select("delivery", *event, F.lit("no undamaged row").alias("reason")), ledger_path)
    return runs
