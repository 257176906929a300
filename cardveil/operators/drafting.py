"""Drafting a new table's policy from its raw deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardveil.functions.cards import MIN_CANDIDATE_LENGTH, card_candidates, valid_candidate_keys
from cardveil.functions.names import name_stem


def draft_policies(df: DataFrame) -> DataFrame:
    """``table_name, cc_columns, free_text_columns, skip_check_columns`` for each table in ``df``.

    A column most of whose cells are a valid card number is a card column. One
    with valid numbers among other characters is free text. One that holds a
    valid number now and then, as merchant numbers do by chance, is exempt from
    the leak scan. NULL cells don't count. All columns are judged in one pass.
    """
    columns = [c for c in df.columns if c != "delivery"]
    judged = []
    for i, c in enumerate(columns):
        value = F.col(f"`{c}`").cast("string")
        holds = F.size(valid_candidate_keys(value)) > 0
        whole = F.coalesce(F.get(card_candidates(value), F.lit(0)) == value, F.lit(False))
        kind = F.when(value.isNull(), None).when(F.length(value) < MIN_CANDIDATE_LENGTH, "plain").when(~holds, "plain")
        judged.append(kind.when(whole, "card").otherwise("text").alias(f"k{i}"))
    cells = df.select(name_stem("delivery").alias("table_name"), *judged)
    counts = []
    for i in range(len(columns)):
        kind = F.col(f"k{i}")
        role = F.when(2 * F.count_if(kind == "card") > F.count(kind), "card").when(F.count_if(kind == "text") > 0, "text")
        counts.append(role.when(F.count_if(kind == "card") > 0, "skip").alias(f"r{i}"))
    roles = cells.groupBy("table_name").agg(*counts)

    def listed(wanted: str):
        return F.array_compact(F.array(*[F.when(F.col(f"r{i}") == wanted, c) for i, c in enumerate(columns)])).cast("array<string>")

    return roles.select(
        "table_name",
        listed("card").alias("cc_columns"),
        listed("text").alias("free_text_columns"),
        listed("skip").alias("skip_check_columns"),
    )
