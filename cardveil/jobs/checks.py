"""Jobs that check deliveries and the token map before anything is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.jobs.common import AUTH_CARD_COLUMNS, NOTE_CARD_COLUMNS, NOTE_TEXT_COLUMNS, table, union_all
from cardveil.operators import gates, leaks
from cardveil.operators.drafting import draft_policies
from cardveil.operators.minting import session_secret
from cardveil.operators.token_map import validate_token_map
from cardveil.operators.tokenize import (
    apply_card_tokens,
    apply_text_tokens,
    needed_keys,
    resolve_tokens,
)
from cardveil.session import new_run_dir


def scan_for_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Masked raw card numbers in every non-exempt authorization column, written per delivery.

    The findings are written partitioned by delivery (masked: last four digits
    only) and returned as read back.
    """
    auths = table(spark, folder, "card_auths")
    policies = table(spark, folder, "table_policies")
    token_map = table(spark, folder, "token_map")
    findings = leaks.scan_for_leaks(auths, policies, token_map)
    path = f"{new_run_dir(spark, 'leak-findings')}/findings"
    findings.write.mode("errorifexists").partitionBy("delivery").parquet(path)
    back = spark.read.schema("column_name string, ordinal int, masked string, delivery string").parquet(path)
    return back.select("delivery", "column_name", "ordinal", "masked")


def summarize_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Leaking columns of each authorization delivery with their finding counts."""
    auths = table(spark, folder, "card_auths")
    policies = table(spark, folder, "table_policies")
    token_map = table(spark, folder, "token_map")
    return leaks.summarize_leaks(leaks.scan_for_leaks(auths, policies, token_map))


def count_overlong_cards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per authorization delivery and policy card column, cells over 16 characters."""
    auths = table(spark, folder, "card_auths")
    policies = table(spark, folder, "table_policies")
    return gates.count_overlong_cards(auths, policies)


def validate_token_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Health report of the stored token map."""
    return validate_token_map(table(spark, folder, "token_map"))


def leak_findings_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw card numbers each table's columns held, month by month."""
    policies, token_map = table(spark, folder, "table_policies"), table(spark, folder, "token_map")
    found = [leaks.scan_for_leaks(table(spark, folder, t), policies, token_map) for t in ("card_auths", "contract_notes")]
    return leaks.leaks_by_month(union_all(found))


def leak_report_by_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-number exposure per table and column across all deliveries, exempt columns included."""
    tables = [table(spark, folder, "card_auths"), table(spark, folder, "contract_notes")]
    return leaks.leak_report(tables, table(spark, folder, "table_policies"), table(spark, folder, "token_map"))


def validate_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the gates over every delivery: accepted or rejected, and why. Writes nothing."""
    tables = [table(spark, folder, "card_auths"), table(spark, folder, "contract_notes")]
    return gates.validate_deliveries(
        tables, table(spark, folder, "table_policies"), table(spark, folder, "token_map")
    )


def reconcile_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in and out per delivery when both delivery tables are tokenized (no gate)."""
    auths = table(spark, folder, "card_auths")
    notes = table(spark, folder, "contract_notes")
    token_map = table(spark, folder, "token_map")
    keys = needed_keys(auths, AUTH_CARD_COLUMNS, []).unionByName(
        needed_keys(notes, NOTE_CARD_COLUMNS, NOTE_TEXT_COLUMNS)
    )
    resolved = resolve_tokens(keys, token_map, session_secret(spark))
    out_auths = apply_card_tokens(auths, AUTH_CARD_COLUMNS, resolved)
    out_notes = apply_text_tokens(apply_card_tokens(notes, NOTE_CARD_COLUMNS, resolved), NOTE_TEXT_COLUMNS, resolved)
    before = auths.select("delivery").unionByName(notes.select("delivery"))
    after = out_auths.select("delivery").unionByName(out_notes.select("delivery"))
    return gates.reconcile_row_counts(before, after).select("delivery", "rows_in", "rows_out", F.col("equal"))


def draft_table_policies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drafted column roles for every table found in the raw deliveries."""
    return union_all([draft_policies(table(spark, folder, t)) for t in ("card_auths", "contract_notes", "chargebacks")])
