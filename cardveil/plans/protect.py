"""Protecting deliveries end to end: gate, mint, tokenize, check, publish, record.

::

    rows ─ per-delivery facts (rows, overlong, route) ─┬─ keys of card cells and valid text candidates
                                                       │    └─ unmapped ─ mint ─ check ─ append to the map
                                                       └─ tokenize against the reloaded map
                                                            └─ stage once ─ row counts ─ leak scan ─ publish ─ marker ─ ledger

Minting is the only step that changes the map, and it happens once per run
for all deliveries together. Every gate is an aggregation over the staged
output, so the number of Spark jobs does not grow with the table's width.
Unchecked output never reaches the published folders: deliveries are
written from the stage only after they pass every gate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardveil.functions import names as N
from cardveil.functions.cards import card_key, overlong, valid_candidate_keys
from cardveil.operators.leaks import scan_for_leaks
from cardveil.operators.minting import check_minted, mint_tokens, mint_tokens_batched
from cardveil.operators.policy import CC, CONTAINER, DELIMITER, POLICY_FOUND, TABLE, TEXT, policy_rows, with_policy
from cardveil.operators.publish import (
    concurrently,
    move_staged_folders,
    read_delivery_folders,
    stage_by_delivery,
    write_delivery_folders,
    write_marker,
)
from cardveil.operators.token_map import KEY, TOKEN, new_mapping_rows, validate_token_map
from cardveil.operators.tokenize import apply_card_tokens, apply_text_tokens, lookup_stored
from cardveil.session import shared_dir
from cardveil.sources.files import can_move, read_delivery
from cardveil.sources.ledger import append_events
from cardveil.sources.token_store import TokenStore

OUTCOME_SCHEMA = (
    "delivery string, table_name string, destination string, status string, reason string, row_count bigint"
)


@dataclass
class ProtectRun:
    """What one protection run did."""

    outcomes: DataFrame
    """One row per delivery: ``delivery, table_name, destination, status, reason, row_count``."""
    accepted: DataFrame
    """Protected rows of the accepted deliveries (``delivery`` plus the data columns), read from the lake if they were moved there."""
    minted: DataFrame
    """Pairs minted and appended to the map by this run (``card_key, token``)."""
    delivery_keys: DataFrame
    """Distinct ``(delivery, card_key)`` the run needed."""
    tokens: DataFrame
    """The token that the run used for each key (``card_key, token``)."""
    findings_path: str
    stage_path: str


def role_columns(df: DataFrame, policies: DataFrame, field: str) -> list[str]:
    """Columns of ``df`` that some policy lists under ``field`` (a small config read)."""
    listed = {c for r in policies.select(field).collect() for c in (r[0] or [])}
    return [c for c in df.columns if c in listed and c != "delivery"]


def delivery_keys(tagged: DataFrame, card_cols: list[str], text_cols: list[str]) -> DataFrame:
    """Distinct ``(delivery, card_key)`` of the policy's card cells and valid text candidates."""
    found = [(CC, c, F.array(card_key(F.col(c)))) for c in card_cols] + [(TEXT, c, valid_candidate_keys(F.col(c))) for c in text_cols]
    if not found:
        return tagged.sparkSession.createDataFrame([], "delivery string, card_key string")
    used = [F.when(F.array_contains(F.col(role), F.lit(c)) & F.col(c).isNotNull(), keys).otherwise(F.array().cast("array<string>")) for role, c, keys in found]
    return tagged.select("delivery", F.explode(F.concat(*used)).alias("card_key")).distinct()


def delivery_mark() -> Column:
    """A number for the row's delivery; equal sums of it mean equal row counts of every delivery."""
    return F.xxhash64("delivery").cast("decimal(38,0)")


def delivery_facts(tagged: DataFrame, data_cols: list[str]) -> DataFrame:
    """Per delivery: table, container, destination, whether a policy exists, rows, over-long card cells."""
    over = F.lit(False)
    for c in data_cols:
        over = over | (F.array_contains(F.col(CC), F.lit(c)) & overlong(F.col(c)))
    facts = tagged.groupBy("delivery").agg(
        F.first(TABLE).alias("table_name"),
        F.first(CONTAINER).alias("container"),
        F.first(POLICY_FOUND).alias("has_policy"),
        F.count(F.lit(1)).alias("rows_in"),
        F.max(over).alias("overlong"),
        F.first(delivery_mark()).alias("mark"),
    )
    name = F.col("delivery")
    return facts.withColumn(
        "destination",
        N.destination(F.col("container"), F.col("table_name"), N.file_date(name), N.delivery_base(name)),
    ).withColumn("marker", N.trigger_path(F.col("table_name"), N.delivery_base(name)))


def protect_deliveries(
    df: DataFrame,
    policies: DataFrame,
    store: TokenStore,
    secret: bytes | None,
    work_dir: str,
    lake_root: str | None = None,
    ledger_path: str | None = None,
    publish_mode: str = "errorifexists",
    service: Callable[[list[str]], list[str | None]] | None = None,
    supplied: DataFrame | None = None,
) -> ProtectRun:
    """Protect every delivery in ``df`` (a ``delivery`` column plus string data columns).

    ``work_dir`` must be a fresh folder on shared storage; the stage and the
    masked leak findings are written there. With ``lake_root`` accepted
    deliveries are published under their dated destination followed by a
    ready marker holding the row count; with ``ledger_path`` one outcome per
    delivery is appended to the ledger.

    Keys without a stored token get one from ``supplied`` pairs first, then from
    ``service``, which takes a list of keys and returns their tokens, or without
    a service by FF1 under ``secret``. A delivery with a key that the service
    does not answer is refused. Answers are kept beside the token map, so a run
    repeated after a failure asks only for what is missing.
    """
    spark = df.sparkSession
    shared_dir(spark)
    data_cols = [c for c in df.columns if c != "delivery"]
    card_cols = role_columns(df, policies, "cc_columns")
    text_cols = role_columns(df, policies, "free_text_columns")
    tagged = with_policy(df, policies)

    facts = {r["delivery"]: r.asDict() for r in delivery_facts(tagged, data_cols).collect()}
    map_ok = bool(validate_token_map(store.load()).first()["passed"])

    reasons: dict[str, str | None] = {}
    for d, f in facts.items():
        if not f["has_policy"]:
            reasons[d] = "no policy for table"
        elif f["overlong"]:
            reasons[d] = "card value longer than 16 characters"
        elif not map_ok:
            reasons[d] = "token map has missing or empty tokens"
        elif lake_root and f["destination"] is None:
            reasons[d] = "no route"
        else:
            reasons[d] = None
    runnable = sorted(d for d, r in reasons.items() if r is None)
    work = tagged.where(F.col("delivery").isin(runnable))
    if supplied is not None and map_ok:
        store.append(new_mapping_rows(supplied, store.load()))

    # Keys, minting and the map update: once for all runnable deliveries.
    keys = delivery_keys(work, card_cols, text_cols).checkpoint()
    needed = keys.select("card_key").distinct()
    stored = store.load()
    looked = lookup_stored(needed, stored).checkpoint()
    unmapped = looked.where(F.col("token").isNull()).select("card_key")
    if service:
        answers = mint_tokens_batched(unmapped, service, allow_missing=True, answers=f"{store.root}/answers").checkpoint()
        minted = answers.where(F.col("token").isNotNull())
        unserved = keys.join(answers.where(F.col("token").isNull()), "card_key", "left_semi")
        for r in unserved.select("delivery").distinct().collect():
            reasons[r["delivery"]] = "no answer from the token service"
        runnable = [d for d in runnable if reasons[d] is None]
        work = work.where(F.col("delivery").isin(runnable))
        needed = keys.where(F.col("delivery").isin(runnable)).select("card_key").distinct()
    else:
        minted = mint_tokens(unmapped, secret, reserved=stored.select(TOKEN))
    check_minted(minted)
    if not minted.isEmpty():

        def again(taken: DataFrame, reserved: DataFrame) -> DataFrame:
            return mint_tokens(taken, secret, key_col=KEY, token_col=TOKEN, reserved=reserved)

        added = store.settle(minted.select(F.col("card_key").alias(KEY), F.col("token").alias(TOKEN)), None if service else again)
        minted = added.select(F.col(KEY).alias("card_key"), F.col(TOKEN).alias("token"))
    reloaded = store.load()
    resolved = lookup_stored(needed, reloaded).checkpoint()
    if not resolved.where(F.col("token").isNull()).isEmpty():
        raise RuntimeError("a needed card key has no token after minting")

    protected = apply_card_tokens(work, card_cols, resolved, role_col=CC)
    protected = apply_text_tokens(protected, text_cols, resolved, role_col=TEXT)
    stage_path = f"{work_dir}/stage"
    counted = Observation()
    protected = protected.select("delivery", *data_cols)
    protected = protected.observe(counted, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(delivery_mark()), F.lit(0)).alias("marks"))
    staged = stage_by_delivery(protected, stage_path)

    # The write counts its rows; only a difference needs a look at each delivery.
    rows_out = {d: facts[d]["rows_in"] for d in runnable}
    marks = sum(n * int(facts[d]["mark"]) for d, n in rows_out.items())
    if runnable and (counted.get["rows"], int(counted.get["marks"])) != (sum(rows_out.values()), marks):
        rows_out = {r["delivery"]: r["count"] for r in staged.groupBy("delivery").count().collect()}
    findings_path = f"{work_dir}/findings"
    findings = scan_for_leaks(staged, policies, reloaded).hint("rebalance", F.col("delivery"))
    findings.write.mode("errorifexists").partitionBy("delivery").parquet(findings_path)
    leaking = {
        r["delivery"]
        for r in spark.read.schema("column_name string, ordinal int, masked string, delivery string")
        .parquet(findings_path)
        .select("delivery")
        .distinct()
        .collect()
    }
    for d in runnable:
        if rows_out.get(d, 0) != facts[d]["rows_in"]:
            reasons[d] = "row count changed"
        elif d in leaking:
            reasons[d] = "raw card number detected"

    accepted = [d for d in runnable if reasons[d] is None]
    warnings: dict[str, str] = {}
    move = bool(lake_root) and can_move(spark, stage_path, lake_root)
    if lake_root and accepted:
        targets = [(d, f"{lake_root.rstrip('/')}/{facts[d]['destination']}") for d in accepted]
        aside = f"{work_dir}/replaced" if publish_mode == "overwrite" else None
        errors = move_staged_folders(spark, stage_path, targets, aside) if move else write_delivery_folders(staged, targets, publish_mode)
        reasons |= {d: "publish failed" for d, err in errors.items() if err is not None}

        def mark(d: str) -> str | None:
            return write_marker(spark, f"{lake_root.rstrip('/')}/{facts[d]['marker']}", facts[d]["rows_in"], publish_mode == "overwrite")

        published = [d for d, err in errors.items() if err is None]
        warnings = {d: warn for d, warn in zip(published, concurrently(mark, published)) if warn}
        accepted = [d for d in accepted if reasons[d] is None]

    outcome_rows = [
        (
            d,
            facts[d]["table_name"],
            facts[d]["destination"],
            "processed" if reasons[d] is None else "failed",
            reasons[d] if reasons[d] is not None else warnings.get(d),
            facts[d]["rows_in"],
        )
        for d in sorted(facts)
    ]
    outcomes = spark.createDataFrame(outcome_rows, OUTCOME_SCHEMA)
    if ledger_path:
        append_events(outcomes.drop("destination"), ledger_path)
    if move:
        published = read_delivery_folders(spark, [f"{lake_root.rstrip('/')}/{facts[d]['destination']}" for d in accepted], staged.schema)
    else:
        published = staged.where(F.col("delivery").isin(accepted))
    return ProtectRun(
        outcomes=outcomes,
        accepted=published,
        minted=minted,
        delivery_keys=keys,
        tokens=resolved,
        findings_path=findings_path,
        stage_path=stage_path,
    )


def read_by_policy(spark: SparkSession, paths: list[str], policies: DataFrame, multi_line: bool = True) -> dict[str, DataFrame]:
    """Delivery files read with their policies' delimiters, one table for each policy name.

    The files of a table share a header. A quoted field may hold line breaks, so
    each file is read by one task; without ``multi_line``, for files known to
    have none, large files are split.
    """
    name = N.file_name(F.col("path"))
    files = spark.createDataFrame([(p,) for p in paths], "path string").withColumn(TABLE, N.table_name(name))
    groups: dict[tuple[str, str], list[str]] = {}
    for r in files.join(policy_rows(policies), TABLE, "left").collect():
        groups.setdefault((r[TABLE] or "", r[DELIMITER] or ","), []).append(r["path"])
    return {t: read_delivery(spark, found, sep, multi_line=multi_line) for (t, sep), found in sorted(groups.items())}


def protect_files(
    spark: SparkSession, paths: list[str], policies: DataFrame, store: TokenStore, secret: bytes | None, work_dir: str, **options
) -> dict[str, ProtectRun]:
    """Protect delivery files from landing to lake; a run for each table, by its name.

    ``options`` are those of :func:`protect_deliveries`.
    """
    return {
        t: protect_deliveries(df, policies, store, secret, f"{work_dir}/{t or 'unnamed'}", **options)
        for t, df in read_by_policy(spark, paths, policies).items()
    }
