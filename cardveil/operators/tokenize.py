"""Replacing card numbers by tokens, in card columns and inside free text.

The plan shape is the same for every caller:

1. collect the *distinct* keys a table needs (map-side partial aggregation
   collapses hot cards before anything is shuffled);
2. resolve them once against the stored map, minting tokens for the rest
   (:func:`resolve_tokens`), and checkpoint that small key/token table;
3. attach tokens to rows with equi-joins on the key. The key/token table is
   broadcast only after counting it against a row bound; beyond the bound only
   the tokens of frequent keys are, and rows with such a key, or none, are dealt
   evenly over the tasks of the join (:func:`join_balanced`).

Free text is rewritten inside each row: only rows that hold a valid candidate
are exploded, joined and regrouped; all other rows pass through untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardveil.functions.cards import card_key, rewrite_text, valid_candidate_keys
from cardveil.operators.minting import mint_tokens
from cardveil.operators.token_map import KEY, TOKEN, usable_tokens
from cardveil.session import shared_dir

# Largest key/token table broadcast to every executor (about 64 bytes a row).
MAX_BROADCAST_ROWS = 2_000_000

_K = "__cv_key"
_T = "__cv_token"
_RID = "__cv_rid"
_KEYS = "__cv_keys"
_MAP = "__cv_map"
_HOT = "__cv_hot"
_DEALT = "__cv_dealt"


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count is an action; call it on materialized (checkpointed) data.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def frequent_keys(df: DataFrame, key_col: str) -> DataFrame:
    """``key_col`` of the keys that would fill more than an average task of a shuffle, from a sketch of one pass."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tracked = min(max(100 * tasks, 10_000), 1_000_000)
    top = F.call_function("approx_top_k", F.col(key_col), F.lit(min(tasks + 1, tracked)), F.lit(tracked))
    top = df.agg(top.alias("top"), F.count(F.lit(1)).alias("rows")).select("rows", F.inline("top"))
    frequent = top.where(F.col("item").isNotNull() & (F.col("count") * tasks > F.col("rows")))
    return frequent.select(F.col("item").alias(key_col))


def join_balanced(df: DataFrame, key_col: str, table: DataFrame) -> DataFrame:
    """``df`` with the other columns of ``table``, which holds each key once; NULL where it lacks the key.

    Rows with a frequent key get their values from a broadcast of those keys
    alone. They and rows without a key then match nothing in the main join, so
    they go to a task by their content and not by their key.
    """
    shared_dir(df.sparkSession)
    values = [c for c in table.columns if c != key_col]
    frequent = frequent_keys(df, key_col).checkpoint()
    known = F.broadcast(frequent).join(table, key_col, "left").withColumn(_HOT, F.struct(*values)).select(key_col, _HOT).checkpoint()
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = [c.name for c in df.schema if "map" not in c.dataType.simpleString()]
    anywhere = F.concat(F.lit("-"), F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in hashed], F.spark_partition_id()), F.lit(16 * tasks)))
    out = df.join(F.broadcast(known), key_col, "left")
    out = out.withColumn(_DEALT, F.when(F.col(key_col).isNull() | F.col(_HOT).isNotNull(), anywhere).otherwise(F.col(key_col)))
    out = out.join(table.withColumnRenamed(key_col, _DEALT), _DEALT, "left")
    return out.select(*[F.col(f"`{c}`") for c in df.columns], *[F.coalesce(F.col(f"{_HOT}.{c}"), F.col(c)).alias(c) for c in values])


def card_column_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct keys of the non-null cells of the card columns, as ``card_key``."""
    parts = [df.where(F.col(c).isNotNull()).select(card_key(F.col(c)).alias("card_key")) for c in cols]
    if not parts:
        return df.sparkSession.createDataFrame([], "card_key string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def text_column_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct keys of the valid candidates in the text columns, as ``card_key``."""
    if not cols:
        return df.sparkSession.createDataFrame([], "card_key string")
    keys = F.flatten(F.array(*[valid_candidate_keys(F.col(c)) for c in cols]))
    return df.select(F.explode(keys).alias("card_key")).distinct()


def lookup_stored(keys: DataFrame, token_map: DataFrame, key_col: str = "card_key") -> DataFrame:
    """``keys`` with the smallest non-empty stored token (NULL when unmapped)."""
    best = usable_tokens(token_map).withColumnRenamed(KEY, key_col).withColumnRenamed(TOKEN, "token")
    return keys.join(best, key_col, "left")


def find_unmapped_keys(keys: DataFrame, token_map: DataFrame, key_col: str = "card_key") -> DataFrame:
    """Keys with no stored row whose ``ctrt_nmb`` equals them exactly."""
    stored = token_map.select(F.col(KEY).alias(key_col)).where(F.col(key_col).isNotNull())
    return keys.join(stored, key_col, "left_anti")


def resolve_tokens(keys: DataFrame, token_map: DataFrame, secret: bytes) -> DataFrame:
    """``(card_key, token, minted)`` for every distinct key, checkpointed.

    Stored tokens win; keys without one get a minted token that collides with
    no stored token.
    """
    shared_dir(keys.sparkSession)
    looked = lookup_stored(keys.distinct(), token_map).checkpoint()
    mapped = looked.where(F.col("token").isNotNull()).withColumn("minted", F.lit(False))
    unmapped = looked.where(F.col("token").isNull()).select("card_key")
    reserved = token_map.select(TOKEN)
    minted = mint_tokens(unmapped, secret, reserved=reserved).withColumn("minted", F.lit(True))
    return mapped.unionByName(minted).checkpoint()


def _in_role(role_col: str | None, c: str):
    return F.lit(True) if role_col is None else F.array_contains(F.col(role_col), F.lit(c))


def apply_card_tokens(
    df: DataFrame, cols: Sequence[str], resolved: DataFrame, role_col: str | None = None
) -> DataFrame:
    """Each non-null cell of ``cols`` becomes its key's token; other columns unchanged.

    One equi-join per card column against the resolved key/token table. With
    ``role_col`` (an array of column names per row, from the row's policy) a
    cell is replaced only where its column is listed.
    """
    if not cols:
        return df
    order = df.columns
    table = resolved.select(F.col("card_key").alias(_K), F.col("token").alias(_T))
    small = table.count() <= MAX_BROADCAST_ROWS
    out = df
    for c in cols:
        use = _in_role(role_col, c) & F.col(c).isNotNull()
        keyed = out.withColumn(_K, F.when(use, card_key(F.col(c))))
        joined = keyed.join(F.broadcast(table), _K, "left") if small else join_balanced(keyed, _K, table)
        out = joined.withColumn(c, F.when(use, F.col(_T)).otherwise(F.col(c))).drop(_K, _T)
    return out.select(*order)


def apply_text_tokens(
    df: DataFrame, cols: Sequence[str], resolved: DataFrame, role_col: str | None = None
) -> DataFrame:
    """Replace every valid candidate in the text columns by its key's token.

    Rows with no valid candidate pass through with no shuffle. Rows with some
    get a row id, are checkpointed (so ids are stable), and receive one small
    key-to-token map each, built from their exploded keys.
    """
    if not cols:
        return df
    order = df.columns
    empty = F.array().cast("array<string>")
    keys_expr = F.array_distinct(
        F.flatten(
            F.array(*[F.when(_in_role(role_col, c), valid_candidate_keys(F.col(c))).otherwise(empty) for c in cols])
        )
    )
    annotated = df.withColumn(_KEYS, keys_expr)
    plain = annotated.where(F.size(_KEYS) == 0).drop(_KEYS)
    carded = annotated.where(F.size(_KEYS) > 0).withColumn(_RID, F.monotonically_increasing_id()).checkpoint()
    table = bounded_broadcast(resolved.select(F.col("card_key").alias(_K), F.col("token").alias(_T)))
    maps = (
        carded.select(_RID, F.explode(_KEYS).alias(_K))
        .join(table, _K, "inner")
        .groupBy(_RID)
        .agg(F.map_from_entries(F.collect_list(F.struct(_K, _T))).alias(_MAP))
    )
    empty_map = F.create_map().cast("map<string,string>")
    rewritten = carded.join(maps, _RID, "left").select(
        *[
            F.when(_in_role(role_col, c), rewrite_text(F.col(c), F.coalesce(F.col(_MAP), empty_map)))
            .otherwise(F.col(c))
            .alias(c)
            if c in cols
            else F.col(c)
            for c in order
        ]
    )
    return rewritten.unionByName(plain.select(*order))


def needed_keys(df: DataFrame, card_cols: Sequence[str], text_cols: Sequence[str]) -> DataFrame:
    """Distinct keys of card cells and of valid text candidates."""
    return card_column_keys(df, card_cols).unionByName(text_column_keys(df, text_cols)).distinct()


def tokenize_table(
    df: DataFrame,
    card_cols: Sequence[str],
    text_cols: Sequence[str],
    token_map: DataFrame,
    secret: bytes,
) -> DataFrame:
    """Tokenize card and text columns with one key resolution for all of them."""
    resolved = resolve_tokens(needed_keys(df, card_cols, text_cols), token_map, secret)
    return apply_text_tokens(apply_card_tokens(df, card_cols, resolved), text_cols, resolved)


def lookup_tokens(df: DataFrame, card_col: str, token_map: DataFrame) -> DataFrame:
    """Each row with its card, key and stored token (NULL on a miss). Rows never multiply."""
    best = usable_tokens(token_map).select(F.col(KEY).alias(_K), F.col(TOKEN).alias("token"))
    return join_balanced(df.withColumn(_K, card_key(F.col(card_col))), _K, best).withColumnRenamed(_K, "card_key")
