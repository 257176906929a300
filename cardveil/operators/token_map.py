"""Operators over the number-to-token map and supplied mapping feeds.

The map is a table ``(ctrt_nmb, contract_uid)`` = (card key, token). Stored
keys are compared exactly as stored. Supplied feed rows are normalized and
validated before they can enter the map, and stored keys always win.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardveil.functions.cards import luhn_valid, trimmed

KEY = "ctrt_nmb"
TOKEN = "contract_uid"


def non_empty(c: Column) -> Column:
    """Non-null and not blank after trimming whitespace."""
    return c.isNotNull() & (trimmed(c) != "")


def dedup_token_map(token_map: DataFrame) -> DataFrame:
    """One row per non-null stored key with its smallest non-null token.

    A single partial+final aggregation; the result never depends on row order.
    """
    return token_map.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min(TOKEN).alias(TOKEN))


def usable_tokens(token_map: DataFrame) -> DataFrame:
    """Per stored key, the smallest non-empty token: what lookups use."""
    return (
        token_map.where(F.col(KEY).isNotNull() & non_empty(F.col(TOKEN)))
        .groupBy(KEY)
        .agg(F.min(TOKEN).alias(TOKEN))
    )


def normalized_feed_key(key: Column | str) -> Column:
    """A supplied key without hyphens and whitespace, zero-padded to 16, if it has 14-16 ASCII digits."""
    k = F.col(key) if isinstance(key, str) else key
    stripped = F.regexp_replace(k, "[-\\s]", "")
    return F.when(stripped.rlike("^[0-9]{14,16}$"), F.lpad(stripped, 16, "0"))


def feed_problem(key: Column | str, token: Column | str) -> Column:
    """Why a supplied row cannot be merged, or NULL when it can."""
    k = F.col(key) if isinstance(key, str) else key
    t = F.col(token) if isinstance(token, str) else token
    return (
        F.when(k.isNull(), "null key")
        .when(normalized_feed_key(k).isNull(), "bad key")
        .when(~non_empty(t), "missing token")
    )


def quarantine_feed_rows(feed: DataFrame) -> DataFrame:
    """Supplied rows that cannot be merged, values unchanged, with the problem."""
    return feed.withColumn("problem", feed_problem(KEY, TOKEN)).where(F.col("problem").isNotNull())


def valid_feed_pairs(feed: DataFrame) -> DataFrame:
    """Valid supplied rows as normalized ``(ctrt_nmb, contract_uid)``; token trimmed."""
    return feed.where(feed_problem(KEY, TOKEN).isNull()).select(
        normalized_feed_key(KEY).alias(KEY), trimmed(F.col(TOKEN)).alias(TOKEN)
    )


def new_mapping_rows(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid supplied keys not yet stored, each with its smallest valid supplied token.

    The aggregation runs before the anti-join, so the join moves one row per
    supplied key, whatever the feed's repetition.
    """
    supplied = valid_feed_pairs(feed).groupBy(KEY).agg(F.min(TOKEN).alias(TOKEN))
    stored_keys = stored.select(KEY).where(F.col(KEY).isNotNull())
    return supplied.join(stored_keys, KEY, "left_anti").select(KEY, TOKEN)


def union_token_maps(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Extend the map, matching columns by name."""
    return existing.select(KEY, TOKEN).unionByName(new.select(KEY, TOKEN))


def merge_token_map(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Insert-only merge: the deduplicated stored map plus new supplied keys."""
    return union_token_maps(dedup_token_map(stored), new_mapping_rows(feed, stored))


def token_map_conflicts(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Keys with more than one distinct token across stored and supplied pairs, and the winner."""
    s = (
        stored.where(F.col(KEY).isNotNull() & F.col(TOKEN).isNotNull())
        .groupBy(KEY)
        .agg(F.array_sort(F.collect_set(TOKEN)).alias("stored_tokens"))
    )
    f = valid_feed_pairs(feed).groupBy(KEY).agg(F.array_sort(F.collect_set(TOKEN)).alias("supplied_tokens"))
    empty = F.array().cast("array<string>")
    both = s.join(f, KEY, "full").select(
        KEY,
        F.coalesce("stored_tokens", empty).alias("stored_tokens"),
        F.coalesce("supplied_tokens", empty).alias("supplied_tokens"),
    )
    return both.where(F.size(F.array_union("stored_tokens", "supplied_tokens")) > 1).select(
        KEY,
        "stored_tokens",
        "supplied_tokens",
        F.coalesce(F.try_element_at("stored_tokens", F.lit(1)), F.try_element_at("supplied_tokens", F.lit(1))).alias(
            "winner"
        ),
    )


def luhn_valid_tokens(stored: DataFrame) -> DataFrame:
    """Stored tokens that pass the card checksum, with how many keys map to each."""
    return (
        stored.where(luhn_valid(F.col(TOKEN)))
        .groupBy(TOKEN)
        .agg(F.count_distinct(F.col(KEY)).alias("keys"))
    )


def validate_token_map(stored: DataFrame) -> DataFrame:
    """One-row health report of the stored map; ``passed`` when no token is NULL or empty."""
    per_key = (
        stored.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.col(TOKEN)).alias("tokens"))
    )
    key_stats = per_key.agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.count_if(F.col("tokens") > 1).alias("conflicting_keys"),
        F.count_if(~F.col(KEY).rlike("^[0-9]{16}$")).alias("irregular_keys"),
    )
    shared = (
        stored.where(F.col(KEY).isNotNull() & F.col(TOKEN).isNotNull())
        .groupBy(TOKEN)
        .agg(F.count_distinct(F.col(KEY)).alias("k"))
        .agg(F.count_if(F.col("k") > 1).alias("shared_tokens"))
    )
    rows = stored.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(TOKEN).isNull()).alias("null_tokens"),
        F.count_if(F.col(TOKEN).isNotNull() & (trimmed(F.col(TOKEN)) == "")).alias("empty_tokens"),
    )
    # Three one-row aggregates side by side: union them and take each column's value.
    parts = rows.unionByName(key_stats, allowMissingColumns=True).unionByName(shared, allowMissingColumns=True)
    metrics = ["row_count", "null_tokens", "empty_tokens", "distinct_keys", "repeated_keys",
               "conflicting_keys", "irregular_keys", "shared_tokens"]
    joined = parts.agg(*[F.coalesce(F.max(m), F.lit(0)).cast("bigint").alias(m) for m in metrics])
    return joined.select(
        "row_count",
        "null_tokens",
        "empty_tokens",
        "distinct_keys",
        "repeated_keys",
        "conflicting_keys",
        "irregular_keys",
        "shared_tokens",
        ((F.col("null_tokens") == 0) & (F.col("empty_tokens") == 0)).alias("passed"),
    )
