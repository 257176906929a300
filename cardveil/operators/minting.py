"""Minting format-preserving tokens for card keys.

Two providers share one shape, ``keys -> (key, token)``:

* :func:`ff1_encrypt` — NIST SP 800-38G FF1 (radix 10) written as a native
  Spark expression. The round function's AES-CBC-MAC comes from Spark's
  ``aes_encrypt`` in ECB mode, the ten Feistel rounds from ``aggregate`` over
  ``sequence(0, 9)``. It is a keyed bijection on n-digit strings, so distinct
  keys always give distinct tokens, and it runs on the executors.
* :func:`mint_tokens_batched` — calls a caller-supplied batch encoder (for
  example a client of a remote tokenization service) from the executors via
  ``mapInPandas``, failing on missing values or count mismatches.

A literal key is visible in the query plan; deployments that must keep the
secret out of plans and logs should use the batched provider with their own
service client.
"""

from __future__ import annotations

import hashlib
import hmac
import math
import os
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.functions.cards import trimmed
from cardveil.session import ship_package, shared_dir
from cardveil.sources.files import path_exists
from cardveil.sources.objects import open_store

# Session setting holding the token secret as hex (16, 24 or 32 bytes), and the environment variable that stands in for it.
SECRET_CONF = "spark.cardveil.tokenSecret"
SECRET_VARIABLE = "CARDVEIL_TOKEN_SECRET"
# Development secret used only when neither is set; never for real data.
DEVELOPMENT_SECRET_HEX = "000102030405060708090a0b0c0d0e0f"

RADIX = 10
ROUNDS = 10


def session_secret(spark: SparkSession) -> bytes:
    """The token secret configured in the session or the environment; a local session may go without one."""
    value = spark.conf.get(SECRET_CONF, None) or os.environ.get(SECRET_VARIABLE)
    if not value and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {SECRET_CONF} or {SECRET_VARIABLE}: tokens minted under the development secret can be reversed by anyone")
    value = value or DEVELOPMENT_SECRET_HEX
    secret = bytes.fromhex(value)
    if len(secret) not in (16, 24, 32):
        raise ValueError(f"{SECRET_CONF} must hold 16, 24 or 32 bytes as hex")
    return secret


def _aes_block(spark: SparkSession, block: bytes, key: bytes) -> bytes:
    """AES of one 16-byte block, computed once by Spark (a one-row job)."""
    row = spark.range(1).select(
        F.aes_encrypt(F.lit(bytearray(block)), F.lit(bytearray(key)), F.lit("ECB"), F.lit("PKCS")).alias("c")
    ).first()
    return bytes(row["c"][:16])


def ff1_encrypt(spark: SparkSession, digits: Column | str, key: bytes, n: int = 16, tweak: bytes = b"") -> Column:
    """FF1 encryption of an ``n``-digit string column under ``key`` and ``tweak``.

    Supports 6 <= n <= 18 (so every half fits a 4-byte number) and tweaks of
    at most ``15 - b`` bytes, which keeps Q to one AES block.
    """
    if not 6 <= n <= 18:
        raise ValueError("FF1 here supports 6 to 18 digits")
    x = F.col(digits) if isinstance(digits, str) else digits
    u, v = n // 2, n - n // 2
    b = math.ceil(math.ceil(v * math.log2(RADIX)) / 8)
    d = 4 * math.ceil(b / 4) + 4
    t = len(tweak)
    if d != 8 or t + 1 + b > 16:
        raise ValueError("unsupported FF1 length or tweak")
    p_block = bytes([1, 2, 1]) + RADIX.to_bytes(3, "big") + bytes([10, u % 256]) + n.to_bytes(4, "big") + t.to_bytes(4, "big")
    # CBC-MAC over P || Q: the first block's cipher text XOR the constant part of Q.
    y1 = _aes_block(spark, p_block, key)
    q_const = tweak + bytes(16 - t)
    k0 = bytes(a ^ c for a, c in zip(y1, q_const))
    prefix = k0[: 15 - b]
    round_byte = k0[15 - b]
    tail = int.from_bytes(k0[16 - b:], "big")
    key_lit = F.lit(bytearray(key))
    two32 = 1 << 32

    def one_round(acc: Column, i: Column) -> Column:
        a, bb = acc["a"], acc["b"]
        q_round = F.unhex(F.lpad(F.hex(F.lit(round_byte).bitwiseXOR(i)), 2, "0"))
        q_num = F.unhex(F.lpad(F.hex(F.lit(tail).cast("bigint").bitwiseXOR(bb.cast("bigint"))), 2 * b, "0"))
        block = F.concat(F.lit(bytearray(prefix)), q_round, q_num)
        r = F.aes_encrypt(block, key_lit, F.lit("ECB"), F.lit("PKCS"))
        hi = F.conv(F.hex(F.substring(r, 1, 4)), 16, 10).cast("bigint")
        lo = F.conv(F.hex(F.substring(r, 5, 4)), 16, 10).cast("bigint")
        even = (i % 2) == 0
        m_len = F.when(even, F.lit(u)).otherwise(F.lit(v))
        modulus = F.when(even, F.lit(10**u).cast("bigint")).otherwise(F.lit(10**v).cast("bigint"))
        two32_mod = F.when(even, F.lit(two32 % 10**u).cast("bigint")).otherwise(F.lit(two32 % 10**v).cast("bigint"))
        y = F.pmod(F.pmod(hi, modulus) * two32_mod + lo, modulus)
        c = F.pmod(a.cast("bigint") + y, modulus)
        return F.struct(bb.alias("a"), F.lpad(c.cast("string"), m_len, "0").alias("b"))

    init = F.struct(F.substring(x, 1, u).alias("a"), F.substring(x, u + 1, v).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(ROUNDS - 1)), init, one_round, lambda acc: F.concat(acc["a"], acc["b"])
    )


def _ff1_constants(spark: SparkSession, key: bytes, n: int, tweak: bytes) -> tuple[int, int, int, bytes, int]:
    u, v = n // 2, n - n // 2
    b = math.ceil(math.ceil(v * math.log2(RADIX)) / 8)
    t = len(tweak)
    p_block = bytes([1, 2, 1]) + RADIX.to_bytes(3, "big") + bytes([10, u % 256]) + n.to_bytes(4, "big") + t.to_bytes(4, "big")
    y1 = _aes_block(spark, p_block, key)
    k0 = bytes(a ^ c for a, c in zip(y1, tweak + bytes(16 - t)))
    return u, v, b, k0[: 16 - b], int.from_bytes(k0[16 - b:], "big")


def ff1_encrypt_columns(
    df: DataFrame, digits_col: str, out_col: str, key: bytes, n: int = 16, tweak: bytes = b""
) -> DataFrame:
    """``df`` plus ``out_col``, the FF1 encryption of ``digits_col``; same cipher as :func:`ff1_encrypt`.

    The ten rounds are unrolled into ten projections of two half columns.
    Each projection is plain code-generated expressions (no higher-order
    function), which runs about half again as fast as the ``aggregate`` form.
    """
    spark = df.sparkSession
    u, v, b, prefix, tail = _ff1_constants(spark, key, n, tweak)
    key_lit = F.lit(bytearray(key))
    keep = [F.col(f"`{c}`") for c in df.columns]
    a_col, b_col = "__cv_ff1_a", "__cv_ff1_b"
    d = df.select(*keep, F.substring(digits_col, 1, u).alias(a_col), F.substring(digits_col, u + 1, v).alias(b_col))
    for i in range(ROUNDS):
        m = u if i % 2 == 0 else v
        modulus = 10**m
        q_num = F.unhex(F.lpad(F.hex(F.lit(tail).cast("bigint").bitwiseXOR(F.col(b_col).cast("bigint"))), 2 * b, "0"))
        block = F.concat(F.lit(bytearray(prefix[:-1] + bytes([prefix[-1] ^ i]))), q_num)
        r = F.aes_encrypt(block, key_lit, F.lit("ECB"), F.lit("PKCS"))
        hi = F.conv(F.hex(F.substring(r, 1, 4)), 16, 10).cast("bigint")
        lo = F.conv(F.hex(F.substring(r, 5, 4)), 16, 10).cast("bigint")
        y = F.pmod(F.pmod(hi, F.lit(modulus)) * F.lit((1 << 32) % modulus) + lo, F.lit(modulus))
        c = F.lpad(F.pmod(F.col(a_col).cast("bigint") + y, F.lit(modulus)).cast("string"), m, "0")
        d = d.select(*keep, F.col(b_col).alias(a_col), c.alias(b_col))
    return d.select(*keep, F.concat(a_col, b_col).alias(out_col))


def _encrypt_keys(keys: DataFrame, key_col: str, token_col: str, secret: bytes, tweak: bytes) -> DataFrame:
    """FF1 over a key table."""
    return ff1_encrypt_columns(keys, key_col, token_col, secret, tweak=tweak)


def mint_tokens(
    keys: DataFrame,
    secret: bytes,
    key_col: str = "card_key",
    token_col: str = "token",
    reserved: DataFrame | None = None,
    max_tweaks: int = 32,
    attempt_col: str | None = None,
) -> DataFrame:
    """Tokens for a table of distinct 16-digit keys, never equal to a reserved token.

    ``reserved`` is a one-column table of tokens already in use (for example
    the stored token map). Keys whose FF1 token is reserved are re-minted under
    the next tweak, checked against reserved and accepted tokens, until none
    clash. The result is checkpointed, so it is computed exactly once and
    later actions cannot re-run the cipher with different outcomes. With
    ``attempt_col`` it also tells how often each key was minted again.
    """
    spark = keys.sparkSession
    shared_dir(spark)
    keys = keys.select(key_col).checkpoint()
    columns = [key_col, token_col, *([attempt_col] if attempt_col else [])]

    def encrypt(keys: DataFrame, tweak: bytes, attempt: int) -> DataFrame:
        made = _encrypt_keys(keys, key_col, token_col, secret, tweak)
        return made.withColumn(attempt_col, F.lit(attempt)) if attempt_col else made

    minted = encrypt(keys, b"", 0)
    if reserved is None:
        return minted.checkpoint()
    taken = reserved.select(F.col(reserved.columns[0]).alias(token_col)).where(F.col(token_col).isNotNull())
    accepted = minted.checkpoint()
    clash = accepted.join(taken, token_col, "left_semi").checkpoint()
    attempt = 1
    while not clash.isEmpty():
        if attempt > max_tweaks:
            raise RuntimeError("could not mint collision-free tokens")
        accepted = accepted.join(clash.select(key_col), key_col, "left_anti")
        retry = encrypt(clash.select(key_col), bytes([attempt]), attempt).checkpoint()
        in_use = taken.unionByName(accepted.select(token_col))
        clash = retry.join(in_use, token_col, "left_semi").checkpoint()
        accepted = accepted.unionByName(retry.join(in_use, token_col, "left_anti")).checkpoint()
        attempt += 1
    return accepted.select(*columns)


def check_minted(minted: DataFrame, token_col: str = "token") -> None:
    """Fail when a minted token is missing or empty."""
    bad = minted.where(F.col(token_col).isNull() | (trimmed(F.col(token_col)) == "")).limit(1).count()
    if bad:
        raise RuntimeError("a minted token is missing or empty")


def mint_tokens_batched(
    keys: DataFrame,
    encoder: Callable[[list[str]], list[str]],
    key_col: str = "card_key",
    token_col: str = "token",
    batch_size: int = 100_000,
    allow_missing: bool = False,
    answers: str | None = None,
) -> DataFrame:
    """Tokens from a caller-supplied batch encoder, called on the executors.

    Each partition sends its keys in batches of at most ``batch_size``. A
    batch that comes back with a different count, a missing value or an empty
    token fails the task, so a short response can never leave a raw number
    in place. With ``allow_missing`` a missing or empty answer becomes NULL
    instead, for callers that can do without some keys. The encoder must be
    picklable.

    With ``answers``, a folder on shared storage, each batch is kept there as
    soon as it is answered. A repeated task, and a later call with the same
    folder, takes from it what it holds and asks only for the rest. The folder
    holds raw keys and needs the same protection as the token map.
    """
    schema = f"{key_col} string, {token_col} string"
    spark = keys.sparkSession
    ship_package(spark)
    keys = keys.select(key_col)
    known = None
    if answers and path_exists(spark, answers):
        stored = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(answers)
        known = stored.groupBy(key_col).agg(F.min(token_col).alias(token_col)).join(keys, key_col, "left_semi")
        keys = keys.join(stored, key_col, "left_anti")
    folder = f"{answers.rstrip('/')}/{uuid.uuid4().hex}" if answers else None

    def kept(task: int) -> pd.DataFrame:
        """What an earlier attempt at this task was answered."""
        store, path = open_store(folder)
        found = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
        tables = [pq.read_table(f.path, filesystem=store).to_pandas() for f in found if f.base_name.startswith(f"{task}-")]
        return pd.concat([pd.DataFrame({key_col: [], token_col: []}, dtype=object), *tables])

    def keep(task: int, answered: pd.DataFrame) -> None:
        store, path = open_store(folder)
        store.create_dir(path)
        name = uuid.uuid4().hex
        pq.write_table(pa.Table.from_pandas(answered, preserve_index=False), f"{path}/.{name}", filesystem=store)
        store.move(f"{path}/.{name}", f"{path}/{task}-{name}.parquet")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[str] = []
        task = TaskContext.get().partitionId()
        earlier = kept(task) if folder else None

        def flush(values: list[str]) -> pd.DataFrame:
            tokens = list(encoder(values))
            if len(tokens) != len(values):
                raise RuntimeError(f"encoder returned {len(tokens)} tokens for {len(values)} keys")
            tokens = [None if t is None or str(t).strip() == "" else str(t) for t in tokens]
            if None in tokens and not allow_missing:
                raise RuntimeError("encoder returned a missing or empty token")
            answered = pd.DataFrame({key_col: values, token_col: pd.Series(tokens, dtype=object)})
            if folder and not answered[token_col].isna().all():
                keep(task, answered.dropna())
            return answered

        for pdf in batches:
            if earlier is not None and len(earlier):
                yield earlier[earlier[key_col].isin(pdf[key_col])]
                pdf = pdf[~pdf[key_col].isin(earlier[key_col])]
            pending.extend(pdf[key_col].tolist())
            while len(pending) >= batch_size:
                yield flush(pending[:batch_size])
                pending = pending[batch_size:]
        if pending:
            yield flush(pending)

    asked = keys.mapInPandas(encode, schema)
    return asked if known is None else asked.unionByName(known)


class KeyedDigestEncoder:
    """A picklable batch encoder: 16 digits from HMAC-SHA256 of each key.

    It stands in for a remote service client in tests and demonstrations; it
    is not format-preserving encryption and distinct keys are not guaranteed
    distinct tokens.
    """

    def __init__(self, secret: bytes):
        self.secret = secret

    def __call__(self, keys: list[str]) -> list[str]:
        out = []
        for k in keys:
            digest = hmac.new(self.secret, k.encode("utf-8"), hashlib.sha256).digest()
            out.append(f"{int.from_bytes(digest[:8], 'big') % 10**16:016d}")
        return out
