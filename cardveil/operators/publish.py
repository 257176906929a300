"""Writing protected deliveries, publishing them to the lake and checking copies.

Deliveries are staged once as a Parquet table partitioned by delivery. Where the
stage and the lake share a store that renames folders cheaply, a delivery's
folder is moved from the stage to its destination. Otherwise, and to replace
folders, one job writes all of them from the stage, beside their destinations,
and each is moved to its place when that job has ended. Either way a run that
stops never leaves half a delivery in place, and the number of Spark jobs does
not grow with the number of deliveries. Folders are moved concurrently from a
small thread pool on the driver.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from os.path import commonprefix
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.sources.files import decoded, discard_folder, move_folder, path_exists, subfolders, write_text_file

# Folders handled at the same time.
PUBLISH_THREADS = 8


def concurrently(work: Callable, items: Iterable) -> list:
    """``work`` of each item, from a small thread pool."""
    with ThreadPoolExecutor(PUBLISH_THREADS) as pool:
        return list(pool.map(work, items))


def stage_by_delivery(df: DataFrame, path: str, delivery_col: str = "delivery") -> DataFrame:
    """Write ``df`` once, partitioned by delivery, and return it read back.

    Rows are brought together by delivery first: a small delivery is one file,
    a large one is split by size, however many tasks the rows came from.
    """
    df.hint("rebalance", F.col(delivery_col)).write.mode("errorifexists").partitionBy(delivery_col).parquet(path)
    return read_stage(df.sparkSession, path, df.schema, delivery_col)


def read_stage(spark: SparkSession, path: str, schema, delivery_col: str = "delivery") -> DataFrame:
    data_cols = [f for f in schema.fields if f.name != delivery_col]
    ordered = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    stage = spark.read.schema(f"{ordered}, `{delivery_col}` string").parquet(path)
    return stage.select(*[F.col(f"`{f.name}`") for f in schema.fields])


def error_text(exc: Exception) -> str:
    """Class and whole message of an error, with every long number masked."""
    return re.sub(r"[0-9](?:[ -]?[0-9]){11,}", "****", f"{type(exc).__name__}: {exc}")


def write_delivery_folders(
    stage: DataFrame,
    targets: Iterable[tuple[str, str]],
    mode: str,
    delivery_col: str = "delivery",
    aside: str | None = None,
) -> dict[str, str | None]:
    """Write each ``(delivery, folder)`` from the stage; returns delivery -> error text or None.

    The folders lie under one root. ``mode`` is ``overwrite``, or
    ``errorifexists`` to refuse folders that exist. What ``overwrite`` replaces
    is moved into the folder ``aside``, in the same store; without one, Spark
    overwrites each folder in a job of its own.
    """
    spark = stage.sparkSession

    def overwrite(item: tuple[str, str]) -> tuple[str, str | None]:
        delivery, folder = item
        try:
            stage.where(F.col(delivery_col) == delivery).drop(delivery_col).write.mode("overwrite").parquet(folder)
            return delivery, None
        except Exception as exc:
            return delivery, error_text(exc)

    items = list(targets)
    if not items:
        return {}
    if mode == "overwrite" and not aside:
        return dict(concurrently(overwrite, items))
    root = "/".join(commonprefix([folder.rstrip("/").split("/")[:-1] for _, folder in items]))
    attempt = f"{root}/_attempt-{uuid.uuid4().hex}"
    try:
        rows = stage.where(F.col(delivery_col).isin([delivery for delivery, _ in items]))
        rows.hint("rebalance", F.col(delivery_col)).write.partitionBy(delivery_col).parquet(attempt)
        return move_staged_folders(spark, attempt, items, aside if mode == "overwrite" else None)
    except Exception as exc:
        if len(items) == 1:
            return {items[0][0]: error_text(exc)}
    finally:
        discard_folder(spark, attempt)
    # One delivery that cannot be written must not stop the others.
    half = len(items) // 2
    return {
        delivery: error
        for part in (items[:half], items[half:])
        for delivery, error in write_delivery_folders(stage, part, mode, delivery_col, aside).items()
    }


def move_staged_folders(
    spark: SparkSession, stage_path: str, targets: Iterable[tuple[str, str]], aside: str | None = None
) -> dict[str, str | None]:
    """Move each ``(delivery, folder)`` out of the stage; returns delivery -> error text or None.

    A folder that exists is moved into the folder ``aside``, or refused without
    one. The stage no longer holds what was moved.
    """
    staged = {unquote(name.partition("=")[2]): name for name in subfolders(spark, stage_path)}

    def one(item: tuple[str, str]) -> tuple[str, str | None]:
        delivery, folder = item
        try:
            source = f"{stage_path}/{staged[delivery]}"
            write_text_file(spark, f"{source}/_SUCCESS", "", overwrite=True)
            if aside and path_exists(spark, folder):
                move_folder(spark, folder, f"{aside}/{uuid.uuid4().hex}/{folder.rstrip('/').rpartition('/')[2]}")
            move_folder(spark, source, folder)
            return delivery, None
        except Exception as exc:
            return delivery, error_text(exc)

    return dict(concurrently(one, targets))


def read_delivery_folders(spark: SparkSession, folders: str | list[str], schema, delivery_col: str = "delivery") -> DataFrame:
    """The given delivery folders, or all under one root, with the delivery restored from the folder name."""
    paths = [f"{folders.rstrip('/')}/*/"] if isinstance(folders, str) else folders
    if not paths:
        return spark.createDataFrame([], schema)
    data_cols = [f for f in schema.fields if f.name != delivery_col]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    df = spark.read.schema(ddl).parquet(*paths)
    folder = decoded(F.regexp_extract(F.col("_metadata.file_path"), "([^/]+)/[^/]+$", 1))
    return df.select(F.concat(folder, F.lit(".csv")).alias(delivery_col), *[F.col(f"`{f.name}`") for f in data_cols])


def write_marker(spark: SparkSession, path: str, row_count: int, overwrite: bool = False) -> str | None:
    """Create the ready marker holding the row count; returns a warning instead of failing."""
    try:
        write_text_file(spark, path, f"{row_count}\n", overwrite=overwrite)
        return None
    except Exception as exc:
        return f"marker not written: {type(exc).__name__}"


def folder_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def verify_published_copies(objects: DataFrame) -> DataFrame:
    """Compare the local tree with the lake copy by MD5; report only, never repair.

    Side files (``*.crc``) and ``_SUCCESS`` are ignored. Extra lake files are
    reported as ``extra`` but are not failures.
    """
    last = F.substring_index(F.col("rel_path"), "/", -1)
    kept = objects.where(~last.endswith(".crc") & (last != "_SUCCESS"))
    digests = kept.select("store", "rel_path", F.md5(F.col("content")).alias("md5")).distinct()
    src = digests.where(F.col("store") == "local").groupBy("rel_path").agg(F.min("md5").alias("source_md5"))
    dst = digests.where(F.col("store") == "lake").groupBy("rel_path").agg(F.min("md5").alias("target_md5"))
    both = src.join(dst, "rel_path", "full")
    state = (
        F.when(F.col("source_md5").isNull(), "extra")
        .when(F.col("target_md5").isNull(), "missing")
        .when(F.col("source_md5") == F.col("target_md5"), "match")
        .otherwise("different")
    )
    return both.select("rel_path", state.alias("state"), "source_md5", "target_md5")
