"""Bringing the lake into agreement with the local output tree.

Executors hash the files of both trees, copy what is missing or different,
verify each copy by its MD5 and move it into place, so a reader never sees half
a file. A delivery's ready marker follows once all files of its folder are there.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.session import new_run_dir, ship_package
from cardveil.sources.objects import list_tree, open_store

CHUNK = 1 << 22
INCOMING = "_incoming-"
DELIVERY_FILE = r"^[^/]+/([^/]+)/[0-9]{4}/[0-9]{2}/([^/]+)/[^/]+$"


def _chunks(store: fs.FileSystem, path: str) -> Iterator[bytes]:
    with store.open_input_stream(path) as file:
        while chunk := file.read(CHUNK):
            yield chunk


def _md5(store: fs.FileSystem, path: str) -> str:
    digest = hashlib.md5(usedforsecurity=False)
    for chunk in _chunks(store, path):
        digest.update(chunk)
    return digest.hexdigest()


def _put(store: fs.FileSystem, incoming: str, path: str, chunks: Iterator[bytes], md5: str | None = None) -> None:
    """Write ``chunks`` aside, compare their MD5 with ``md5``, and move the file to ``path``."""
    aside = f"{incoming}/{uuid.uuid4().hex}"
    store.create_dir(incoming)
    with store.open_output_stream(aside) as out:
        for chunk in chunks:
            out.write(chunk)
    if md5 and _md5(store, aside) != md5:
        raise OSError("the copy differs from its source")
    store.create_dir(path.rpartition("/")[0])
    store.move(aside, path)


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once: what it found or did is not looked up again later."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_digests(spark: SparkSession, root: str) -> DataFrame:
    """``rel_path, md5`` of every file under ``root``."""

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = open_store(root.rstrip("/"))
        for frame in frames:
            yield pd.DataFrame({"rel_path": frame["rel_path"], "md5": [_md5(store, f"{top}/{p}") for p in frame["rel_path"]]})

    files = list_tree(spark, root).where(~F.col("rel_path").startswith(INCOMING))
    files = files.select("rel_path").repartition(spark.sparkContext.defaultParallelism * 4)
    return _written(files.mapInPandas(digest, "rel_path string, md5 string"), "digests")


def repair_copies(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Copy missing and differing files from one tree to the other; returns the target afterwards.

    One row ``rel_path, action, md5`` for each file of the target: ``copied``,
    ``replaced``, ``marked`` (an added ready marker, without MD5), ``kept``, or
    ``failed`` for a file that could not be copied, with the MD5 of what the
    target holds instead. Side files (``*.crc``) and ``_SUCCESS`` are not copied
    and nothing is deleted. A marker holds the row count of its folder's Parquet
    files, or nothing if there are others. Repairing twice changes nothing more.
    The target's store must let a moved file replace another, as local paths
    and cloud stores do.
    """
    ship_package(spark)
    last = F.substring_index("rel_path", "/", -1)
    source = file_digests(spark, source_root).where(~last.endswith(".crc") & (last != "_SUCCESS"))
    target = file_digests(spark, target_root)
    both = source.withColumnRenamed("md5", "wanted").join(target, "rel_path", "full")
    both = both.withColumn("action", F.when(F.col("wanted").isNull() | F.col("wanted").eqNullSafe(F.col("md5")), "kept").when(F.col("md5").isNull(), "copied").otherwise("replaced"))
    incoming = f"{INCOMING}{uuid.uuid4().hex}"

    def copy(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (origin, source_top), (store, top) = open_store(source_root.rstrip("/")), open_store(target_root.rstrip("/"))
        for frame in frames:
            done = []
            for path, wanted in zip(frame["rel_path"], frame["wanted"]):
                try:
                    _put(store, f"{top}/{incoming}", f"{top}/{path}", _chunks(origin, f"{source_top}/{path}"), wanted)
                    done.append(True)
                except OSError:
                    done.append(False)
            yield pd.DataFrame({"rel_path": frame["rel_path"], "done": done})

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = open_store(target_root.rstrip("/"))
        for frame in frames:
            for folder, marker in zip(frame["folder"], frame["rel_path"]):
                parts = [i.path for i in store.get_file_info(fs.FileSelector(f"{top}/{folder}")) if i.is_file and i.base_name[0] not in "._"]
                try:
                    text = f"{sum(pq.read_metadata(part, filesystem=store).num_rows for part in parts)}\n"
                except pa.ArrowInvalid:
                    text = ""
                _put(store, f"{top}/{incoming}", f"{top}/{marker}", iter([text.encode()]))
            yield frame[["rel_path"]]

    todo = both.where("action <> 'kept'").select("rel_path", "wanted").repartition(spark.sparkContext.defaultParallelism * 4)
    done = _written(todo.mapInPandas(copy, "rel_path string, done boolean"), "copies")
    after = both.join(done, "rel_path", "left").select(
        "rel_path",
        F.when(~F.col("done"), "failed").otherwise(F.col("action")).alias("action"),
        F.when(F.col("done"), F.col("wanted")).otherwise(F.col("md5")).alias("md5"),
        F.col("wanted").isNotNull().alias("ours"),
    )
    part = lambda i: F.regexp_extract("rel_path", DELIVERY_FILE, i)
    folders = after.where(F.col("ours") & F.col("rel_path").rlike(DELIVERY_FILE)).groupBy(
        F.regexp_extract("rel_path", "^(.*)/", 1).alias("folder"), F.concat(F.lit("trigger/"), part(1), F.lit("/"), part(2), F.lit(".trigger")).alias("marker")
    )
    whole = folders.agg(F.bool_and(F.col("action") != "failed").alias("whole")).where("whole")
    whole = whole.groupBy(F.col("marker").alias("rel_path")).agg(F.min("folder").alias("folder"))
    missing = whole.join(after.select("rel_path"), "rel_path", "left_anti")
    marked = _written(missing.mapInPandas(mark, "rel_path string"), "markers")
    store, top = open_store(target_root.rstrip("/"))
    if store.get_file_info(f"{top}/{incoming}").type == fs.FileType.Directory:
        store.delete_dir(f"{top}/{incoming}")
    added = marked.select("rel_path", F.lit("marked").alias("action"), F.lit(None).cast("string").alias("md5"))
    return after.drop("ours").unionByName(added)
