"""Reading deliveries, mapping feeds and directory listings.

Deliveries are headered delimited text read with no type inference, so every
column is a nullable string and leading zeros survive. Listings use the
Hadoop ``FileSystem`` API: a directory listing is metadata that Spark itself
gathers on the driver, and unlike the ``binaryFile`` source it also sees
zero-length files.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_delivery(
    spark: SparkSession,
    paths: str | list[str],
    delimiter: str | None = ",",
    multi_line: bool = False,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Headered delimited files as all-string columns, plus ``delivery`` (the file name).

    Quotes are ``"`` and doubled inner quotes are escapes; empty fields read as
    NULL; surrounding spaces and leading zeros are kept. All files must share
    one header.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("sep", delimiter or ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("mode", mode)
        .option("enforceSchema", False)
    )
    df = reader.csv(paths)
    return df.select(
        decoded(F.substring_index(F.col("_metadata.file_path"), "/", -1)).alias("delivery"), *[F.col(f"`{c}`") for c in df.columns]
    )


def decoded(name: Column) -> Column:
    """A file name as it is on disk, from its escaped form in a file's metadata."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_mapping_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Supplied key/token files, bound by header name whatever their column order.

    Files are grouped by their header, which may differ from file to file.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
    )
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in sorted(map(unquote, spark.read.text(paths).inputFiles())):
        by_header.setdefault(tuple(reader.csv(path).columns), []).append(path)
    parts = [reader.csv(files).select("ctrt_nmb", "contract_uid") for header, files in by_header.items() if header]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], "ctrt_nmb string, contract_uid string"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Regular files directly in ``folder`` as ``(name, mtime, length)``; no recursion.

    Zero-length files are included; subfolders and their content are not.
    """
    fs, hpath = _fs(spark, folder)
    rows = []
    if fs.exists(hpath):
        for st in fs.listStatus(hpath):
            if st.isFile():
                mtime = datetime.fromtimestamp(st.getModificationTime() / 1000, tz=timezone.utc)
                rows.append((st.getPath().getName(), mtime, int(st.getLen())))
    return spark.createDataFrame(rows, "name string, mtime timestamp, length bigint")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


# Stores in which renaming a folder costs the same whatever it holds.
CHEAP_RENAME = {"file", "hdfs", "viewfs", "abfs", "abfss"}


def can_move(spark: SparkSession, source: str, target: str) -> bool:
    """Whether a folder can be renamed from one path to the other without copying its files."""
    one, other = (_fs(spark, path)[0].getUri() for path in (source, target))
    return one.equals(other) and one.getScheme() in CHEAP_RENAME


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, from_path = _fs(spark, source)
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(to_path):
        raise FileExistsError(target)
    fs.mkdirs(to_path.getParent())
    if not fs.rename(from_path, to_path):
        raise OSError(f"could not move {source} to {target}")


def discard_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has made itself in this run, with what is left in it."""
    fs, hpath = _fs(spark, folder)
    fs.delete(hpath, True)


def create_exclusively(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists already, also when two callers try at once."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath.getParent())
    if fs.getUri().getScheme() == "file":
        return bool(spark.sparkContext._jvm.java.io.File(hpath.toUri().getPath()).createNewFile())
    try:
        fs.create(hpath, False).close()
        return True
    except Py4JJavaError:
        if fs.exists(hpath):
            return False
        raise


def file_age(spark: SparkSession, path: str) -> float:
    """Seconds since the file or folder was last changed."""
    fs, hpath = _fs(spark, path)
    return time.time() - fs.getFileStatus(hpath).getModificationTime() / 1000


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def write_text_file(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create one small file (a ready marker) through the Hadoop file system."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
