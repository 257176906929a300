"""Files of any store, opened from the executors.

Spark reads and writes tables; copying a file as it is, or reading its first
line, needs the file itself. Arrow opens local paths, HDFS and the cloud stores
by the same addresses that Spark takes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path within it."""
    scheme, found, rest = path.partition("://")
    if not found or scheme == "file":
        return fs.LocalFileSystem(), rest if found else path.removeprefix("file:")
    host, _, inner = rest.partition("/")
    store, base = fs.FileSystem.from_uri(f"{scheme}://{host}")
    return store, f"{base.rstrip('/')}/{inner}"


def first_lines(paths: DataFrame) -> DataFrame:
    """``path, line``: the first line of each file of ``paths`` (path), without its line break."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lines = []
            for path in frame["path"]:
                store, inner = open_store(path)
                with store.open_input_stream(inner) as file:
                    text = b""
                    while b"\n" not in text and (more := file.read(1 << 16)):
                        text += more
                lines.append(text.partition(b"\n")[0].rstrip(b"\r").decode("utf-8", "replace"))
            yield pd.DataFrame({"path": frame["path"], "line": lines})

    return paths.select("path").mapInPandas(read, "path string, line string")


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """``rel_path, length`` of every file under ``root``, hidden and empty ones included.

    The two upper levels are listed at once, every folder below them by a task.
    """
    store, top = open_store(root.rstrip("/"))
    found, folders = [], []
    if store.get_file_info(top).type == fs.FileType.Directory:
        upper = store.get_file_info(fs.FileSelector(top))
        upper += [i for f in upper if f.type == fs.FileType.Directory for i in store.get_file_info(fs.FileSelector(f.path))]
        found = [(i.path[len(top) + 1 :], i.size) for i in upper if i.is_file]
        folders = [(i.path[len(top) + 1 :],) for i in upper if i.type == fs.FileType.Directory and "/" in i.path[len(top) + 1 :]]

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = open_store(root.rstrip("/"))
        for frame in frames:
            for folder in frame["folder"]:
                files = [i for i in store.get_file_info(fs.FileSelector(f"{top}/{folder}", recursive=True)) if i.is_file]
                yield pd.DataFrame([(i.path[len(top) + 1 :], i.size) for i in files], columns=["rel_path", "length"])

    schema = "rel_path string, length bigint"
    below = spark.createDataFrame(folders, "folder string").repartition(max(1, min(len(folders), 1000))).mapInPandas(walk, schema)
    return spark.createDataFrame(found, schema).unionByName(below)
