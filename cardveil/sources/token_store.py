"""The persisted number-to-token map, versioned on plain Parquet in key buckets.

Layout under the store root::

    v000001/bucket_of_24=7/   a complete snapshot (written by compaction)
    v000001.appends/a000001/  minted or supplied pairs appended on top of that version
    v000002.part/bucket_of_24=7/
                              buckets that a merge rewrote; the others stay as they are

A version or append counts only once its ``_SUCCESS`` marker exists, which
Spark's committer writes after the job commits. Readers take each bucket from
the newest complete version that holds it, plus the complete appends since the
last snapshot, so a writer never overwrites what a reader is reading. An
optional *initial* table stands in as version zero until the first snapshot is
written (for example a map maintained elsewhere). Several runs may append at the
same time (see :meth:`TokenStore.settle`); merges and compactions run alone.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.functions.cards import trimmed
from cardveil.operators.token_map import (
    KEY,
    TOKEN,
    dedup_token_map,
    feed_problem,
    new_mapping_rows,
    normalized_feed_key,
    union_token_maps,
    valid_feed_pairs,
)
from cardveil.session import shared_dir
from cardveil.sources.files import create_exclusively, discard_folder, file_age, move_folder, path_exists, subfolders, write_text_file

COMPACT_FILES = 24
PATIENCE = 1800  # seconds after which an append that was begun counts as given up
_VERSION = re.compile(r"^v(\d{6})(\.part)?$")
_APPEND = re.compile(r"^a(\d{6})$")
_BUCKET = re.compile(r"^bucket_of_(\d+)=(\d+)$")


def bucket(count: int) -> Column:
    """The bucket of a row's key, from 0."""
    return F.pmod(F.xxhash64(KEY), F.lit(count)).cast("int")


class TokenStore:
    """A versioned key/token table at ``root``."""

    def __init__(self, spark: SparkSession, root: str, initial: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial

    def _complete(self, path: str) -> bool:
        return path_exists(self.spark, f"{path}/_SUCCESS")

    def _versions(self) -> list[tuple[int, str]]:
        """Number and path of the newest complete snapshot and of the merges since, oldest first."""
        found = sorted((m for n in subfolders(self.spark, self.root) if (m := _VERSION.match(n))), key=lambda m: int(m.group(1)), reverse=True)
        used = []
        for m in found:
            path = f"{self.root}/{m.group(0)}"
            if self._complete(path):
                used.append((int(m.group(1)), path))
                if not m.group(2):
                    break
        return used[::-1]

    def current_version(self) -> int:
        """The newest complete version's number, 0 when there is none."""
        return max((v for v, _ in self._versions()), default=0)

    def _next_version(self) -> str:
        # A version left half-written by a crash is passed over, never reused.
        present = [int(m.group(1)) for n in subfolders(self.spark, self.root) if (m := _VERSION.match(n))]
        return f"{self.root}/v{max([0, *present]) + 1:06d}"

    def _appends(self) -> list[str]:
        """Complete appends since the last snapshot, oldest first."""
        since = min((v for v, _ in self._versions()), default=0)
        folders = [f"v{v:06d}.appends" for v in range(since, self.current_version() + 1)]
        present = subfolders(self.spark, self.root)
        paths = [f"{self.root}/{f}/{n}" for f in folders if f in present for n in subfolders(self.spark, f"{self.root}/{f}") if _APPEND.match(n)]
        return [path for path in paths if self._complete(path)]

    def _buckets(self) -> tuple[int, dict[int, str]]:
        """How many buckets the map is dealt into (0: not at all) and the newest folder of each."""
        count, folders = 0, {}
        for _, path in self._versions():
            for m in filter(None, map(_BUCKET.match, subfolders(self.spark, path))):
                count = int(m.group(1))
                folders[int(m.group(2))] = f"{path}/{m.group(0)}"
        return count, folders

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], f"{KEY} string, {TOKEN} string")

    def _read(self, paths: list[str]) -> DataFrame:
        df = self.spark.read.parquet(*paths)
        return df.select(F.col(KEY).cast("string").alias(KEY), F.col(TOKEN).cast("string").alias(TOKEN))

    def load(self, buckets: list[int] | None = None) -> DataFrame:
        """The map as stored (repeated rows kept); empty with both columns when nothing exists.

        ``buckets`` limits it to those buckets, whose files alone are read.
        """
        count, folders = self._buckets()
        versions = self._versions()
        if folders:
            paths = [folder for b, folder in sorted(folders.items()) if buckets is None or b in buckets]
        elif versions:
            paths = [versions[0][1]]
        else:
            paths = [self.initial] if self.initial and path_exists(self.spark, self.initial) else []
        out = self._empty()
        for path in (paths, self._appends()):
            if path:
                out = out.unionByName(self._read(path))
        return out if buckets is None or not count else out.where(bucket(count).isin(buckets))

    def _ticket(self, last: str | None = None) -> str:
        """The path of the next append, which no other writer gets; ``last`` is the caller's own before it."""
        if last:
            folder, _, name = last.rpartition("/")
            number = int(name[1:]) + 1
        else:
            folder = f"{self.root}/v{self.current_version():06d}.appends"
            number = max([0, *(int(m.group(1)) for n in subfolders(self.spark, folder) if (m := _APPEND.match(n)))]) + 1
        while not create_exclusively(self.spark, f"{folder}/a{number:06d}.taken"):
            number += 1
        return f"{folder}/a{number:06d}"

    def _await_earlier(self, path: str) -> None:
        """Wait for the appends with lower numbers; one that takes longer than ``PATIENCE`` is barred."""
        folder, _, name = path.rpartition("/")
        for number in range(1, int(name[1:])):
            earlier = f"{folder}/a{number:06d}"
            while not path_exists(self.spark, earlier):
                if not path_exists(self.spark, f"{earlier}.taken"):
                    break
                if file_age(self.spark, f"{earlier}.taken") > PATIENCE:
                    write_text_file(self.spark, f"{earlier}/_BARRED", "")
                    break
                time.sleep(0.2)

    def _put(self, pairs: DataFrame, path: str) -> str:
        aside = f"{path}.{uuid.uuid4().hex}"
        pairs.select(F.col(KEY).cast("string"), F.col(TOKEN).cast("string")).write.parquet(aside)
        move_folder(self.spark, aside, path)
        return path

    def append(self, pairs: DataFrame) -> str:
        """Persist new pairs on top of the current version and return their folder."""
        return self._put(pairs, self._ticket())

    def settle(self, pairs: DataFrame, mint: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame:
        """Append ``pairs`` while others may do the same, and return those that were added.

        Writers take turns. Each looks again at what is stored by then: a key
        that has a token meanwhile keeps it, and one whose own token is taken
        meanwhile gets another from ``mint`` (keys as ``ctrt_nmb``, reserved
        tokens). So a key never gets a second token, and callers must read the
        map again before they use one.
        """
        shared_dir(self.spark)
        path = self._ticket()
        self._await_earlier(path)
        stored = self.load()
        pairs = pairs.select(KEY, TOKEN).join(stored.select(KEY), KEY, "left_anti")
        if mint:
            pairs = pairs.checkpoint()
            taken = pairs.join(stored.select(TOKEN), TOKEN, "left_semi").select(KEY)
            if not taken.isEmpty():
                free = pairs.join(taken, KEY, "left_anti")
                pairs = free.unionByName(mint(taken, union_token_maps(stored, free).select(TOKEN)).select(KEY, TOKEN))
        return self._read([self._put(pairs, path)])

    def _write(self, table: DataFrame, path: str, count: int, files: int) -> str:
        name = f"bucket_of_{count}"
        dealt = table.select(KEY, TOKEN, bucket(count).alias(name)).repartitionByRange(files, name)
        dealt.write.mode("errorifexists").partitionBy(name).parquet(path)
        return path

    def write_version(self, table: DataFrame, files: int = COMPACT_FILES) -> str:
        """Write ``table`` as the next snapshot in ``files`` buckets, a file each.

        The new snapshot becomes current only when its write has committed.
        The version being read stays untouched.
        """
        return self._write(table, self._next_version(), files, files)

    def merge(self, feed: DataFrame) -> str | None:
        """Insert-only merge of supplied pairs; only buckets that get a new key are rewritten.

        Returns the new version's folder, or None when the feed holds no new
        key. A map that is not in buckets yet is written whole.
        """
        count, folders = self._buckets()
        if not count:
            return self.write_version(union_token_maps(dedup_token_map(self.load()), new_mapping_rows(feed, self.load())))
        shared_dir(self.spark)
        asked = [r[0] for r in valid_feed_pairs(feed).select(bucket(count)).distinct().collect()]
        new = new_mapping_rows(feed, self.load(asked)).checkpoint()
        touched = [r[0] for r in new.select(bucket(count)).distinct().collect()]
        if not touched:
            return None
        merged = union_token_maps(dedup_token_map(self.load(touched)), new)
        return self._write(merged, f"{self._next_version()}.part", count, len(touched))

    def merge_in_turn(self, feeds: DataFrame, turn: str) -> list[str]:
        """Insert-only merges of several feeds, numbered in ``turn``, each committed before the next.

        One pass over the map finds the new keys of all feeds: each belongs to
        the first feed that holds it, with its smallest token there. Every
        feed's pairs then become an append of their own, so the cost does not
        grow with the number of feeds times the size of the map. Returns the
        appended folders.
        """
        usable = feeds.where(feed_problem(KEY, TOKEN).isNull())
        supplied = usable.select(normalized_feed_key(KEY).alias(KEY), F.struct(turn, trimmed(F.col(TOKEN)).alias(TOKEN)).alias("first"))
        first = supplied.groupBy(KEY).agg(F.min("first").alias("first")).select(KEY, "first.*")
        new = first.join(self.load().select(KEY).where(F.col(KEY).isNotNull()), KEY, "left_anti")
        aside = f"{self.root}/merge-{uuid.uuid4().hex}"
        new.hint("rebalance", F.col(turn)).write.partitionBy(turn).parquet(aside)
        paths: list[str] = []
        for name in sorted(subfolders(self.spark, aside), key=lambda n: int(n.partition("=")[2])):
            write_text_file(self.spark, f"{aside}/{name}/_SUCCESS", "")
            path = self._ticket(paths[-1] if paths else None)
            move_folder(self.spark, f"{aside}/{name}", path)
            paths.append(path)
        discard_folder(self.spark, aside)
        return paths

    def compact(self, files: int = COMPACT_FILES) -> str:
        """Rewrite the deduplicated map into ``files`` files as a new version."""
        return self.write_version(dedup_token_map(self.load()), files)
