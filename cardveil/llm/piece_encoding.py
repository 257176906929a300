"""SentencePiece BPE encoding that knows where in the text each piece came from.

The text is normalised by the longest matching prefix of the model's compiled
character map, and every normalised byte remembers its source byte. The
sentencepiece library merges the normalised text into pieces, and each piece's
span there is projected back to bytes of the original.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardveil.jobs.common import table
from cardveil.session import ship_package

SPACE = "▁"  # how the model writes a space
NORMAL, USER_DEFINED, BYTE = 1, 4, 6  # kinds of pieces
AT_ONCE = 1 << 20  # bytes of text whose pieces are held in memory together, or one text
# Appended to a model file: no character map, no added, removed or escaped spaces.
AS_IT_IS = bytes([0x1A, 8, 0x12, 0, 0x18, 0, 0x20, 0, 0x28, 0])


def _fields(data: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """The numbered fields of a protocol-buffer message."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            value, shift, at = value | (byte & 127) << shift, shift + 7, at + 1
            if byte < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = number(at)
        if key & 7 == 0:
            value, at = number(at)
        elif key & 7 == 2:
            size, at = number(at)
            value, at = data[at : at + size], at + size
        elif key & 7 == 5:
            (value,), at = struct.unpack_from("<f", data, at), at + 4
        else:
            value, at = data[at : at + 8], at + 8
        yield key >> 3, value


def read_character_map(compiled: bytes) -> dict[bytes, bytes]:
    """The replacements in a compiled character map: a double-array trie, then its strings."""
    if not compiled:
        return {}
    (size,) = struct.unpack_from("<I", compiled)
    units, strings = struct.unpack_from(f"<{size // 4}I", compiled, 4), compiled[4 + size :]
    step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
    found, todo = {}, [(step(units[0]), b"")]
    while todo:
        base, prefix = todo.pop()
        for byte in range(1, 256):
            at = base ^ byte
            if at < len(units) and units[at] & 0x800000FF == byte:
                below = at ^ step(units[at])
                if units[at] >> 8 & 1:
                    start = units[below] & 0x7FFFFFFF
                    found[prefix + bytes([byte])] = strings[start : strings.index(b"\0", start)]
                todo.append((below, prefix + bytes([byte])))
    return found


class Model:
    """A BPE model file: vocabulary, scores and the rules of normalisation."""

    def __init__(self, data: bytes):
        parts = list(_fields(data))
        pieces = [dict(_fields(value)) for number, value in parts if number == 1]
        rules = dict(chain.from_iterable(_fields(value) for number, value in parts if number == 3))
        trainer = dict(chain.from_iterable(_fields(value) for number, value in parts if number == 2))
        self.text = [p[1].decode() for p in pieces]
        self.kind = [p.get(3, NORMAL) for p in pieces]
        if BYTE not in self.kind or USER_DEFINED in self.kind:
            raise ValueError("only models with byte pieces and without user-defined ones are supported")
        self.size = np.array([1 if k == BYTE else len(t.encode()) for t, k in zip(self.text, self.kind)])
        self.begin, self.end = (self.text.index(trainer.get(n, d).decode()) for n, d in ((46, b"<s>"), (47, b"</s>")))
        self.dummy_prefix, self.squeeze, self.escape = (bool(rules.get(n, 1)) for n in (3, 4, 5))
        self.map = read_character_map(rules.get(2, b""))
        self.longest = max(map(len, self.map), default=0)
        self.starts = {key[0] for key in self.map}
        self.library = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.merging = sentencepiece.SentencePieceProcessor(model_proto=data + AS_IT_IS)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte."""
        source = text.encode()
        if not source:
            return "", np.zeros(1, np.int32)
        if self.map:
            out, origin, at = [], [], 0
            while at < len(source):
                size = 0
                if source[at] in self.starts:
                    size = next((n for n in range(min(self.longest, len(source) - at), 0, -1) if source[at : at + n] in self.map), 0)
                if size:
                    new = self.map[source[at : at + size]]
                    origin += [at] * len(new)
                else:
                    size = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                    new = source[at : at + size]
                    origin += range(at, at + size)
                out.append(new)
                at += size
            plain, origin = b"".join(out), np.array([*origin, len(source)], np.int32)
        else:
            plain, origin = source, np.arange(len(source) + 1, dtype=np.int32)
        if self.squeeze:
            blank = np.frombuffer(plain, np.uint8) == 32
            keep = ~(blank & np.append(True, blank[:-1]))
            if keep.any() and blank[np.flatnonzero(keep)[-1]]:
                keep[np.flatnonzero(keep)[-1]] = False
            plain, origin = np.frombuffer(plain, np.uint8)[keep].tobytes(), np.append(origin[:-1][keep], origin[-1])
            if not plain:
                return "", origin[-1:]
        if self.dummy_prefix:
            plain, origin = b" " + plain, np.append(origin[:1], origin)
        if self.escape:
            wide = np.where(np.frombuffer(plain, np.uint8) == 32, 3, 1)
            return plain.decode().replace(" ", SPACE), np.append(np.repeat(origin[:-1], wide), origin[-1])
        return plain.decode(), origin

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end, and the first and last-plus-one source byte of each."""
        normal, origin = self.normalise(text)
        ids = np.array(self.merging.encode(normal, num_threads=1), np.int32)
        cuts = np.concatenate([[0, 0], np.cumsum(self.size[ids]), [len(origin) - 1]])
        return np.concatenate([[self.begin], ids, [self.end]]).astype(np.int32), origin[cuts[:-1]], origin[cuts[1:]]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without begin and end marks."""
        return self.library.decode(ids)


@lru_cache(maxsize=2)
def _loaded(data: bytes) -> Model:
    return Model(data)


def _read_model(spark: SparkSession, path: str) -> bytes:
    """The model file, from the driver's disk or any store Spark can read."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def in_portions(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``AT_ONCE`` bytes."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)) // AT_ONCE
    cuts = [0, *np.flatnonzero(np.diff(ends)) + 1, len(texts)]
    return (texts.slice(a, b - a) for a, b in pairwise(cuts) if b > a)


def list_array(parts: Sequence[np.ndarray]) -> pa.Array:
    """One list of integers for each of ``parts``."""
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))


def row_bounds(lists: pa.Array) -> np.ndarray:
    """Where each row's values begin in ``lists.flatten()``, and where the last ones end."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``row`` (the input row), ``ids``, ``starts``, ``ends`` for every row of ``docs`` with a ``text``.

    Ids begin and end with the model's marks, whose spans are empty. Spans count
    bytes of the text in UTF-8, end excluded. A null text is encoded as empty.
    All input columns come back inside ``row``, whatever their names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    data = spark.sparkContext.broadcast(_read_model(spark, model_path))

    @F.arrow_udf("ids array<int>, starts array<int>, ends array<int>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _loaded(data.value)
        for texts in chain.from_iterable(map(in_portions, batches)):
            encoded = zip(*(model.encode(t or "") for t in texts.to_pylist()))
            yield pa.StructArray.from_arrays([list_array(part) for part in encoded], ["ids", "starts", "ends"])

    found = docs.select(F.struct("*").alias("row"), pieces(F.col("text").cast("string")).alias("pieces"))
    return found.select("row", "pieces.ids", "pieces.starts", "pieces.ends")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with the text of its ``ids`` as ``decoded``; null ids give an empty text."""
    spark = encoded.sparkSession
    ship_package(spark)
    data = spark.sparkContext.broadcast(_read_model(spark, model_path))

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        model = _loaded(data.value)
        values, bounds = ids.flatten().to_numpy(), row_bounds(ids)
        return pa.array([model.decode(values[a:b].tolist()) for a, b in pairwise(bounds)], pa.string())

    return encoded.withColumn("decoded", text("ids"))


def little_endian(ids: pa.Array) -> pa.Array:
    """Each row's ids as unsigned 32-bit integers, lowest byte first."""
    values = ids.flatten().to_numpy().astype("<u4")
    offsets = row_bounds(ids) * 4
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(values)]).cast(pa.binary())


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode(table(spark, folder, "documents").select("doc_id", "text"), model)
    packed = F.arrow_udf(little_endian, "binary")
    return decode(encoded.select("row.doc_id", "ids"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(packed("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
