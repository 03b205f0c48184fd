"""Fill-in-the-middle examples: a text's middle is moved to its end, behind marks.

A text is cut into units (a word with the white space before it; white space at
the end is a unit of its own) and divided at two of them into prefix, middle
and suffix. Every part travels as pieces of whole units, keyed by document and
by place in the output. Repartitioning by document and sorting within the
partitions puts the pieces in order, so they are joined, or digested, one by
one as they pass by; no task holds a whole text. To restore the source, the
pieces are sorted again, by the place that the marks between them tell.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}

#: Units are gathered to pieces of about this many bytes; a longer unit is a piece of its own.
PIECE_BYTES = 8 << 10

#: Output rows of one Arrow batch at most.
BATCH_ROWS = 2000

DRAWS = [f"draw{i}" for i in range(1, 5)]
ABOUT = ["n", "form", "prefix_chars", "middle_chars"]
PIECES = "row long, place int, piece binary, n long, form string, prefix_chars long, middle_chars long"


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(name) for i, name in enumerate(DRAWS)]


def infill_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """The output texts of ``docs`` as pieces, each document's in one partition and in order.

    ``rate`` in 100 documents are rearranged, ``suffix_first`` in 100 of those with
    the suffix before the prefix (form ``spm``), the others with the prefix
    first (``psm``). All others stay ``plain``, as do empty texts and those that
    contain a mark. A null text is an empty one, a null key counts as empty text.

    Returns ``row`` (a number for each input row; rows may share a key), the
    ``key`` column, ``place``, ``piece`` and, on a document's first piece,
    ``n`` (units), ``form`` and the code points of prefix and middle (null if plain).
    """
    taken = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"), *draws(F.col(key), seed)
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, numbers = batch.column("text"), [batch.column(name).to_pylist() for name in DRAWS]
            out = _Rows(batch.schema.field("key").type)
            for i, row, own_key in zip(range(batch.num_rows), batch.column("row").to_pylist(), batch.column("key"), strict=True):
                about, pieces = _divide(texts[i].as_py(), [n[i] for n in numbers], rate, suffix_first)
                for place, piece in enumerate(pieces):
                    yield from out.add(row, own_key, place, piece, about if place == 0 else _NOTHING)
            yield from out.rest()

    schema = f"row long, key {docs.schema[key].dataType.simpleString()}, {PIECES.split(', ', 1)[1]}"
    pieces = taken.mapInArrow(cut, schema)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pieces.repartition(partitions, "row").sortWithinPartitions("row", "place").withColumnRenamed("key", key)


_NOTHING = (None, None, None, None)


class _Rows:
    """Gathers rows of pieces to Arrow batches of bounded size."""

    def __init__(self, key_type: pa.DataType):
        self.types = [pa.int64(), key_type, pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        self.rows: list[tuple] = []
        self.bytes = 0

    def add(self, row: int, key: pa.Scalar, place: int, piece: bytes, about: tuple) -> Iterator[pa.RecordBatch]:
        self.rows.append((row, key.as_py(), place, piece, *about))
        self.bytes += len(piece)
        if len(self.rows) >= BATCH_ROWS or self.bytes > BATCH_ROWS * PIECE_BYTES // 2:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            arrays = [pa.array(values, kind) for values, kind in zip(zip(*self.rows, strict=True), self.types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["row", "key", "place", "piece", *ABOUT])
        self.rows, self.bytes = [], 0


def unit_ends(text: bytes) -> np.ndarray:
    """Where the units of a UTF-8 text end, in bytes."""
    codes = np.frombuffer(text, np.uint8)
    blank = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    word_ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    return np.append(word_ends, len(text)) if text else word_ends


def _divide(text: bytes, drawn: list[int], rate: int, suffix_first: int) -> tuple[tuple, list[bytes]]:
    """What is to be known of a text's output, and the output's pieces."""
    ends = unit_ends(text)
    n = len(ends)
    if not text or drawn[2] % 100 >= rate or any(mark in text for mark in MARKS.values()):
        return (n, "plain", None, None), _pieces(text, ends, 0, len(text)) or [b""]
    units = sorted(number % (n + 1) for number in drawn[:2])
    first, second = (int(ends[k - 1]) if k else 0 for k in units)
    parts = {"prefix": (0, first), "middle": (first, second), "suffix": (second, len(text))}
    form, order = ("spm", ["suffix", "prefix", "middle"]) if drawn[3] % 100 < suffix_first else ("psm", ["prefix", "suffix", "middle"])
    pieces = [piece for part in order for piece in (MARKS[part], *_pieces(text, ends, *parts[part]))]
    return (n, form, _code_points(text[:first]), _code_points(text[first:second])), pieces


def _pieces(text: bytes, ends: np.ndarray, start: int, stop: int) -> list[bytes]:
    """The bytes from ``start`` to ``stop``, both ends of units, in pieces of whole units."""
    wanted = np.arange(start + PIECE_BYTES, stop, PIECE_BYTES)
    cuts = [start, *np.unique(ends[np.searchsorted(ends, wanted)]).tolist(), stop]
    return [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False) if a < b]


def _code_points(text: bytes) -> int:
    """Code points of a UTF-8 text: all bytes but those that continue one."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def restoration_order(pieces: DataFrame) -> DataFrame:
    """``infill_pieces`` in the order of the source texts, without the marks.

    The marks alone tell where a piece belongs: what follows ``<P>`` comes
    first, then what follows ``<M>``, then what follows ``<S>``. The pieces stay in
    their partitions. ``output_sha256``, the digest of the output text, stands
    on a last row of each document, which has no piece.
    """
    key = pieces.columns[1]
    parts = {MARKS["prefix"]: 0, MARKS["middle"]: 1, MARKS["suffix"]: 2}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part, marked, digest = None, 0, False, hashlib.sha256()
        for batch in batches:
            rows, at, texts = batch.column("row").to_pylist(), batch.column("place").to_pylist(), batch.column("piece").to_pylist()
            forms = batch.column("form").to_pylist()
            ended, places, keep = [], [], []
            for i, row in enumerate(rows):
                if row != current:
                    if current is not None:
                        ended.append((current, digest.hexdigest()))
                    current, part, marked, digest = row, 0, forms[i] != "plain", hashlib.sha256()
                digest.update(texts[i])
                if marked and texts[i] in parts:
                    part = parts[texts[i]]
                    # A mark's row stays only where it tells about the document.
                    texts[i] = b""
                    if at[i]:
                        continue
                keep.append(i)
                places.append((part << 32) + at[i] if at[i] else -1)
            kept = batch.take(pa.array(keep, pa.int64()))
            moved = {"place": pa.array(places, pa.int64()), "piece": pa.array([texts[i] for i in keep], pa.binary())}
            columns = [moved.get(name, kept.column(j)) for j, name in enumerate(kept.schema.names)]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(keep), pa.string())], names=[*kept.schema.names, "output_sha256"])
            if ended:
                yield last(batch.schema, ended)
            schema = batch.schema
        if current is not None:
            yield last(schema, [(current, digest.hexdigest())])

    def last(schema: pa.Schema, ended: list[tuple[int, str]]) -> pa.RecordBatch:
        known = {"row": pa.array([row for row, _ in ended], pa.int64()), "place": pa.array([3 << 32] * len(ended), pa.int64())}
        columns = [known.get(field.name, pa.nulls(len(ended), field.type)) for field in schema]
        return pa.RecordBatch.from_arrays([*columns, pa.array([text for _, text in ended])], names=[*schema.names, "output_sha256"])

    types = {field.name: field.dataType.simpleString() for field in pieces.schema.fields} | {"place": "long"}
    schema = ", ".join(f"`{name}` {types[name]}" for name in pieces.columns) + ", output_sha256 string"
    return pieces.mapInArrow(place, schema).sortWithinPartitions("row", "place").select("row", key, "place", "piece", *ABOUT, "output_sha256")


def infill_digests(pieces: DataFrame) -> DataFrame:
    """One row per document of ``infill_pieces``: its key, what is known of it, and the digests of its output and of the text restored from that."""
    ordered = restoration_order(pieces)
    key = ordered.schema.fields[1]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        about, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            columns = [batch.column(name).to_pylist() for name in (key.name, *ABOUT)]
            for i, (place, piece, output) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("place", "piece", "output_sha256")), strict=True)):
                if place == -1:
                    about, digest = [column[i] for column in columns], hashlib.sha256()
                if piece:
                    digest.update(piece)
                if output:
                    done.append((*about, output, digest.hexdigest()))
            if done:
                kinds = [batch.schema.field(key.name).type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                arrays = [pa.array(values, kind) for values, kind in zip(zip(*done, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=[key.name, *ABOUT, "output_sha256", "restored_sha256"])

    schema = f"`{key.name}` {key.dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return ordered.mapInArrow(finish, schema)


def infill_texts(pieces: DataFrame) -> DataFrame:
    """The output texts themselves: ``row``, the key column, ``form`` and ``text``."""
    key = pieces.columns[1]
    parts = F.array_sort(F.collect_list(F.struct("place", F.col("piece").cast("string").alias("piece"))))
    texts = pieces.groupBy("row").agg(F.first(key, ignorenulls=True).alias(key), F.max("form").alias("form"), parts.alias("parts"))
    return texts.select("row", key, "form", F.array_join(F.transform("parts", lambda p: p["piece"]), "").alias("text"))
