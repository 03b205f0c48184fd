"""Byte-level BPE over a whole batch of texts at once.

Texts are cut into pieces by the vocabulary's split pattern, and every distinct
piece is encoded once. The merges of all distinct pieces are replayed together:
an inverted index leads from a merge's rank to the positions of its token pair
in all pieces, the lowest rank is applied everywhere at once, and only the
pairs with a merged neighbour are looked up again. The ids are those that
encoding each piece on its own would give.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from timeledger.llm.columns import STEP_BYTES, column_of, steps_of, with_arrow_columns

#: How texts are split before merging. White space is the Unicode property, which leaves out U+001C to U+001F.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_MERGE = np.int32(2**31 - 1)
#: Words that a task remembers before it starts anew.
REMEMBERED = 250_000


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file (base64 token, blank, rank), as token bytes by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


class Merges:
    """Lookup tables of one vocabulary."""

    def __init__(self, tokens: Sequence[bytes]):
        ranks = {t: i for i, t in enumerate(tokens) if t}
        self.single = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        pairs: dict[int, int] = {}
        early = set()
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
                    early.update(part for part in (left, right) if part > rank)
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int32)
        #: Tokens whose making can enable a merge of a lower rank than their own.
        self.early = early
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])[:-1]
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, NO_MERGE where there is none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], NO_MERGE)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a run of token ids."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.bytes[np.repeat(self.starts[ids] - (ends - lengths), lengths) + np.arange(total)]


@lru_cache(maxsize=1)
def _merges_of(tokens: tuple[bytes, ...]) -> Merges:
    """The tables of a vocabulary, made once in each Python process."""
    return Merges(tokens)


def replay(pieces: Sequence[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty pieces: all their ids in one array, and the number of ids of each piece."""
    lengths = np.array([len(p) for p in pieces], dtype=np.int64)
    token = merges.single[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    size = len(token)
    piece = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
    follows = np.arange(1, size + 1, dtype=np.int32)  # position of the next token; size where the piece ends
    before = np.arange(-1, size - 1, dtype=np.int32)  # position of the previous token; -1 where the piece begins
    ends = np.cumsum(lengths)
    follows[ends - 1] = size
    before[ends - lengths] = -1
    rank = np.full(size + 1, NO_MERGE, dtype=np.int32)  # of the pair that begins at a position
    inner = np.flatnonzero(follows < size)
    rank[inner] = merges.rank(token[inner], token[inner + 1])

    index: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def enter(positions: np.ndarray) -> None:
        ranks = rank[positions]
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        begins = [0, *cuts.tolist()]
        for r, i, j in zip(ranks[begins].tolist(), begins, [*begins[1:], len(ranks)], strict=True):
            if r in index:
                index[r].append(positions[i:j])
            else:
                index[r] = [positions[i:j]]
                heapq.heappush(waiting, r)

    if len(first := inner[rank[inner] != NO_MERGE].astype(np.int32)):
        enter(first)
    while waiting:
        r = heapq.heappop(waiting)
        found = index.pop(r)
        at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
        at = at[rank[at] == r]
        if not len(at):
            continue
        if r in merges.early:
            # One merge per piece at a time: what it enables may come before the piece's next pair of this rank.
            leading = np.concatenate([[True], piece[at[1:]] != piece[at[:-1]]])
            if not leading.all():
                index[r] = [at[~leading]]
                heapq.heappush(waiting, r)
            at = at[leading]
        elif len(at) > 1:
            # Of pairs that overlap (as in "aaa"), every second one counts, from the left.
            touching = np.concatenate([[False], at[1:] == follows[at[:-1]]])
            if touching.any():
                steps = np.arange(len(at))
                at = at[(steps - np.maximum.accumulate(np.where(touching, 0, steps))) % 2 == 0]
        right = follows[at]
        after = follows[right]
        token[at] = r
        rank[right] = NO_MERGE
        token[right] = -1
        follows[at] = after
        linked = after < size
        before[after[linked]] = at[linked]
        previous = before[at]
        changed = np.concatenate([at, previous[previous >= 0]])
        partner = follows[changed]
        joined = partner < size
        rank[changed[~joined]] = NO_MERGE
        changed, partner = changed[joined], partner[joined]
        rank[changed] = merges.rank(token[changed], token[partner])
        changed = changed[rank[changed] != NO_MERGE]
        if len(changed):
            enter(changed)
    left = token >= 0
    return token[left], np.bincount(piece[left], minlength=len(pieces))


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str | tuple[str]) -> int:
        self[key] = number = len(self)
        return number


class _Rows:
    """Runs of numbers, joined in one array and fetched by row number."""

    def __init__(self) -> None:
        self.values = np.empty(0, dtype=np.int32)
        self.starts = np.empty(0, dtype=np.int64)
        self.counts = np.empty(0, dtype=np.int64)

    def add(self, values: np.ndarray, counts: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(counts) - counts])
        self.values = np.concatenate([self.values, values])
        self.counts = np.concatenate([self.counts, counts])

    def fetch(self, rows: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs of ``rows`` one after another, and their length in each group of so many rows."""
        counts = self.counts[rows]
        ends = np.concatenate([[0], np.cumsum(counts)])
        values = self.values[np.repeat(self.starts[rows] - ends[:-1], counts) + np.arange(ends[-1])]
        edges = np.concatenate([[0], np.cumsum(groups)]).astype(np.int64)
        return values, np.diff(ends[edges])


class Encoder:
    """Encodes runs of texts and remembers the ids of the words that it has seen.

    A single blank between two other characters always begins a piece, so a
    text is first cut there, and only distinct words go through the split
    pattern. Texts with other blanks go through it whole.
    """

    def __init__(self, tokens: Sequence[bytes]):
        self.merges = _merges_of(tuple(tokens))
        self.split = regex.compile(SPLIT).findall
        self._forget()

    def _forget(self) -> None:
        self.words, self.pieces = _Numbers(), _Numbers()
        self.word_ids, self.piece_ids = _Rows(), _Rows()
        self.plain = np.empty(0, dtype=bool)

    def _encode_pieces(self, found: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of lists of pieces in one array, and the number of ids of each list."""
        known = len(self.pieces)
        number = self.pieces.__getitem__
        rows = np.array([number(piece) for pieces in found for piece in pieces], dtype=np.int32)
        if len(self.pieces) > known:
            self.piece_ids.add(*replay([p.encode() for p in list(self.pieces)[known:]], self.merges))
        return self.piece_ids.fetch(rows, np.array([len(pieces) for pieces in found]))

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the number of ids of each text."""
        if len(self.words) > REMEMBERED:
            self._forget()
        known = len(self.words)
        number = self.words.__getitem__
        found = []
        for text in texts:
            first, *others = text.split(" ")
            rows = np.fromiter(map(number, others), dtype=np.int32, count=len(others))
            found.append(np.concatenate([[number((first,))], rows]).astype(np.int32))
        if len(self.words) > known:
            # A word in a tuple stands at the start of its text, with no blank before it.
            new = [w[0] if isinstance(w, tuple) else " " + w for w in list(self.words)[known:]]
            self.word_ids.add(*self._encode_pieces([self.split(w) for w in new]))
            plain = [w == w.strip() if w[:1] != " " else w[1:] == w.strip() != "" for w in new]
            self.plain = np.concatenate([self.plain, np.array(plain, dtype=bool)])
        whole = [i for i, rows in enumerate(found) if len(rows) > 1 and not self.plain[rows].all()]
        if not whole:
            return self.word_ids.fetch(np.concatenate(found), np.array([len(rows) for rows in found]))
        runs = []
        for i, rows in enumerate(found):
            odd = len(rows) > 1 and not self.plain[rows].all()
            runs.append(self._encode_pieces([self.split(texts[i])]) if odd else self.word_ids.fetch(rows, np.array([len(rows)])))
        return np.concatenate([ids for ids, _ in runs]), np.concatenate([counts for _, counts in runs])


def _binary(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """A binary column from runs of bytes, each with the lengths of its rows."""
    return pa.concat_arrays([
        pa.Array.from_buffers(
            pa.binary(), len(lengths),
            [None, pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))],
        )
        for data, lengths in parts
    ])


def encode_texts(
    df: DataFrame, tokens: Sequence[bytes], text: str = "text", ids: str = "ids", decoded: str | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add ``ids``, the token ids of ``text`` as little-endian unsigned 32-bit integers, the layout of training files.

    No special tokens are added, and their strings are ordinary text. A null or
    empty text has empty ids. ``decoded`` names a further binary column with
    the bytes that the ids stand for.
    """
    tokens = list(tokens)

    def make():
        encoder = Encoder(tokens)

        def step(batch: pa.RecordBatch):
            packed, plain = [], []
            for run in steps_of(column_of(batch, text), 2 * STEP_BYTES):
                found, counts = encoder.encode([t or "" for t in run.to_pylist()])
                packed.append((found.astype("<u4").view(np.uint8), counts * 4))
                if decoded:
                    sizes = np.concatenate([[0], np.cumsum(encoder.merges.lengths[found])])
                    ends = np.cumsum(counts)
                    plain.append((encoder.merges.decode(found), sizes[ends] - sizes[ends - counts]))
            return [_binary(packed), *([_binary(plain)] if decoded else [])]

        return step

    fields = [T.StructField(name, T.BinaryType()) for name in (ids, decoded) if name]
    return with_arrow_columns(df, make, fields, drop)


def decode_ids(df: DataFrame, tokens: Sequence[bytes], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the bytes that the ids of ``encode_texts`` stand for; null ids give empty bytes."""
    tokens = list(tokens)

    def make():
        merges = _merges_of(tuple(tokens))

        def step(batch: pa.RecordBatch):
            rows = [merges.decode(np.frombuffer(x or b"", dtype="<u4").astype(np.int64)).tobytes() for x in column_of(batch, ids).to_pylist()]
            return [pa.array(rows, type=pa.binary())]

        return step

    return with_arrow_columns(df, make, [T.StructField(decoded, T.BinaryType())])
