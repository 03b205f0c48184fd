"""Probability of texts under a subword lattice.

A word, with the blank before it, can be cut into vocabulary pieces in many
ways. Each piece has a unigram score, and a forward recursion in log space adds
up the probabilities of all ways to cut the word. Every word of the training
texts is one more piece of the lattice, with its own frequency, discounted so
that what is left pays for all other ways and for words never seen. A text's
probability is that of its words and of its end.

Texts are scored in blocks of bounded size. Each block gets only the entries of
its own words, so the words of the corpus never have to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeledger.llm.byte_pairs import Encoder
from timeledger.llm.columns import column_of, steps_of, stored, with_arrow_columns
from timeledger.llm.shingles import FACTOR, mixed, word_hashes

#: Added to the count of every vocabulary piece.
ADDED = 0.02
#: Scores of pieces that the recursion holds at once, and places of a word whose pieces are looked up together.
CELLS, PLACES = 1 << 21, 1 << 14
#: Bytes of text that are scored together.
BLOCK_BYTES = 32 << 20


class Lattice:
    """Unigram scores of pieces, in arrays sorted by the pieces' hashes.

    Pieces with a blank in front begin a word; the others, or the word's end,
    follow. Each of the two kinds has probabilities that add up to one.
    """

    def __init__(self, tokens: Sequence[bytes], counts: np.ndarray, words: int):
        opening = np.array([t[:1] == b" " for t in tokens])
        usable = np.array([len(t[1:].split()) == 1 and not t[1:2].isspace() or len(t) == 1 for t in tokens])
        smooth = np.where(usable, counts + ADDED, 0.0)
        following = smooth[~opening].sum() + max(words, 1)
        scores = np.log(np.maximum(smooth, 1e-300) / np.where(opening, max(smooth[opening].sum(), ADDED), following))
        self.end = np.log(max(words, 1) / following)
        lengths = np.array([len(t) for t in tokens]) * usable
        self.longest = int(lengths.max())
        hashes = np.zeros(len(tokens), dtype=np.uint64)
        for length in np.unique(lengths[usable]).tolist():
            chosen = np.flatnonzero(lengths == length)
            letters = np.frombuffer(b"".join([tokens[i] for i in chosen]), dtype=np.uint8).reshape(-1, length)
            value = np.zeros(len(chosen), dtype=np.uint64)
            for column in letters.T:
                value = self._longer(value, column)
            hashes[chosen] = mixed(value)
        order = np.flatnonzero(usable)[np.argsort(hashes[usable])]
        self.hashes, self.scores = hashes[order], scores[order]

    @staticmethod
    def _longer(value: np.ndarray, letter: np.ndarray) -> np.ndarray:
        return (value + letter + np.uint64(1)) * np.uint64(FACTOR)

    def _scores(self, values: np.ndarray) -> np.ndarray:
        hashes = mixed(values)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.scores[at], -np.inf)

    def _forward(self, letters: np.ndarray) -> np.ndarray:
        """Log of the summed probabilities of all ways to cut each row into pieces."""
        n, longest = letters.shape[1], min(self.longest, letters.shape[1])
        before = np.full((len(letters), longest), -np.inf)
        before[:, -1] = 0.0
        for low in range(0, n, PLACES):
            high, first = min(low + PLACES, n), max(0, low - longest + 1)
            # Scores of the pieces that end at each place, the longest first.
            ending = np.full((len(letters), high - low, longest), -np.inf)
            span = letters[:, first:high]
            values = np.zeros(span.shape, dtype=np.uint64)
            for size in range(1, min(longest, span.shape[1]) + 1):
                values = self._longer(values[:, : span.shape[1] - size + 1], span[:, size - 1 :])
                start = max(0, low + 1 - first - size)
                ending[:, first + start + size - low - 1 :, longest - size] = self._scores(values[:, start:])
            sums = np.concatenate([before, np.empty((len(letters), high - low))], axis=1)
            for at in range(high - low):
                sums[:, longest + at] = np.logaddexp.reduce(sums[:, at : at + longest] + ending[:, at], axis=1)
            before = sums[:, -longest:]
        return before[:, -1]

    def log_probs(self, words: Sequence[bytes]) -> np.ndarray:
        """Log probability of each word, added up over all its segmentations."""
        lengths = np.array([len(w) + 1 for w in words])
        result = np.full(len(words), self.end)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            together = max(1, CELLS // (min(length, PLACES) * min(length, self.longest)))
            for run in np.split(rows, range(together, len(rows), together)):
                letters = np.frombuffer(b"".join([b" " + words[i] for i in run]), dtype=np.uint8).reshape(-1, length)
                result[run] += self._forward(letters)
        return result


def _vocabulary(docs: DataFrame, text: str, trained: str) -> DataFrame:
    """(word, n): every word of the texts, A-Z in lower case, and how often the training texts have it."""
    entry = pa.struct([("word", pa.binary()), ("n", pa.int64())])
    field = T.StructField("words", T.ArrayType(T.StructType([T.StructField("word", T.BinaryType()), T.StructField("n", T.LongType())])))

    def make():
        def step(batch: pa.RecordBatch):
            counts: dict[bytes, int] = {}
            for value, learned in zip(column_of(batch, text).to_pylist(), column_of(batch, trained).to_pylist(), strict=True):
                for word in (value or "").encode().lower().split():
                    counts[word] = counts.get(word, 0) + learned
            words = pa.StructArray.from_arrays([pa.array(list(counts), type=pa.binary()), pa.array(list(counts.values()), type=pa.int64())], fields=list(entry))
            ends = [0] + [len(counts)] * batch.num_rows
            return [pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), words)]
        return step

    found = with_arrow_columns(docs.select(text, F.col(trained).cast("int").alias(trained)), make, [field], drop=(text, trained))
    return found.select(F.inline("words")).groupBy("word").agg(F.sum("n").alias("n"))


def _piece_counts(words: DataFrame, tokens: Sequence[bytes]) -> np.ndarray:
    """How often each piece occurs in the distinct words of the training texts; the vocabulary bounds the result."""
    counted = T.StructField("pieces", T.ArrayType(T.StructType([T.StructField("piece", T.LongType()), T.StructField("n", T.LongType())])))

    def make():
        encoder = Encoder(tokens)

        def step(batch: pa.RecordBatch):
            ids, _ = encoder.encode([" " + w.decode("utf-8", "replace") for w in column_of(batch, "word").to_pylist()])
            pieces, n = np.unique(ids, return_counts=True)
            cells = [{"piece": int(p), "n": int(c)} for p, c in zip(pieces, n, strict=True)]
            return [pa.array([cells] + [[]] * (batch.num_rows - 1), type=pa.list_(pa.struct([("piece", pa.int64()), ("n", pa.int64())])))]
        return step

    rows = with_arrow_columns(words.filter("n > 0").select("word"), make, [counted], drop=("word",))
    sums = rows.select(F.inline("pieces")).groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(tokens))
    counts[sums["piece"].to_numpy(dtype=np.int64)] = sums["n"].to_numpy()
    return counts


def score_texts(docs: DataFrame, tokens: Sequence[bytes], key: str = "doc_id", text: str = "text", trained: str = "trained") -> DataFrame:
    """Score every row, learning from those where ``trained`` is true.

    Returns ``key``, ``trained``, ``n_tokens`` (words and the end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (add-one
    unigrams of words) and ``score``, both as log10 probabilities. Null and
    empty texts consist of their end.
    """
    tokens = list(tokens)
    docs = docs.select(key, F.coalesce(text, F.lit("")).alias(text), F.coalesce(F.col(trained), F.lit(False)).alias(trained))
    words = stored(_vocabulary(docs, text, trained), "word-counts")
    seen = words.filter("n > 0").agg(
        F.count("*").alias("kinds"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")
    ).first()
    sizes = docs.agg(F.count(F.when(F.col(trained), 1)).alias("texts"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("bytes")).first()
    total, kinds, ends = seen["n"] + sizes["texts"], seen["kinds"], sizes["texts"]
    lattice = Lattice(tokens, _piece_counts(words, tokens), kinds)
    # Taken from the count of every word seen in training, by how many were seen once and twice.
    discount = (seen["once"] + 1) / (seen["once"] + 2 * seen["twice"] + 2)
    rest = discount * kinds / total if kinds else 1.0

    def price():
        def step(batch: pa.RecordBatch):
            own = column_of(batch, "word")
            n = np.asarray(column_of(batch, "n"), dtype=float)
            unseen = np.log(rest) + lattice.log_probs(own.to_pylist())
            with np.errstate(divide="ignore"):
                chances = np.logaddexp(np.log(np.maximum(n - discount, 0) / max(total, 1)), unseen)
            return [pa.array(word_hashes(own)[0].view(np.int64)), pa.array(chances / np.log(10))]
        return step

    fields = [T.StructField("hash", T.LongType()), T.StructField("chance", T.DoubleType())]
    entries = stored(with_arrow_columns(words, price, fields, drop=("word",)), "word-scores")

    blocks = max(1, -(-sizes["bytes"] // BLOCK_BYTES))
    parts = max(blocks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    block = F.pmod(F.xxhash64(key, F.char_length(text)), F.lit(blocks)).cast("int")
    dealt = docs.withColumn("block", block).repartition(parts, "block")

    def ask():
        def step(batch: pa.RecordBatch):
            # Each block's words go into the first of its rows.
            firsts, which = np.unique(np.asarray(column_of(batch, "block")), return_index=True, return_inverse=True)[1:]
            lists = [np.empty(0, dtype=np.int64)] * batch.num_rows
            for i, first in enumerate(firsts.tolist()):
                own = column_of(batch, text).filter(pa.array(which == i))
                lists[first] = np.unique(np.concatenate([np.unique(word_hashes(run)[0]) for run in steps_of(own)])).view(np.int64)
            ends = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lists)))]
        return step

    asked = with_arrow_columns(dealt, ask, [T.StructField("hashes", T.ArrayType(T.LongType()))], drop=(key, text, trained))
    answers = asked.select("block", F.explode("hashes").alias("hash")).distinct().join(entries, "hash")

    end_count = ends
    end_chance = np.log10(ends / total) if ends else 0.0
    scale = np.log10(total + kinds + (ends > 0) + 1)
    schema = T.StructType([
        docs.schema[key], T.StructField(trained, T.BooleanType()), T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
        T.StructField("train_tokens", T.LongType()), T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType()),
    ])

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(hashes := known["hash"].to_numpy())
        hashes, n, chance = hashes[order], known["n"].to_numpy()[order], known["chance"].to_numpy()[order]
        base = np.log10(n + 1.0) - scale
        results = []
        for chunk in rows[text].chunks:
            for run in steps_of(chunk):
                found, counts = word_hashes(run)
                if not len(hashes):  # no text of the block has a word
                    found, hashes, n, chance, base = found[:0], np.zeros(1, dtype=np.int64), np.zeros(1), np.zeros(1), np.zeros(1)
                at = np.searchsorted(hashes, found.view(np.int64))
                owner = np.repeat(np.arange(len(run)), counts)
                results.append([
                    counts + 1, np.bincount(owner, n[at] > 0, len(run)) + (end_count > 0),
                    np.bincount(owner, base[at], len(run)) + np.log10(end_count + 1.0) - scale, np.bincount(owner, chance[at], len(run)) + end_chance,
                ])
        n_tokens, n_known, base_score, full = (np.concatenate(x) for x in zip(*results, strict=True))
        return pa.table({
            key: rows[key], trained: rows[trained], "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64),
            "train_tokens": np.full(len(full), total, dtype=np.int64), "base_score": base_score, "score": full,
        })

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
