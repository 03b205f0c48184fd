"""Toxicity of texts by a weighted finite-state grammar over clauses.

Every word has a class: insult, threat, target, negation, reported speech or
other. Small transducers rewrite the classes of a clause (an insult after a
negation or inside reported speech is softened) and are composed into one
machine, which reads a text once and names the kind of each clause. The kinds'
weights, and insults that the word lists lack, are learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeledger.llm.columns import bounded_sample, column_of, stored, with_arrow_columns

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END, SOFTENED = range(8)

#: Common insults.
INSULTS = (
    "idiot idiots moron morons stupid dumb loser losers scum trash garbage pathetic worthless disgusting clown vermin filth pig pigs coward fool"
    " jerk creep freak imbecile dummkopf arschloch abschaum idiota idiotas basura imbécil estúpido connard ordure crétin"
).split()
#: Verbs of violence.
THREATS = "kill hurt destroy stab shoot burn beat strangle murder töten schlagen tuer frapper matar golpear".split()
#: Whom a clause speaks to or about.
TARGETS = "you your yours he him she her they them their du dich dir ihr euch sie tu toi vous ils elles usted ustedes tú te ellos ellas".split()
#: Words that negate what follows.
NEGATIONS = "not no never neither nor nicht kein keine nie pas jamais aucun nunca tampoco".split()
#: Verbs that introduce someone else's words.
REPORTS = "said says called calls wrote claimed reported quoted sagte nannte schrieb appelé écrit dijo llamó escribió".split()

#: Kinds of clauses that the grammar tells apart.
KINDS = ("insult", "aimed_insult", "piled_insults", "softened", "threat", "aimed_threat")
#: Words, English contractions of "not" as a whole, and ends of clauses.
TOKENS = re.compile(r"[^\W\d_]+(?:(?<=n)['’]t\b)?|[.!?;:\n]+")
#: Words whose classes a task keeps at hand.
REMEMBERED = 200_000
#: Lengths of word beginnings that are learned beside whole words.
STEMS = (4, 5)


@dataclass
class Transducer:
    """Reads symbols and writes one symbol for each; ``moves`` leads from (state, symbol) to (state, output)."""

    moves: dict[tuple[object, int], tuple[object, int]]
    start: object = 0

    def then(self, other: Transducer, symbols: Iterable[int]) -> Transducer:
        """The machine that gives this one's output to ``other``."""
        start = (self.start, other.start)
        moves, open_states, seen = {}, [start], {start}
        symbols = list(symbols)
        while open_states:
            state = open_states.pop()
            for symbol in symbols:
                first, middle = self.moves[state[0], symbol]
                second, output = other.moves[state[1], middle]
                moves[state, symbol] = (first, second), output
                if (first, second) not in seen:
                    seen.add((first, second))
                    open_states.append((first, second))
        return Transducer(moves, start)


def _softens(trigger: int, reach: int | None) -> Transducer:
    """Softens insults and threats after ``trigger``, for ``reach`` words or to the end of the clause."""
    full = reach or 1
    moves = {}
    for left in range(full + 1):
        for symbol in range(8):
            after = left - 1 if left and reach else left
            output = SOFTENED if left and symbol in (INSULT, THREAT) else symbol
            moves[left, symbol] = (full if symbol == trigger else 0 if symbol == END else after, output)
    return Transducer(moves)


def _names_clauses() -> Transducer:
    """Writes a clause's kind (its place in KINDS plus 1) at the end of the clause, and 0 elsewhere.

    The state holds the insults so far, softened ones included, up to 2; whether
    one of them isn't softened; and whether there was a threat and a target.
    """
    moves, none = {}, (0, False, False, False)
    for insults in range(3):
        for plain in (False, True):
            for threat in (False, True):
                for target in (False, True):
                    state = (insults, plain, threat, target)
                    kind = 5 + target if threat else 3 if insults == 2 else 1 + target if plain else 4 * (insults > 0)
                    for symbol in range(8):
                        after = (
                            min(2, insults + (symbol in (INSULT, SOFTENED))), plain or symbol == INSULT,
                            threat or symbol == THREAT, target or symbol == TARGET,
                        )
                        moves[state, symbol] = (none, kind) if symbol == END else (after, 0)
    return Transducer(moves, none)


def clause_grammar() -> Transducer:
    """Negation, then reported speech, then the naming of clauses, as one machine."""
    return _softens(NEGATION, 3).then(_softens(REPORT, None), range(8)).then(_names_clauses(), range(8))


class _Classes(dict):
    """The class of each word, found once per word."""

    def __init__(self, insults: Iterable[str]):
        super().__init__()
        groups = ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS), (INSULT, INSULTS))
        self.known = {word: kind for kind, words in groups for word in words}
        self.insults = frozenset(insults)

    def __missing__(self, word: str) -> int:
        if not word[0].isalpha():
            kind = END
        elif word in self.known:
            kind = self.known[word]
        elif word.endswith(("n't", "n’t")):
            kind = NEGATION
        else:
            kind = INSULT if any(term in self.insults for term in _terms(word)) else OTHER
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = kind
        return kind


def _terms(word: str) -> list[str]:
    """The word and its beginnings, as the learned insults name them."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


@dataclass
class ToxicityModel:
    """Learned insults, and the weights of the clause kinds in a logistic score."""

    insults: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.array([-3.0, 3.0, 5.0, 6.0, 1.0, 3.0, 5.0]))


class _Reader:
    def __init__(self, insults: Iterable[str]):
        grammar = clause_grammar()
        self.classes = _Classes(insults)
        states = {state: i for i, state in enumerate(dict.fromkeys(s for s, _ in grammar.moves))}
        self.moves = [[(0, 0)] * 8 for _ in states]
        for (state, symbol), (after, output) in grammar.moves.items():
            self.moves[states[state]][symbol] = (states[after], output)
        self.start = states[grammar.start]

    def features(self, text: str | None) -> list[float]:
        """1, then the logarithm of 1 plus the number of clauses of each kind."""
        counts = [0] * (len(KINDS) + 1)
        symbols = bytes(map(self.classes.__getitem__, TOKENS.findall((text or "").lower())))
        if INSULT in symbols or THREAT in symbols:
            state = self.start
            for symbol in symbols + bytes([END]):
                state, kind = self.moves[state][symbol]
                counts[kind] += 1
        return [1.0, *np.log1p(counts[1:]).tolist()]


def _chances(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(features @ weights, -30, 30)))


def _learn_insults(sample: DataFrame, text: str, label: str, lift: float, support: int) -> list[str]:
    """Words and word beginnings that toxic texts have ``lift`` times as often as others.

    A term needs ``support`` different words before it in toxic texts, so that
    copies of one toxic text don't teach the rest of their words.
    """
    row = T.StructType([T.StructField("term", T.StringType()), T.StructField("toxic", T.LongType()), T.StructField("clean", T.LongType()), T.StructField("contexts", T.LongType())])

    def make():
        def step(batch: pa.RecordBatch):
            toxic, clean, contexts = defaultdict(int), defaultdict(int), defaultdict(int)
            for value, marked in zip(column_of(batch, text).to_pylist(), column_of(batch, label).to_pylist(), strict=True):
                words = [w for w in TOKENS.findall((value or "").lower()) if w[0].isalpha()]
                found = set()
                for before, word in zip(["", *words], words, strict=False):
                    terms = _terms(word)
                    found.update(terms)
                    if marked:
                        bit = 1 << sum(before.encode()) % 62
                        for term in terms:
                            contexts[term] |= bit
                counts = toxic if marked else clean
                for term in found:
                    counts[term] += 1
            terms = list({*toxic, *clean})
            columns = [pa.array(terms, type=pa.string()), *(pa.array([n.get(t, 0) for t in terms], type=pa.int64()) for n in (toxic, clean, contexts))]
            ends = pa.array([0] + [len(terms)] * batch.num_rows, type=pa.int32())
            return [pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, names=row.names))]
        return step

    counted = with_arrow_columns(sample.select(text, label), make, [T.StructField("terms", T.ArrayType(row))], drop=[text, label])
    sums = counted.select(F.inline("terms")).groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_count(F.bit_or("contexts")).alias("contexts")
    )
    sizes = {bool(r[0]): r[1] for r in sample.groupBy(F.col(label) > 0).count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return []
    rate = (F.col("toxic") / sizes[True]) / ((F.col("clean") + 0.5) / sizes[False])
    chosen = sums.filter((F.col("contexts") >= support) & (rate >= lift)).orderBy("term")
    return [r["term"] for r in chosen.collect()]  # terms of a sample of bounded size


def fit_toxicity(
    labels: DataFrame, docs: DataFrame, key: str, text: str = "text", label: str = "toxic", per_label: int = 8000, lift: float = 20.0, support: int = 5
) -> ToxicityModel:
    """Learn from about ``per_label`` toxic and as many other rows of ``labels``, whose texts are in ``docs``.

    The sample is drawn from the labels alone, so its size is known before it
    is broadcast to the texts. Rows with a null label teach nothing. If one of
    the labels is missing, the word lists and standard weights remain.
    """
    rows = labels.filter(F.col(label).isNotNull()).select(key, (F.col(label) > 0).cast("int").alias(label))
    totals = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    chosen = F.broadcast(bounded_sample(rows, label, key, per_label))
    sample = stored(docs.select(key, text).join(chosen, key), "toxicity-sample")
    insults = _learn_insults(sample, text, label, lift, support)

    def make():
        reader = _Reader(insults)
        return lambda batch: [pa.array([reader.features(t) for t in column_of(batch, text).to_pylist()], type=pa.list_(pa.float64()))]

    measured = with_arrow_columns(sample.select(text, label), make, [T.StructField("features", T.ArrayType(T.DoubleType()))], drop=[text]).toPandas()
    marked = (measured[label].to_numpy() > 0).astype(float)
    if marked.min(initial=1) == marked.max(initial=0):
        return ToxicityModel(insults)
    shares = measured[label].map(measured[label].value_counts()).to_numpy() / measured[label].map(totals).to_numpy()
    return ToxicityModel(insults, _logistic(np.array(measured["features"].tolist()), marked, 1.0 / shares))


def _logistic(features: np.ndarray, marked: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a light ridge, by Newton's method."""
    weights = np.zeros(features.shape[1])
    ridge = np.diag([0.0] + [0.5] * (features.shape[1] - 1)) + 1e-6 * np.eye(features.shape[1])
    for _ in range(30):
        chance = _chances(features, weights)
        slope = features.T @ (importance * (marked - chance)) - ridge @ weights
        curve = (features * (importance * chance * (1 - chance))[:, None]).T @ features + ridge
        step = np.linalg.solve(curve, slope)
        weights = weights + np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score``, the chance (0 to 1) that the whole ``text`` is toxic; null and empty texts have no clause that counts."""

    def make():
        reader = _Reader(model.insults)

        def step(batch: pa.RecordBatch):
            features = np.array([reader.features(t) for t in column_of(batch, text).to_pylist()])
            return [pa.array(_chances(features, model.weights), type=pa.float64())]
        return step

    return with_arrow_columns(df, make, [T.StructField("score", T.DoubleType())], drop)
