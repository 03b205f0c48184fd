"""Language identification by character language models with a calibrated rejection.

Each language has an interpolated Kneser-Ney model of character trigrams. An
n-gram's key is made of its code points, 21 bits each, so every script has
letters of its own. Keys and log probabilities are kept as sorted arrays that
are searched by bisection. A text gets the language whose model has the lowest
cross-entropy per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeledger.llm.columns import bounded_sample, column_of, steps_of, with_arrow_columns

UNDETERMINED = "und"
#: Bits of a code point. Any run of characters that aren't letters counts as one character, 0.
BITS = 21
LAST, LAST_TWO = (1 << BITS) - 1, (1 << 2 * BITS) - 1
DISCOUNT = 0.75
#: Characters whose trigrams are looked up together, however long a text is.
STEP = 1 << 20
#: Values tried for the sharpness of the confidence.
SHARPNESSES = 2.0 ** np.arange(-4, 6)
#: A text is rejected beyond this multiple of the cross-entropy that 99 of 100 texts of its language stay within.
TOLERANCE = 1.5


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


class HashArray:
    """Values by key, as two arrays sorted by key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def get(self, keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        if not len(self.keys):
            return np.broadcast_to(default, keys.shape).astype(float)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], default)


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts, runs of others as one 0, and where each text's begin. Every text begins with a 0."""
    lengths = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    points = np.frombuffer("".join(["\n" + t for t in texts]).encode("utf-32-le"), dtype=np.int32)
    letter = _is_letter()[points]
    opens = np.zeros(len(points), dtype=bool)
    opens[np.cumsum(lengths) - lengths] = True
    kept = letter | opens
    kept[1:] |= letter[:-1]
    return np.where(letter[kept], points[kept], 0), np.flatnonzero(opens[kept])


def _trigrams(found: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The key of the trigram that ends at each character, in runs, each with the place of its first character."""
    padded = np.concatenate([[0, 0], found]).astype(np.int32)
    for low in range(0, len(found), STEP):
        high = min(low + STEP, len(found))
        two, one, own = (padded[low + i : high + i].astype(np.int64) for i in range(3))
        begins = starts[np.searchsorted(starts, low - 1) : np.searchsorted(starts, high)] - low
        here, later = begins[begins >= 0], begins[begins + 1 < high - low] + 1
        one[here] = two[here] = two[later] = 0
        yield low, (two << 2 * BITS) | (one << BITS) | own


@dataclass
class CharacterModel:
    """Interpolated Kneser-Ney probabilities of one language."""

    trigrams: HashArray
    bigrams: HashArray
    singles: HashArray
    after_pair: HashArray
    after_single: HashArray
    unseen: float

    @classmethod
    def fit(cls, codes: np.ndarray, counts: np.ndarray, letters: int) -> CharacterModel:
        """From trigram keys and how often each occurs; ``letters`` is the number of characters of all languages."""
        counts = counts.astype(float)
        unseen = 0.05 / letters
        bigrams, distinct = np.unique(codes & LAST_TWO, return_counts=True)  # in how many trigrams a bigram ends
        own, kinds = np.unique(bigrams & LAST, return_counts=True)
        singles = HashArray(own, 0.95 * kinds / kinds.sum() + unseen)

        contexts, which, kinds = np.unique(bigrams >> BITS, return_inverse=True, return_counts=True)
        total = np.bincount(which, weights=distinct)
        after_single = DISCOUNT * kinds / total
        lower = (distinct - DISCOUNT) / total[which] + after_single[which] * singles.get(bigrams & LAST, unseen)
        pair_table = HashArray(bigrams, lower)

        pairs, which, kinds = np.unique(codes >> BITS, return_inverse=True, return_counts=True)
        total = np.bincount(which, weights=counts)
        after_pair = DISCOUNT * kinds / total
        top = (counts - DISCOUNT) / total[which] + after_pair[which] * pair_table.get(codes & LAST_TWO, 0.0)
        return cls(HashArray(codes, np.log(top)), pair_table, singles, HashArray(pairs, after_pair), HashArray(contexts, after_single), unseen)

    def log_probs(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each trigram's last character after its first two."""
        alone = self.after_single.get(codes >> BITS & LAST, 1.0) * self.singles.get(codes & LAST, self.unseen)
        lower = self.bigrams.get(codes & LAST_TWO, alone)
        return self.trigrams.get(codes, np.log(self.after_pair.get(codes >> BITS, 1.0) * lower))


@dataclass
class LanguageModels:
    """Models by language; their size is bounded by the rows that each was fitted on."""

    models: dict[str, CharacterModel] = field(default_factory=dict)
    sharpness: float = 1.0
    limits: dict[str, float] = field(default_factory=dict)

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross-entropy per character by text and language, number of characters, and whether a text has a letter."""
        found, starts = _characters(texts)
        sizes = np.diff(np.concatenate([starts, [len(found)]]))
        sums = np.zeros((len(texts), len(self.models)))
        for low, codes in _trigrams(found, starts):
            kinds, which = np.unique(codes, return_inverse=True)
            first, after = np.searchsorted(starts, low, side="right") - 1, np.searchsorted(starts, low + len(codes))
            begins = np.maximum(starts[first:after] - low, 0)
            for i, model in enumerate(self.models.values()):
                sums[first:after, i] -= np.add.reduceat(model.log_probs(kinds)[which], begins)
        return sums / sizes[:, None], sizes, np.add.reduceat(found > 0, starts, dtype=np.int64) > 0


def _confidences(entropies: np.ndarray, sizes: np.ndarray, sharpness: float) -> np.ndarray:
    scores = -sharpness * entropies * np.sqrt(sizes)[:, None]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit_language_models(labelled: DataFrame, key: str, text: str = "text", lang: str = "lang", per_language: int = 3000) -> LanguageModels:
    """Fit a model for every value of ``lang``, on about ``per_language`` rows each at most.

    Rows with a null text or language teach nothing. The confidence's sharpness
    and each language's rejection limit are set on a fifth of the rows, by
    models that learned from the others; the models returned learned from all.
    A language with too few rows for that has no limit.
    """
    sample = bounded_sample(labelled.filter(F.col(text).isNotNull()).select(key, text, lang), lang, key, per_language)
    kept = F.pmod(F.xxhash64(F.lit("calibration"), key, text), F.lit(5)) == 0

    def count_codes():
        def step(batch: pa.RecordBatch):
            # The counts of each language's rows go into the first of them.
            groups: dict[tuple[str, bool], list[int]] = {}
            for row, group in enumerate(zip(column_of(batch, lang).to_pylist(), column_of(batch, "kept").to_pylist(), strict=True)):
                groups.setdefault(group, []).append(row)
            codes, counts = ([np.empty(0, dtype=np.int64)] * batch.num_rows for _ in range(2))
            for rows in groups.values():
                runs = (_characters([t.lower() for t in run.to_pylist()]) for run in steps_of(column_of(batch, text).take(pa.array(rows))))
                found = [np.unique(part, return_counts=True) for run in runs for _, part in _trigrams(*run)]
                codes[rows[0]], counts[rows[0]] = (np.concatenate(x) for x in zip(*found, strict=True))
            ends = np.cumsum([0, *map(len, codes)]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([np.concatenate(codes), np.concatenate(counts)], names=["code", "n"]))]
        return step

    cells = T.StructField("cells", T.ArrayType(T.StructType([T.StructField("code", T.LongType()), T.StructField("n", T.LongType())])))
    coded = with_arrow_columns(sample.select(text, lang, kept.alias("kept")), count_codes, [cells], drop=[text])
    counted = coded.select(lang, "kept", F.inline("cells")).groupBy(lang, "kept", "code").agg(F.sum("n").alias("n")).toPandas()
    letters = len(np.unique(counted["code"].to_numpy(dtype=np.int64) & LAST)) + 1

    def fitted(rows: pd.DataFrame) -> dict[str, CharacterModel]:
        sums = rows.groupby([lang, "code"], as_index=False)["n"].sum()
        return {name: CharacterModel.fit(r["code"].to_numpy(), r["n"].to_numpy(), letters) for name, r in sums.groupby(lang)}

    trial = fitted(counted[~counted["kept"].astype(bool)])
    sharpness, limits = _calibrated(trial, sample.filter(kept & F.col(lang).isin(list(trial))), text, lang) if trial else (1.0, {})
    return LanguageModels(fitted(counted), sharpness, limits)


def _calibrated(models: dict[str, CharacterModel], sample: DataFrame, text: str, lang: str) -> tuple[float, dict[str, float]]:
    """The sharpness that makes the labels of ``sample`` likeliest, and the rejection limits."""
    places = {name: i for i, name in enumerate(models)}

    def measure():
        trial = LanguageModels(models)

        def step(batch: pa.RecordBatch):
            parts = [trial.entropies([t.lower() for t in run.to_pylist()])[:2] for run in steps_of(column_of(batch, text))]
            entropies, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
            own = np.array([places[name] for name in column_of(batch, lang).to_pylist()])
            at = np.arange(len(own))
            losses = [-np.log(np.maximum(_confidences(entropies, sizes, s)[at, own], 1e-6)) for s in SHARPNESSES]
            return [pa.array(entropies[at, own]), pa.array(np.stack(losses, axis=1).tolist(), type=pa.list_(pa.float64()))]
        return step

    fields = [T.StructField("entropy", T.DoubleType()), T.StructField("losses", T.ArrayType(T.DoubleType()))]
    measured = with_arrow_columns(sample.select(text, lang), measure, fields, drop=[text])
    losses = [F.sum(F.get("losses", F.lit(i))).alias(f"loss_{i}") for i in range(len(SHARPNESSES))]
    rows = measured.groupBy(lang).agg(F.percentile_approx("entropy", 0.99).alias("usual"), *losses).collect()
    totals = [sum(r[f"loss_{i}"] for r in rows) for i in range(len(SHARPNESSES))]
    sharpness = float(SHARPNESSES[int(np.argmin(totals))]) if rows else 1.0
    return sharpness, {r[lang]: TOLERANCE * r["usual"] for r in rows}


def identify_language(df: DataFrame, models: LanguageModels, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` for each whole ``text``.

    A null text, or one without a letter, is ``und`` with score 0 and not
    accepted. When no language was learned, every text is ``und`` with score 0
    and accepted, since nothing speaks against it. Any other
    text gets the language of lowest cross-entropy per character (of equal
    ones the first by name). It is accepted if that cross-entropy is within
    the language's limit.
    """
    names = list(models.models)
    limits = np.array([models.limits.get(name, np.inf) for name in names])

    def make():
        def step(batch: pa.RecordBatch):
            found, scores, accepted = [], [], []
            for run in steps_of(column_of(batch, text)):
                if not names:
                    found += [UNDETERMINED] * len(run)
                    scores.append(np.zeros(len(run)))
                    accepted.append(np.ones(len(run), dtype=bool))
                    continue
                entropies, sizes, lettered = models.entropies([t.lower() if t else "" for t in run.to_pylist()])
                best = entropies.argmin(axis=1)
                at = np.arange(len(best))
                found += [names[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
                scores.append(np.where(lettered, _confidences(entropies, sizes, models.sharpness)[at, best], 0.0))
                accepted.append(lettered & (entropies[at, best] <= limits[best]))
            return [pa.array(found, type=pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(accepted))]
        return step

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
    return with_arrow_columns(df, make, fields, drop)
