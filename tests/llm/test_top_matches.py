"""Exact top-k search and its bitmap arithmetic against brute force, on small made-up vectors."""

import math

import numpy as np

from timeledger.llm import top_matches as T


def _brute_force(rows, queries, k, scale=1024):
    def whole(v):
        return None if v is None or any(x is None or not math.isfinite(x) for x in v) else [math.floor(scale * x) for x in v]

    known = {}
    for key, vector in rows:
        if key is not None and whole(vector) is not None:
            known[key] = min(known.get(key, whole(vector)), whole(vector))
    out = []
    for q in queries:
        if q in known:
            scores = sorted((-sum(a * b for a, b in zip(known[q], v, strict=False)), key) for key, v in known.items() if key != q)
            out += [(q, i + 1, key, -score) for i, (score, key) in enumerate(scores[:k])]
    return sorted(out)


def _search(spark, rows, queries, k):
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    found = T.top_matches(T.build_index(df), df.filter(df.vec_id.isin(queries)), k)
    return sorted(tuple(r) for r in found.collect())


def test_sums_and_limits_of_bitmaps():
    random = np.random.default_rng(1)
    bits, weights = random.integers(0, 2, (40, 128)), random.integers(0, 70, 40)
    sums = T.added(np.packbits(bits.astype(np.uint8), axis=1, bitorder="little").view(np.uint64), weights)
    want = weights @ bits
    planes = np.array([np.unpackbits(s.view(np.uint8), bitorder="little") for s in sums]).astype(np.int64)
    assert (want == (planes << np.arange(len(sums))[:, None]).sum(axis=0)).all()
    everyone = np.full(2, 2**64 - 1, np.uint64)
    for k in (1, 7, 128):
        limit = T.kth_highest(sums, everyone, k)
        assert limit == sorted(want)[-k]
        assert (np.unpackbits(T.at_least(sums, everyone, limit).view(np.uint8), bitorder="little") == (want >= limit)).all()


def test_matches_equal_brute_force(spark, monkeypatch):
    random = np.random.default_rng(2)
    # Few values per component give many ties; some vectors are copies of one another.
    rows = [(int(i), [float(np.float32(x)) for x in random.choice([-0.5, -0.01, 0.0, 0.3, 0.7], 12)]) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(200)] + [(-5, [float(np.float32(x)) for x in random.normal(0, 40, 12)])]
    queries = [0, 3, 100, 1005, -5]
    monkeypatch.setattr(T, "PART_ROWS", 150)
    monkeypatch.setattr(T, "TILE_ROWS", 2)
    assert _search(spark, rows, queries, 10) == _brute_force(rows, queries, 10)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (0, [0.5, 2.0]), (1, [1.0]), (2, None), (3, [math.nan, 1.0]), (4, [None, 1.0]), (None, [1.0, 1.0]), (5, [math.inf]), (6, [])]
    assert _search(spark, rows, [0, 1, 2, 3, 4, 5, 6], 10) == _brute_force(rows, [0, 1, 2, 3, 4, 5, 6], 10)
    assert _search(spark, [], [0], 10) == []
    assert _search(spark, [(0, [1.0])], [0], 10) == []
