"""Proofs of the Merkle manifest against a tree built level by level, on small made-up tables."""

import hashlib
import random

from pyspark.sql import functions as F

from timeledger.llm.manifest import folded, merkle_proofs, row_digest, siblings


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The root over ``nodes`` and each one's siblings, level by level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, place in zip(proofs, places, strict=True):
            start = place // 16 * 16
            proof.append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + 16])))
        places = [place // 16 for place in places]
        nodes = [_sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def _want(rows):
    groups = {}
    for key, source, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(source, []).append((key, leaf))
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([leaf for _, leaf in groups[s]]) for s in sources]
    root, above = _tree([subroot for subroot, _ in trees])
    return [
        (key, s, leaf, subroot, root, tuple(proof + rest))
        for s, (subroot, proofs), rest in zip(sources, trees, above, strict=True)
        for (key, leaf), proof in zip(groups[s], proofs, strict=True)
    ]


def test_proofs_equal_a_plain_tree(spark):
    # Sizes around the 16 leaves of a parent and the 256 of a builder, and one tree of two storeys.
    sizes = {"a": 1, None: 17, "": 2, "b": 16, "é": 256, "c": 257, "d": 4097, "z": 15}
    rows = [(i if i % 50 else i // 100, s, _sha(f"{s}{i}")) for s, n in sizes.items() for i in range(n)] + [(None, "a", _sha("no key"))]
    rows += rows[:1]
    random.seed(4)
    random.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, leaf STRING").withColumn("root", F.lit("replaced"))
    proven = merkle_proofs(df, "source", ["doc_id"])
    got = [(r["doc_id"], r["source"], r["leaf"], r["subroot"], r["root"], tuple(tuple(x) for x in r["proof"])) for r in proven.collect()]
    assert sorted(got, key=repr) == sorted(_want(rows), key=repr)
    assert proven.filter(folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert proven.filter(folded(F.lit("0" * 64), F.col("proof")) == F.col("root")).count() == 0


def test_many_groups_and_no_rows(spark):
    rows = [(i, str(i), _sha(str(i))) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, leaf STRING")
    got = {r["doc_id"]: (r["root"], r["all"]) for r in merkle_proofs(df, "source", ["doc_id"]).withColumn("all", siblings(F.col("proof"))).collect()}
    assert got == {w[0]: (w[4], "".join(a + b for a, b in w[5])) for w in _want(rows)}
    assert merkle_proofs(df.limit(0), "source", ["doc_id"]).count() == 0


def test_row_digest(spark):
    # The length before each value keeps neighbouring values apart; a null is not an empty text.
    df = spark.createDataFrame([(12, "é:1", None, ""), (1, "2é", "", None)], "a INT, b STRING, c STRING, d STRING")
    got = [r[0] for r in df.select(row_digest(*[F.col(c) for c in df.columns])).collect()]
    assert got == [_sha("2:12" + "4:é:1" + "-" + "0:"), _sha("1:1" + "3:2é" + "0:" + "-")]
