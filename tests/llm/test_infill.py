"""Fill-in-the-middle outputs and restorations against a plain version, on small made-up texts."""

import hashlib
import random
import re

from timeledger.llm.infill import PIECE_BYTES, infill_digests, infill_pieces, infill_texts

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _plain_version(key, text, seed=42, rate=50, suffix_first=80):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    random.seed(5)
    odd = [None, "", " ", "\n\t", "one", " one ", "a <P> b", "<M>", "<S", "日本語 é \x1c x　y", "x" * (3 * PIECE_BYTES), "word " * 20_000]
    return odd * 8 + ["".join(random.choice("ab é\n\t<PS>") for _ in range(random.randrange(200))) for _ in range(300)]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_outputs_equal_a_plain_version_and_restore_the_text(spark):
    texts = _texts()
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "no key at all", "extra"), (3, "a repeated key", "extra"), (3, "a repeated key", "extra")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, piece STRING")
    got = [tuple(r) for r in infill_digests(infill_pieces(docs)).collect()]
    want = []
    for key, text, _ in rows:
        *about, output = _plain_version(key, text)
        want.append((key, *about, _sha(output), _sha(text or "")))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_texts_and_other_rates(spark):
    texts = ["one two three four five", "é è ê", None, "six seven"]
    docs = spark.createDataFrame([(f"k{i}", t) for i, t in enumerate(texts)], "name STRING, body STRING")
    got = infill_texts(infill_pieces(docs, key="name", text="body", seed=7, rate=100, suffix_first=0)).collect()
    assert {r["name"]: r["text"] for r in got} == {f"k{i}": _plain_version(f"k{i}", t, 7, 100, 0)[-1] for i, t in enumerate(texts)}


def test_no_documents(spark):
    assert infill_digests(infill_pieces(spark.createDataFrame([], "doc_id BIGINT, text STRING"))).count() == 0
