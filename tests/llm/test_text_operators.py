"""The text operators against brute force, exact round trips and held-out rows, on small made-up tables."""

import hashlib
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from timeledger.llm import likelihood, queries
from timeledger.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from timeledger.llm.chat import format_conversations, loss_text, parse_turns
from timeledger.llm.components import components
from timeledger.llm.decontaminate import find_contamination
from timeledger.llm.fingerprints import near_fingerprints, with_fingerprints
from timeledger.llm.language import fit_language_models, identify_language
from timeledger.llm.likelihood import Lattice, score_texts
from timeledger.llm.main_text import main_text
from timeledger.llm.near_duplicates import near_duplicates
from timeledger.llm.shards import balanced_shards
from timeledger.llm.toxicity import KINDS, _Reader

ODD_TEXTS = [None, "", " ", "one", "One  two\n\n three ", "日本語 mixed é İ", "a" * 3000, "<|endoftext|> don't WE'LL", "\x1c\x1d a\x1f 　x"]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING")


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    random.seed(3)
    texts = ODD_TEXTS + ["".join(random.choice("etaoin shr\n'é1") for _ in range(80)) for _ in range(200)]
    rows = decode_ids(encode_texts(_docs(spark, texts), tokens), tokens).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode_ordinary(text or "")
        assert bytes(row["ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert bytes(row["decoded"]) == (text or "").encode()


def test_conversations_read_back(spark):
    # Made-up turns full of control strings, with null and repeated rows.
    texts = [r"\### Assistant: </turn> ok", "a </turn>\n### user: b", None, "\\/ \\\\ \\", "plain", "plain"]
    roles = ["user", "assistant", None, "odd: role", "assistant", "assistant"]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts, strict=True))], "conv_id INT, turn INT, role STRING, text STRING")
    row = format_conversations(turns).select(parse_turns(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
    assert [(t["role"], t["text"]) for t in row["turns"]] == [(r or "", t or "") for r, t in zip(roles, texts, strict=True)]
    assert row["loss"] == "".join(t for r, t in zip(roles, texts, strict=True) if r == "assistant")
    # A reader that stops at the first mark stops at the end of the turn.
    formatted = format_conversations(turns).first()["formatted"]
    assert formatted.count("</turn>") == formatted.count("### ") - formatted.count(r"\### ") == len(texts)
    assert format_conversations(turns.limit(0)).count() == 0


def test_contamination_counts_words_in_windows(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = _docs(spark, [f"x {item.upper()} y", "x " + " ".join(item.split()[:12]), "Short, item!", "short", None, "", f"{item} {item}"])
    items = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (10, item)], "item_id INT, text STRING")
    rows = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_contamination(docs, items).collect()}
    assert rows == {0: (22, 20, ["1", "10"]), 1: (13, 0, []), 2: (2, 2, ["2"]), 3: (1, 0, []), 4: (0, 0, []), 5: (0, 0, []), 6: (40, 40, ["1", "10"])}


def test_fingerprints_and_all_near_ones(spark):
    prints = with_fingerprints(_docs(spark, [*ODD_TEXTS, "one", "b " * 40_000]), {"text": "fingerprint"})
    values = {r["doc_id"]: r["fingerprint"] for r in prints.collect()}
    assert len(values) == len(ODD_TEXTS) + 2 and values[3] == values[len(ODD_TEXTS)] and values[0] == values[1]
    random.seed(5)
    base = [random.getrandbits(63) for _ in range(30)]
    numbers = base + [b ^ sum(1 << random.randrange(63) for _ in range(random.randrange(5))) for b in base for _ in range(4)]
    found = near_fingerprints(spark.createDataFrame([(n,) for n in [*numbers, numbers[0]]], "fingerprint BIGINT"))
    expected = {(a, b) for a in numbers for b in numbers if a < b and (a ^ b).bit_count() <= 3}
    assert {(r["a"], r["b"]) for r in found.collect()} == expected


def test_near_duplicates_equal_a_full_comparison(spark):
    random.seed(11)
    words = [f"w{i}" for i in range(400)]
    base = [[random.choice(words) for _ in range(120)] for _ in range(6)]
    texts = [" ".join(b) for b in base] + [" ".join(random.choice(words) if i == at else w for i, w in enumerate(b)) for b in base for at in (3, 60, 118)]
    texts += [None, "", "few words", "few WORDS", "few words"]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    rows = {r["doc_id"]: r for r in near_duplicates(_docs(spark, texts)).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == label
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(rows[i]["kept"] == (label[i] == i) for i in range(len(texts)))


@pytest.mark.parametrize(("kind", "ids"), [("BIGINT", [-5, 3, -9, None]), ("STRING", ["b", "a", "c", None])])
def test_near_duplicates_of_any_ids(spark, kind, ids):
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(words), " ".join([*words[:-1], "new"]), "another text", " ".join([*words, "more"])]
    rows = near_duplicates(spark.createDataFrame(list(zip(ids, texts, strict=True)), f"doc_id {kind}, text STRING")).collect()
    first = min(ids[:2])
    assert {r["doc_id"]: r["component_id"] for r in rows} == {ids[0]: first, ids[1]: first, ids[2]: ids[2], None: first}
    assert {r["doc_id"] for r in rows if r["kept"]} == {first, ids[2]}


def test_near_duplicates_in_a_large_family_of_forms(spark):
    # 300 made-up forms share most of their text; only the two of a pair are alike enough to be linked.
    form = [f"f{i}" for i in range(364)]
    texts = [" ".join(form + [f"p{i // 2}_{j}" for j in range(2)] + [f"d{i}_{j}" for j in range(31)]) for i in range(300)]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    assert all((100 * len(x & y) >= 85 * len(x | y)) == (a // 2 == b // 2) for a, x in enumerate(sets) for b, y in enumerate(sets))
    rows = near_duplicates(_docs(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i // 2 * 2 for i in range(300)}


def test_pipeline_drops_texts_alike_in_four_fifths(spark):
    words = [f"w{i}" for i in range(120)]
    edited = ["new" if i in (40, 80) else w for i, w in enumerate(words)]  # 106 of 126 shingles are shared
    kept = corpus_pipeline.drop_near_duplicates(spark, _docs(spark, [" ".join(words), " ".join(edited), "another text"]), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]


def test_pipeline_tells_rows_apart_without_unique_ids(spark, tmp_path):
    rows = [(5, "one clean text"), (5, "a very different text"), (None, "the benchmark item"), (None, "a text without an id"), (7, "one clean text"), (5, "the benchmark item")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    spark.createDataFrame([(1, "the benchmark item")], "item_id INT, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))
    single = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert {tuple(r) for r in single.collect()} == {rows[0], rows[1], rows[3], rows[5]}
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert {tuple(r) for r in clean.collect()} == {rows[0], rows[1], rows[3], rows[4]}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (101, 101)], "a BIGINT, b BIGINT")
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert roots == {i: 0 for i in range(51)} | {100: 100, 101: 100}


def test_scores_follow_the_word_counts(spark):
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = _docs(spark, ["the cat the dog", None, "the the", "zzqx"]).withColumn("trained", F.col("doc_id") < 3)
    rows = {r["doc_id"]: r for r in score_texts(docs, tokens).collect()}
    assert [(rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) for i in range(4)] == [(5, 5, 9), (1, 1, 9), (3, 3, 9), (2, 1, 9)]
    assert rows[2]["score"] > rows[3]["score"] and all(r["score"] < 0 for r in rows.values())


def test_a_word_is_scored_by_all_its_segmentations(monkeypatch):
    pieces = [bytes([b]) for b in range(256)] + [b"an", b"na", b"ban", b" b", b" ba", b" banana", b"anan", b"a b"]
    counts = np.arange(len(pieces), dtype=float) % 7
    lattice = Lattice(pieces, counts, 10)
    chances = {h: s for h, s in zip(lattice.hashes.tolist(), lattice.scores.tolist(), strict=True)}
    assert len(chances) == len(pieces) - 1  # no word holds a blank inside
    kinds = [p for p in pieces if p != b"a b"]
    smooth = {p: counts[pieces.index(p)] + 0.02 for p in kinds}
    totals = [sum(n for p, n in smooth.items() if (p[:1] == b" ") == first) for first in (False, True)]

    def brute(word, start=0):
        if start == len(word):
            return 10 / (totals[0] + 10)
        ways = (p for p in kinds if word.startswith(p, start))
        return sum(smooth[p] / (totals[1] if p[:1] == b" " else totals[0] + 10) * brute(word, start + len(p)) for p in ways)

    words = [b"banana", b"b", b"an", "é".encode(), b"bananaban", b"ananas"]
    expected = [math.log(brute(b" " + w)) for w in words]
    assert lattice.log_probs(words) == pytest.approx(expected)
    monkeypatch.setattr(likelihood, "PLACES", 3)  # long words are taken in several runs
    assert lattice.log_probs(words) == pytest.approx(expected)


def test_rare_languages_with_letters_of_their_own(spark):
    # Made-up words in four scripts, two of them rare.
    random.seed(2)
    scripts = [("common", 0x61, 26, 60), ("large", 0x4E00, 200, 60), ("rare", 0x10D0, 26, 8), ("rarer", 0x561, 26, 8)]
    def sentence(first, size):
        return "".join(" " if random.random() < 0.15 else chr(first + random.randrange(size)) for _ in range(60))

    rows = [(sentence(first, size), name, i % 2) for name, first, size, n in scripts for i in range(2 * n)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id BIGINT, text STRING, lang STRING, learned INT")
    models = fit_language_models(docs.filter("learned = 1"), "doc_id")
    assert identify_language(docs, models).filter("lang_pred <> lang OR NOT accepted").count() == 0
    odd = identify_language(_docs(spark, [None, "", "12 !", "ελληνικα γραμματα", "a" * 3_000_000]), models).orderBy("doc_id").collect()
    assert [r["accepted"] for r in odd[:4]] == [False] * 4 and [r["lang_pred"] for r in odd[:3]] == ["und"] * 3 and odd[4]["lang_pred"] == "common"
    unlearned = identify_language(docs, fit_language_models(docs.limit(0), "doc_id"))
    assert unlearned.filter("accepted AND lang_pred = 'und'").count() == len(rows)


def test_negations_soften_insults():
    # Made-up insults.
    kinds = [_Reader([]).features(text)[1:] for text in ("You are an idiot.", "You aren't an idiot.", "You aren’t an idiot.", "You are not an idiot.")]
    assert [k[KINDS.index("softened")] > 0 for k in kinds] == [False, True, True, True]
    assert kinds[0][KINDS.index("aimed_insult")] > 0


def test_shards_are_contiguous_and_balanced(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 7 + 1).alias("size"))
    found = sorted(balanced_shards(rows, "size", ["id"], 8).collect())
    assert [r["shard"] for r in found] == sorted(r["shard"] for r in found)
    sizes = [sum(r["size"] for r in found if r["shard"] == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 14
    for s in range(8):
        assert [r["slot"] for r in found if r["shard"] == s] == list(range(sum(r["shard"] == s for r in found)))


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("<nav>Menu</nav>", ""),
    ("<nav>Menu</nav><article><h1>Head</h1><p><b>One &amp; two.<br><p>Three</article><footer>x</footer>", "Head One & two. Three"),
    ("<div id=top>Home</div><div class='text'><p>Long text, with some sentences. And more.</p><div class=comments>me too</div></div>", "Long text, with some sentences. And more."),
    ("<article><header><h1>Head</h1></header><p>Lead</p><div class=body>" + "Long text, with sentences. " * 20 + "</div></article>", "Head Lead" + " Long text, with sentences." * 20),
    ("<div><a href=x>Home</a></div><div><section>" + "Long text, with sentences. " * 20 + "</section><section>A short one, also read.</section></div>", "Long text, with sentences. " * 20 + "A short one, also read."),
    ("<div class='site has-sidebar'><div class='content-area no-sidebar'><p>Text, with a sentence.</p></div><div class='left sidebar'>More, to read.</div></div>", "Text, with a sentence."),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_learned_labels_hold_on_kept_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = queries.document_languages(spark, folder).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.document_toxicity(spark, folder).join(labels, "doc_id").collect()
    marked = [r for r in scored if r["predicted"]]
    assert marked and sum(r["toxic"] for r in marked) >= 0.9 * len(marked)


def test_encoded_documents_are_whole(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.encoded_documents(spark, folder).collect()
    assert {r["doc_id"]: r["decoded_sha256"] for r in rows} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
