"""Document operators against plain versions on small, made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from questline.llm import class_model, decontamination, language_id, near_duplicates, repeated_strings, source_mixing, token_files

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
DDL = "doc_id bigint, text string, lang string, source string, size string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, empty, blank, null, non-ASCII and one long text."""
    pick = random.Random(4)
    words = ["alpha", "Beta", "gamma,", "délta", "εψιλον", "Zeta.", "eta", "theta", "iota", "kappa", "42", "λ"]
    rows = [" ".join(pick.choices(words, k=pick.randint(1, 80))) for _ in range(60)]
    rows += rows[:5] + [r + " end" for r in rows[20:30]] + ["", "  \n", None, "x", "a b", "It's <|endoftext|> here", " ".join(pick.choices(words, k=5000))]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, "xy"[k % 2], [None, "s1", "s2"][k % 3], "clash") for k, v in texts.items()], DDL)


def low(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_near_duplicates_equal_all_pairs(docs, texts):
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    prints = {k: near_duplicates.simhash(v) for k, v in texts.items()}
    group = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            group[a] = min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {k: (r["fingerprint"], r["component_id"]) for k, r in found.items()} == {k: (f"{prints[k]:016x}", group[k]) for k in texts}


def test_any_three_errors_share_a_key():
    pick = np.random.default_rng(1)
    a = pick.integers(0, 2**64, 2000, dtype=np.uint64)
    b = np.array([int(x) ^ sum(1 << int(i) for i in pick.choice(64, n % 4, replace=False)) for n, x in enumerate(a)], dtype=np.uint64)
    keys = [set(zip(*(x.tolist() for x in near_duplicates.search_keys(v)))) for v in (a, b)]
    assert {row for _, row in keys[0] & keys[1]} == set(range(len(a)))


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 4)
    chain = [(1 << i) - 1 for i in range(0, 40, 2)]
    nodes = spark.createDataFrame([(v, i) for i, v in enumerate(chain)], "fp bigint, node bigint")
    links = near_duplicates.fingerprint_links(nodes)
    assert {r["component"] for r in near_duplicates.connected_components(links, "a", "b").collect()} == {0}


@pytest.mark.parametrize("length,sample", [(20, 5), (16, 8)])
def test_repeats_equal_counting_every_string(docs, texts, length, sample):
    data = {k: (v or "").encode() for k, v in texts.items()}
    count = Counter(t[i : i + length] for t in data.values() for i in range(len(t) - length + 1))
    want = {}
    for k, t in data.items():
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) > 0).sum())
        want[k] = (len(t), int(gone.sum()), spans, bytes(np.frombuffer(t, dtype=np.uint8)[~gone]))
    rows = repeated_strings.remove_repeats(docs, length=length, sample=sample).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == want


def test_benchmark_windows_equal_searching_each(spark, docs, texts):
    items = [(1, " ".join(texts[0].split()[:30])), (2, "x"), (3, None), (None, texts[1]), (4, "  "), (1, texts[2]), (5, texts[3][5:200])]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict = {}
    for k, t in items:
        w = word.findall(low(t))
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(k)
    match = decontamination.matches(spark, F.col("text"), table, block_words=40)
    for r in docs.select("doc_id", match.alias("m")).select("doc_id", "m.*", decontamination.hit_words(F.col("m")).alias("hit")).collect():
        w, hit, ids = word.findall(low(texts[r["doc_id"]])), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids |= windows[tuple(w[i : i + n])]
        assert (r["n_words"], r["hit"], r["items"]) == (len(w), len(hit), sorted(str(x) for x in ids if x is not None))


def test_decontaminated_text_keeps_the_rest(spark):
    leak = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Before, {leak.upper()}! after " + "w " * 20), (2, "clean, text"), (3, leak), (4, None)], "doc_id bigint, text string")
    found = decontamination.decontaminate(docs, spark.createDataFrame([(7, leak)], "item_id bigint, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {1: "Before, ! after " + "w " * 20, 2: "clean, text", 4: None}


def test_tokens_read_back_as_the_tokenizer_gives_them(spark, docs, texts, scratch):
    path = token_files.tokenizer_path()
    token_files.write_token_files(docs, scratch, path)
    plain, start = Tokenizer.from_file(path), 0
    rows = token_files.read_token_files(spark, scratch).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == list(texts)
    for r in rows:
        ids = plain.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert (r["start"], r["n_tokens"], np.frombuffer(r["ids"], dtype="<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert {r["doc_id"] for r in token_files.read_token_files(spark, scratch, [3, 7, 10**6]).collect()} == {3, 7}


def test_damaged_frame_is_refused(scratch):
    from pyarrow import fs

    path = os.path.join(scratch, "one.zst")
    writer = token_files.FrameWriter(fs.LocalFileSystem().open_output_stream(path, compression=None))
    writer.add(5, bytes(range(200)))
    writer.close()
    data = bytearray(open(path, "rb").read())
    data[40] ^= 1
    open(path, "wb").write(data)
    with fs.LocalFileSystem().open_input_file(path) as source, pytest.raises(Exception):
        token_files.FrameReader(source).read(0)


def test_mix_meets_its_targets(docs, texts):
    rows = source_mixing.words_taken(docs, block_words=8).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {k: len(SPACE.findall(v or "")) for k, v in texts.items()}
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    totals = Counter()
    for r in rows:
        totals[r["source_size"], r["target"]] += r["taken"]
    assert sum(t for _, t in totals) == pytest.approx(sum(s for s, _ in totals))
    assert all(abs(taken - target) <= 8 for (_, target), taken in totals.items())
    assert sorted(rows) == sorted(source_mixing.words_taken(docs, block_words=8).collect())


def test_targets_stop_at_three_times_the_source():
    assert source_mixing.share_out([10, 500, 0, 490], [5, 2, 9, 1]) == pytest.approx([30, 970 * 2 / 3, 0, 970 / 3])


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutation_hits_every_index(n):
    assert sorted(source_mixing.shuffled(np.arange(n), n, np.full(n, 3, dtype=np.uint64))) == list(range(n))


def test_scores_count_every_token(docs, texts):
    rows = {r["doc_id"]: r for r in class_model.score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    tokens = {k: SPACE.findall(low(v)) + ["\n"] for k, v in texts.items()}
    count = Counter(w for k, t in tokens.items() if k % 5 != 1 for w in t)
    total = sum(count.values())
    for k, t in tokens.items():
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in t)
        r = rows[k]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (k % 5 == 1, len(t), sum(count[w] > 0 for w in t), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_words_far_from_common_ones_get_classes(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CORE_WORDS", 2)
    pick = random.Random(7)

    def turns(n):  # made-up words: u and v take turns, and none stands beside a common word or an edge
        return [f"{'uv'[i % 2]}{pick.randrange(20)}" for i in range(n)]

    rows = [(i, " ".join(["k", "l", "open", *turns(20), "shut", "k", "l"])) for i in range(300)]
    words = turns(20)
    rows += [(1000, " ".join(["open", *words, "shut"])), (1001, " ".join(["open", *sorted(words), "shut"]))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = [{r["doc_id"]: r["score"] for r in class_model.score_texts(table.repartition(n), F.col("doc_id") < 1000).collect()} for n in (1, 7)]
    assert found[0][1000] > found[0][1001] + 3
    assert found[0] == pytest.approx(found[1])


def test_exchange_ends_where_no_single_move_helps():
    def likelihood(bigrams, of):
        member = np.eye(5)[of]
        between = member.T @ bigrams @ member
        return sum(s * (x * np.log(np.maximum(x, 1e-300))).sum() for s, x in ((1, between), (-1, between.sum(axis=0)), (-1, between.sum(axis=1))))

    for seed in range(6):
        bigrams = np.random.default_rng(seed).poisson(3, (14, 14)).astype(float)
        of = class_model.exchange(bigrams, classes=3)
        moves = [np.r_[of[:w], c, of[w + 1 :]] for w in range(12) for c in range(3)]
        assert max(likelihood(bigrams, m) for m in moves) <= likelihood(bigrams, of) + 1e-6


def test_language_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    true = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    rows = language_id.document_languages(spark, folder).join(true, "doc_id").filter("held_out and lang_pred != 'und' and lang is not null").collect()
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2 for r in rows)
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97


def test_texts_in_no_learned_language_are_rejected(spark):
    pick = random.Random(3)

    def language(letters):  # made-up words
        return ["".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(400)]

    a, b, other = language("abcdeilnorst"), language("aefghkmnouwz"), language("aeijnopqtuvxy")
    profiles = {"a": " ".join(a).encode() + b" ", "b": " ".join(b).encode() + b" "}
    rows = [(kind, " ".join(pick.choices(words, k=n))) for kind, words in (("a", a), ("b", b), ("none", other)) for n in (8, 60, 200, 400) for _ in range(10)]
    found = spark.createDataFrame(rows, "kind string, text string").select("kind", language_id.identify(F.col("text"), profiles).alias("x")).collect()
    assert all(r["x"]["accepted"] and r["x"]["lang"] == r["kind"] for r in found if r["kind"] != "none")
    assert sum(r["x"]["accepted"] for r in found if r["kind"] == "none") <= 4


def test_texts_without_letters_have_no_language(spark):
    rows = spark.createDataFrame([("a", None), ("b", ""), ("c", "12 34 !"), ("d", "hello")], "k string, text string")
    found = {r["k"]: r["x"] for r in rows.select("k", language_id.identify(F.col("text"), {"en": b"hello world "}).alias("x")).collect()}
    assert [found[k]["lang"] for k in "abcd"] == ["und", "und", "und", "en"]
    assert not found["a"]["accepted"] and 0 <= found["d"]["score"] <= 1


def test_empty_table(spark):
    none = spark.createDataFrame([], DDL)
    for result in (near_duplicates.near_duplicates(none), repeated_strings.remove_repeats(none), source_mixing.words_taken(none),
                   class_model.score_texts(none, F.lit(True)), none.select(language_id.identify(F.col("text"), language_id.fit_profiles(none)))):
        assert result.count() == 0


def test_rows_without_a_key_of_their_own(spark):
    """Null and repeated keys, equal and different texts under one key, and empty tables."""
    same = "the same long line of text " * 4
    rows = [(None, same, "a"), (None, "nothing like it", "a"), (5, same, "a"), (5, "another text", "a"), (5, "another text", "a"), (6, None, "b"), (6, None, "b"), (None, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = repeated_strings.remove_repeats(docs, length=20, sample=5).collect()
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed) for r in found)
    long = len(same)
    assert got == sorted([("None", long, long), ("5", long, long), ("None", 15, 0), ("5", 12, 0), ("5", 12, 0), ("6", 0, 0), ("6", 0, 0), ("None", 0, 0)])
    assert repeated_strings.remove_repeats(docs.limit(0)).collect() == []
    shares = source_mixing.words_taken(docs).collect()
    assert sorted((str(r.doc_id), r["size"]) for r in shares) == sorted((str(i), len((t or "").split())) for i, t, _ in rows)
    assert source_mixing.words_taken(docs.limit(0)).collect() == []
