"""The corpus operators against brute force, exact round trips and held-out accuracy. All texts are
made up for the tests; they include empty, null, repeated and odd ones."""

import os
import random
import re
import runpy
import time
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peakstats.llm import bpe, chat, language, neighbours, packing, pages, passages, phrases, simhash, token_files, tokens
from peakstats.llm import words as word_hashes
from peakstats.llm.storage import staged
from peakstats.session import new_work_path

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD = ["", None, " ", "a\n\n  b\tc", "x\x1cy \x1c z", "a  b c", "don't  we'll\r\n", "日本語 テキスト。", "a" * 5000, "é ́x", "\x00 a\x00b",
       "<|endoftext|> hi<|endoftext|>", "\n", "𝒳 🎉🎉 ²³", "İstanbul ΣΑΣ ''s", "the the " * 3000]
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names the vocabulary files")
DOCUMENT = "doc_id long, text string, ids string, windows int"  # with names that clash with inner ones


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCUMENT)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def union_find(items, linked):
    parent = {i: i for i in items}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(items):
        for b in items[:i]:
            if linked(a, b) and find(a) != find(b):
                parent[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in items}


@needs_tokenizers
def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    content = bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=bpe.MergeReplay(content).ranks, special_tokens={})
    rows = documents(spark, ODD).withColumn("got", bpe.encode(F.col("text"), content)).withColumn("back", bpe.decode(F.col("got"), content))
    for row in rows.collect():
        assert row.got == other.encode_ordinary(row.text or "") and row.back == (row.text or "").encode()
    assert documents(spark, []).select(bpe.encode(F.col("text"), content)).collect() == []


@needs_tokenizers
def test_token_files_and_packing_hold_every_id(spark):
    content = tokens.read_tokenizer(f"{TOKENIZERS}/word_bpe_49k.json")
    other = Tokenizer.from_str(content)
    other.encode_special_tokens = True
    want = [other.encode(t or "", add_special_tokens=False).ids for t in ODD]
    folder = new_work_path(spark, "test-files")
    token_files.write_token_files(documents(spark, ODD), folder, content, 2, documents_per_shard=5)
    rows, start = token_files.read_token_files(spark, folder).orderBy("doc_id").collect(), 0
    for row, ids in zip(rows, want, strict=True):
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, [*ids, 2])
        start += len(ids) + 1
    pieces = staged(packing.token_pieces(documents(spark, ODD), content, capacity=64), "test-pieces")
    placed, back = {}, {}
    for row in packing.pack(pieces, 64).orderBy("doc_id", "piece").collect():
        back.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
        placed.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert [back[i] for i in range(len(ODD))] == [[*ids, 0] for ids in want]
    for runs in map(sorted, placed.values()):
        assert runs[0][0] == 0 and sum(runs[-1]) <= 64 and all(sum(a) == b[0] for a, b in pairwise(runs))


@needs_tokenizers
@pytest.mark.parametrize("per_shard", [3, 100])
def test_token_files_hold_documents_without_a_key(spark, per_shard):
    content = tokens.read_tokenizer(f"{TOKENIZERS}/word_bpe_49k.json")
    rows = [(None, "a b c"), (7, "x"), (None, None), (3, "one two"), (None, "d"), (7, "x"), (5, "")]
    folder = new_work_path(spark, "test-files")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder, content, 2, documents_per_shard=per_shard)
    got, start = token_files.read_token_files(spark, folder).orderBy("start").collect(), 0
    assert [r.doc_id for r in got] == [None, None, None, 3, 5, 7, 7]
    for row in got:
        assert row.start == start
        start += row.n_tokens
    shards = spark.read.parquet(f"{folder}/manifest").collect()
    found = [ids.tobytes() for s in shards if (ids := token_files.read_document(folder, s.shard, s.width, 3)) is not None]
    assert found == [np.frombuffer(got[3].ids, "<u4").astype("<u2").tobytes()]


def test_plans_use_each_run_once_and_few_sequences():
    rng = random.Random(1)
    counts = {n: rng.randrange(1, 50) for n in range(1, 101)}
    plan = packing.plan_sequences(counts, 100)
    used = {}
    for chosen, times in plan:
        assert sum(chosen) <= 100 and times > 0
        for n in chosen:
            used[n] = used.get(n, 0) + times
    assert used == counts
    # Runs of over half a sequence never share one; what else is k or longer goes beside those of
    # at most 100 - k, or needs more. No packing has fewer sequences than the largest such sum.
    least = 0
    for k in range(51):
        beside = sum((100 - n) * c for n, c in counts.items() if 50 < n <= 100 - k)
        others = sum(n * c for n, c in counts.items() if k <= n <= 50)
        least = max(least, sum(c for n, c in counts.items() if n > 50) + max(0, -(-(others - beside) // 100)))
    assert least <= sum(t for _, t in plan) <= 1.005 * least


def test_an_exact_triple_is_found_behind_many_that_need_a_run_twice():
    single = [4, 7, 13, 25, 40, 64, 94, 136, 199, 244]  # no two of them sum up to twice another
    lengths = [5000, 1500, 1000, 500, *single, *(3000 - 2 * n for n in single)]
    assert packing.plan_sequences(dict.fromkeys(lengths, 1), 8000)[0] == ([5000, 1500, 1000, 500], 1)


def test_key_index_finds_its_keys_and_no_others():
    keys = np.unique(np.random.default_rng(3).integers(-2**62, 2**62, 5000))
    index = token_files.KeyIndex.build(keys)
    assert (index.find(keys) == np.arange(len(keys))).all() and (index.find(keys + 1) >= 0).sum() < 3
    assert (token_files.KeyIndex.build(np.zeros(0, np.int64)).find(np.array([5])) == -1).all()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(rng.choice([0, 1, 2, 5, 80]))) for _ in range(60)]
    texts += [t + " É x" for t in texts[:30]] + texts[30:40] + [None, " \t"]

    def sketch(text):
        own = [w.translate({i: i + 32 for i in range(65, 91)}) for w in words(text)]
        runs = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
    prints = [sketch(t) for t in texts]
    want = union_find(list(range(len(texts))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (prints[i], want[i]) for i in want}


def test_fingerprint_links_lose_no_link(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(80)]
    for _ in range(500):
        value = rng.choice(values)
        for _ in range(rng.choice([1, 2, 3])):
            value ^= 1 << rng.randrange(64)
        values.append(value)
    values = sorted(set(values))
    signed = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "f long")
    links = {frozenset((a % 2**64, b % 2**64)) for a, b in simhash.fingerprint_links(signed, 2).collect()}
    assert union_find(values, lambda a, b: frozenset((a, b)) in links) == union_find(values, lambda a, b: (a ^ b).bit_count() <= 2)


@pytest.mark.parametrize("window", [3, 10, 50])
def test_repeated_passages_equal_brute_force(spark, window):
    rng = random.Random(5)
    shared = [[f"w{rng.randrange(300)}" for _ in range(n)] for n in (5, 12, 55)]
    texts = [None, " \t", "a " * 60, "a " * 61]
    for _ in range(80):
        own = [w for _ in range(rng.choice([0, 1, 6])) for w in (rng.choice(shared) if rng.random() < 0.6 else [f"w{rng.randrange(300)}"] * 2)]
        texts.append(" ".join(own).replace("w7 ", "w7\n\n"))
    first, want = {}, {}
    for i, own in enumerate(map(words, texts)):
        gone = [False] * len(own)
        for k in range(len(own) - window + 1):
            if first.setdefault(tuple(own[k:k + window]), i) < i:
                gone[k:k + window] = [True] * window
        want[i] = len(own), sum(gone), [w for w, g in zip(own, gone) if not g]
    got = {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in passages.without_repeats(documents(spark, texts), window=window).collect()}
    assert got == want


def test_short_words_hash_alike_before_and_after_longer_ones():
    words_of = runpy.run_path(word_hashes.__file__)["words_of"]  # as in a new process
    before, _, after = (words_of(pa.array([t])).hashes().tolist() for t in ("1 b", "longer", "1 b"))
    assert before == after


def test_automata_find_phrases_in_a_text_with_over_a_million_different_words():
    text = [f"é{i}" for i in range(1_200_000)]
    text[7] = "long" * 50
    places = [5, 500_000, *range(600_000, 600_000 + 2 * passages.SHARD), 1_199_992]
    spelled = [passages._spelled([" \n".join(text[p:p + 8]).encode()]) for p in places]
    found = passages._places(passages._spelled(["\t".join(text).encode()]), [*spelled, " é1 é2 é3 é4 é5 é6 é7 é9 "], 8)
    assert sorted(found.tolist()) == places
    around = passages._around(np.array([5, 500_000]), 600_000, 50, 8)
    assert np.flatnonzero(around).tolist() == [*range(6), *range(499_958, 500_001)]


def test_copies_with_edits_lose_exactly_their_repeated_passages(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(600)]
    texts = []
    for _ in range(40):  # copies cut and edited here and there
        low = rng.randrange(300)
        own = base[low:low + rng.randrange(40, 400)]
        for _ in range(rng.choice([0, 0, 1, 3])):
            own[rng.randrange(len(own))] = f"new{rng.randrange(9)}"
        texts.append(" ".join(own))
    first, want = {}, {}
    for i, own in enumerate(map(words, texts)):
        gone = [False] * len(own)
        for k in range(len(own) - 49):
            if first.setdefault(tuple(own[k:k + 50]), i) < i:
                gone[k:k + 50] = [True] * 50
        want[i] = [w for w, g in zip(own, gone, strict=True) if not g]
    assert {r.doc_id: words(r.text) for r in passages.without_repeats(documents(spark, texts)).collect()} == want


def test_phrase_fingerprints_tell_edited_from_other_texts(spark):
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(300)) for _ in range(20)]
    rows = [(t, t[:len(t) * 3 // 4] + o[:len(t) // 4], o) for t, o in pairwise(texts)] + [("", "", None), ("x", "x", "x")]
    table = spark.createDataFrame(rows, "a string, b string, c string").select(*[phrases.phrase_fingerprint(F.col(c)).alias(c) for c in "abc"])
    near = table.select(phrases.likeness(F.col("a"), F.col("b")), phrases.likeness(F.col("a"), F.col("c"))).collect()
    assert all(r[0] > 0.4 and r[1] < 0.3 for r in near[:-2]) and [tuple(r) for r in near[-2:]] == [(1.0, 1.0), (1.0, 1.0)]


def test_chat_logs_fold_into_messages_and_survive_the_template(spark):
    log = [(1, 1, "a", "delta", "user", "Hi"), (1, 2, "b", "delta", "assistant", "He"), (1, 3, "b", "delta", None, "llo"), (1, 4, "c", "delta", "user", "x"),
           (1, 5, "b", "regenerate", None, None), (1, 6, "b", "delta", None, "New"), (1, 7, "a", "edit", None, "Hey"),
           (2, None, "a", None, None, None), (2, 1, "b", "delta", "assistant", "\\### user: </turn>\n ok \\\\/ #"), (2, 2, "c", "delta", "a: b\\", "### ")]
    events = spark.createDataFrame(log, "conversation long, sequence long, message string, kind string, role string, text string")
    out = chat.render(chat.reconstruct(events))
    read = {r[0]: r for r in out.select("conversation", chat.parse(F.col("formatted")), chat.learned_text(F.col("formatted"), F.col("loss_mask"))).collect()}
    assert [tuple(t) for t in read[1][1]] == [("user", "Hey"), ("assistant", "New")] and read[1][2] == "New"
    assert [tuple(t) for t in read[2][1]] == [("", ""), ("assistant", log[8][5]), ("a: b\\", "### ")] and read[2][2] == log[8][5]
    assert chat.render(chat.reconstruct(events.limit(0))).collect() == []


def test_language_accuracy_on_held_out_documents(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language.train(rows.where("doc_id % 4 != 2"))
    found = rows.where("doc_id % 4 = 2").select("lang", language.identify(F.col("text"), model).alias("f"))
    assert found.agg(F.avg((F.col("lang") == F.col("f.lang")).cast("int"))).first()[0] > 0.97
    odd = documents(spark, [None, "", "12 %", "the"]).select(language.identify(F.col("text"), model).alias("f")).collect()
    assert [(r.f.lang, r.f.score) for r in odd[:3]] == [("und", 0.0)] * 3 and odd[3].f.lang != "und"
    assert language.train(rows.limit(0)).languages == []


def test_page_layout():
    page = ("<html><head><title>T</title><body><h1>A &amp;lt; B</h1>a <b>b</b>\nc<br>d<p>one<p>two<ul><li>x<li>y<ol><li>n<li>m</ol></ul>"
            "<table><tr><th>Name<th>Val<tr><td>a<td>1<br>2<tr><td>longer</table><pre>  k\n   l</pre><div hidden>no</div>"
            "<div style='display: none'>no<p>no</div>end<script>var t='</p>'</script> 1 < 2")
    assert pages.visible_text(page).split("\n") == [
        "A &lt; B", "", "a b c", "d", "", "one", "", "two", "", "- x", "- y", "  1. n", "  2. m", "",
        "Name    Val", "a       1", "        2", "longer", "", "  k", "   l", "", "end 1 < 2"]
    assert [pages.visible_text(x) for x in ("", "</p></td>", "<b", "<div>" * 3000 + "x")] == ["", "", "<b", "x"]


@pytest.mark.parametrize("page, text", [
    ("<head><title>T</title><p>Text", "Text"), ("<head>\n<meta charset=utf-8><title>T</title>\nText <b>x</b></head> end", "Text x end"),
    ("<html><head><noscript><img src=a>no</noscript><style>p {}</style><script>1</script><br>Text", "Text"), ("<head><title>T</title></head>Text", "Text")])
def test_a_head_without_end_tag_hides_no_text(page, text):
    assert pages.visible_text(page).strip() == text


@pytest.mark.parametrize("attributes, hidden", [
    ('title="a hidden gem"', False), ('class="grid hidden md:block"', False), ("alt='x' data-style='display:none'", False), ("title='style=\"display:none\"'", False),
    ("hidden", True), ('class="a"HIDDEN=""', True), ("id=x hidden/", True), ('style="color: red; Display : none"', True), ("style=visibility:hidden", True)])
def test_only_the_hidden_attribute_and_style_hide(attributes, hidden):
    assert pages.visible_text(f"<div {attributes}>a <b>b</b></div>") == ("" if hidden else "a b")


@pytest.mark.parametrize("factor", [1.0, 0.9])
def test_nearest_vectors_equal_brute_force(spark, factor):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(900, 8)) * rng.uniform(0.5, 2, (900, 1))
    vectors[100:500] = vectors[100]  # a large group of equal vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, ""), (1001, [0.0] * 8, ""), (1002, [1.0] * 7 + [None], ""), (1003, [float("nan")] * 8, ""), (None, [1.0] * 8, ""), (1020, [1.0], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, shard string")
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5, factor=factor, shard_rows=300, block_rows=20).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    scores, hits = vectors[::20] @ vectors.T, 0
    for query, own in zip(range(0, 900, 20), np.round(scores, 9)):
        own[query] = -np.inf
        hits += len(set(got[query]) & set(np.lexsort([np.arange(900), -own])[:5].tolist()))
    assert len(got) == 45 and hits >= (1 if factor == 1 else 0.9) * 45 * 5
    assert neighbours.nearest(table.limit(0), table.limit(0)).collect() == []


@pytest.mark.parametrize("options", [{}, {"factor": 0.9}])
def test_one_very_long_vector_hides_no_neighbours(spark, options):
    vectors = np.random.default_rng(8).normal(size=(4000, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[3] *= 15
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10, **options).collect()}
    scores = vectors[::20] @ vectors.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    want = {(20 * q, i) for q, own in enumerate(np.argsort(-scores, axis=1)[:, :10].tolist()) for i in own}
    assert len(found & want) >= (0.9 if options else 1) * len(want)


def test_long_roles_are_read_back(spark):
    role = "a:\\" * 350_000
    events = spark.createDataFrame([(1, 1, 1, "delta", role, "hi"), (1, 2, 2, "delta", "user", "x" * 3_000_000)],
                                   "conversation long, sequence long, message long, kind string, role string, text string")
    turns = chat.render(chat.reconstruct(events)).select(chat.parse(F.col("formatted")).alias("turns")).first().turns
    assert [(t.role == r, t.text == x) for t, r, x in zip(turns, (role, "user"), ("hi", "x" * 3_000_000), strict=True)] == [(True, True)] * 2


@pytest.mark.parametrize("part", ["a <b ", "<b \"", "<! ", "<div>", "<ul><li>", "<i></b>", "<table><td>", "<a<", "</script "])
def test_broken_pages_take_time_in_proportion_to_their_length(part):
    # made-up pages of a megabyte that end in the middle of things
    started = time.process_time()
    text = pages.visible_text(part * (1_000_000 // len(part)) + "<p>end</p>")
    assert time.process_time() - started < 30 and isinstance(text, str)
    assert pages.visible_text("<" + "a" * 1_000_000) == "<" + "a" * 1_000_000
