"""Tokenizer alignment, the web archive and ranked word search against brute force. All texts are
made up for the tests; they include empty, null, repeated and odd ones."""

import gzip
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from peakstats.llm import alignment, lexical, storage, tokens, web_archive
from peakstats.session import new_work_path

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD = ["", None, " ", "a\n\n  b\tc ", "x  \n y", "don't  we'll\r\n", "日本語 テキスト。", "a" * 5000, "é ́x ½", "\x00 a\x00b", "▁ is changed", "<|endoftext|> hi</s>",
       "\n", "𝒳 🎉🎉 ²³", "   lead", "the the " * 3000, "the cat, the dog. the end"]
CLASHING = "doc_id long, text string, a string, documents int, term string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], CLASHING)


def aligned_by_hand(text, first, second):
    """Ids of both tokenizers, links and groups of one text, token by token."""
    level = alignment._level_bytes()
    a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
    a_bytes = [bytes(map(level.__getitem__, first.id_to_token(i))) for i in a]
    pieces = [second.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
        return [], [], [], ""
    ends = [np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes)]
    links, groups, done = [], [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        at = ends[0].index(end), ends[1].index(end)
        links.append((a[at[0]], b[at[1]]))
        groups.append("|".join(",".join(map(str, side[low:high + 1])) for side, low, high in zip((a, b), done, at)))
        done = at[0] + 1, at[1] + 1
    return a, b, links, ";".join(groups)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names the vocabulary files")
def test_alignment_equals_token_by_token_comparison(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    content = tokens.read_tokenizer(f"{TOKENIZERS}/byte_bpe_50k.json")
    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as file:
        pieces = file.read()
    first, second = Tokenizer.from_str(content), SentencePieceProcessor(model_proto=pieces)
    first.encode_special_tokens = True
    want = [aligned_by_hand(t or "", first, second) for t in ODD]
    counts = Counter(link for _, _, links, _ in want for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    rows = alignment.align(documents(spark, ODD), content, pieces).orderBy("doc_id").collect()
    for row, (a, b, links, groups) in zip(rows, want, strict=True):
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups) == (len(a), len(b), len(links), len(links), groups)
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links) and row.count_sum == sum(counts[link] for link in links)
    assert rows[ODD.index("▁ is changed")].n_a == 0  # the model reads that character as a space
    assert alignment.align(documents(spark, []), content, pieces).collect() == []


def test_archive_keeps_payloads_once_and_gives_every_record_back(spark):
    long, other = "<p>é</p>" * 200, "x" * 1000
    pages = [(1, "u1", long), (2, "u2\r\nWARC-Type: forged", long), (3, None, long), (4, "u4", "short"), (5, "u5", "short"), (6, "u6", None), (7, "u7", ""),
             (8, "u8", other), (8, "u8", other), (9, "u9", other[:999]), (10, "u10", other[:999]), (None, "none", long), (None, "none", "y" * 2000), (-3, "minus", other)]
    table = spark.createDataFrame([(*p, "z", 1) for p in pages], "page_id long, url string, html string, digest string, kept int")
    folder = new_work_path(spark, "test-archive")
    web_archive.write_archive(table, folder)
    stored = [bytes(r.payload) for r in spark.read.parquet(f"{folder}/payloads").collect()]
    assert sorted(stored) == sorted({(html or "").encode() for _, _, html in pages})
    rows = web_archive.record_bytes(web_archive.read_archive(spark, folder)).collect()
    payloads = Counter((r.page_id, bytes(r.payload)) for r in rows)
    assert payloads == Counter((i, (html or "").encode()) for i, _, html in pages)
    kinds = {(r.page_id, len(r.payload)): (r.record_type, r.refers_to) for r in rows}
    assert [kinds[i, 1800] for i in (1, 2, 3, None)] == [("revisit", 3), ("revisit", 3), ("response", None), ("revisit", 3)]
    assert kinds[-3, 1000] == ("revisit", 8) and kinds[8, 1000] == kinds[None, 2000] == ("response", None)
    assert all(kind == ("response", None) for (_, size), kind in kinds.items() if size < 1000)
    for r in rows:  # the lengths in the headers fit what follows them
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"\r\nContent-Length: (\d+)", head)[1]) == len(rest) - 4
        assert hashlib.sha256(r.payload).hexdigest().encode() in head
    empty = new_work_path(spark, "test-archive")
    web_archive.write_archive(table.limit(0), empty)
    assert web_archive.read_archive(spark, empty).collect() == []


def test_a_damaged_payload_is_noticed(spark):
    folder = new_work_path(spark, "test-archive")
    web_archive.write_archive(spark.createDataFrame([(1, "u", "a")], "page_id long, url string, html string"), folder)
    payloads = spark.read.parquet(f"{folder}/payloads").collect()
    spark.createDataFrame([(payloads[0].digest, bytearray(b"b"))], "digest string, payload binary").write.mode("overwrite").parquet(f"{folder}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_archive(spark, folder).collect()


def test_archive_files_are_ordinary_warc_files(spark, tmp_path):
    pages = [(i, f"u{i}", f"<p>{i % 3}</p>" * 300) for i in range(20)]
    folder = new_work_path(spark, "test-archive")
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    web_archive.write_warc_files(web_archive.read_archive(spark, folder), str(tmp_path / "files"))
    content = b"".join(gzip.decompress(p.read_bytes()) for p in sorted((tmp_path / "files").glob("*.warc.gz")))
    assert content.count(b"WARC/1.1\r\n") == 20 and content.count(b"WARC-Type: revisit\r\n") == 17
    back = web_archive.read_warc_files(spark, str(tmp_path / "files")).collect()
    assert Counter((r.url, r.record_type, bytes(r.payload)) for r in back) == Counter(
        (u, "response" if i > 16 else "revisit", t.encode() if i > 16 else b"") for i, u, t in pages)


def ranked_by_hand(texts, query, k):
    fold = str.maketrans(lexical.UPPER, lexical.LOWER)
    held = [Counter(re.findall(lexical.TERM, (t or "").translate(fold))) for t in texts]
    n, total = sum(map(bool, held)), sum(sum(h.values()) for h in held)
    scores = []
    for i, h in enumerate(held):
        m, score = 25 + (75 * sum(h.values()) * n // total if total else 0), 0
        for term in re.findall(lexical.TERM, (query or "").translate(fold)):
            df = sum(term in other for other in held)
            score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1_000_000_000 * h[term] // (1000 * h[term] + 8 * m)) if h[term] else 0
        if score:
            scores.append((-score, i))
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("per_shard", [7, 8192])
def test_search_equals_scoring_every_document(spark, monkeypatch, per_shard):
    monkeypatch.setattr(lexical, "SHARD_DOCUMENTS", per_shard)
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)] + ["Ünï", "É", "x-y", "A1", "日本"]
    texts = [*ODD, *(" ".join(rng.choices(vocabulary, k=rng.randrange(1, 60))) for _ in range(150))]
    texts += [texts[30]] * 40  # ties
    queries = [(0, texts[30]), (1, texts[40] + " " + texts[41]), (1, "w1 w1 W2"), (2, "nowhere"), (3, None), (4, ""), (None, "日本 é É"), (5, " ".join(texts[50:60]))]
    table = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, term int")
    got = lexical.search(lexical.index(documents(spark, texts).repartition(3)), table, k=6, query_id="item_id").collect()
    want = Counter((one, *row) for one, query in queries for row in ranked_by_hand(texts, query, 6))
    assert Counter(map(tuple, got)) == want
    assert lexical.search(lexical.index(documents(spark, [])), table, query_id="item_id").collect() == []
    assert lexical.search(lexical.index(documents(spark, ODD)), table.limit(0), query_id="item_id").collect() == []


def test_best_first_search_leaves_most_documents_unscored():
    rng = np.random.default_rng(5)
    lists = [np.sort(rng.choice(4000, 1500, replace=False)) for _ in range(3)]
    impacts = [(rng.pareto(1.5, 1500) * 1000).astype(np.int64) + 1 for _ in range(3)]
    shard, looked = lexical.ShardLists(np.arange(4000), lists, impacts), []
    greatest = shard.greatest
    shard.greatest = lambda left, right: looked.append(left.shape[1]) or greatest(left, right)
    found, scores = shard.best(np.arange(3), np.ones(3, np.int64), 10, 1)
    all_scores = np.zeros(4000, np.int64)
    for own, impact in zip(lists, impacts):
        all_scores[own] += impact
    order = np.lexsort((np.arange(4000), -all_scores))[:10]
    assert found.tolist() == order.tolist() and scores.tolist() == all_scores[order].tolist()
    assert sum(looked) / 2 < 1000


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names the vocabulary files")
def test_staged_ids_come_in_small_groups(spark, tmp_path, monkeypatch):
    # Made-up texts, long enough for several groups.
    monkeypatch.setattr(storage, "new_work_path", lambda spark, purpose: str(tmp_path / purpose))
    words = F.expr("transform(sequence(1, 900), i -> substr(sha2(concat(id, ' ', i), 256), 1, 3))")
    texts = spark.range(1500).repartition(1).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    content = tokens.read_tokenizer(f"{TOKENIZERS}/byte_bpe_50k.json")
    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as file:
        pieces = file.read()
    assert alignment.align(texts, content, pieces).where("n_a > 900").count() == 1500
    for file in (tmp_path / "both-ids").glob("*.parquet"):
        found = pq.ParquetFile(file).metadata
        assert max(found.row_group(i).total_byte_size for i in range(found.num_row_groups)) < 16 << 20
