"""Each stage of the corpus pipeline on small tables with odd rows. All texts are made up."""

import os
import random

import pytest

import corpus_pipeline as pipeline

# The columns of documents, and some whose names the stages use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, row string, component_id int, windows string"
WORDS = "the river runs past old stone houses where people talk about weather and small boats carry bread to market".split()


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, None, len(t or ""), "f", "r", 7, None) for i, t, lang in rows], SCHEMA)


def prose(seed, n=200):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing"]) for _ in range(n))


def ids(rows):
    return sorted((r.doc_id for r in rows), key=lambda i: (i is not None, i))


def test_documents_of_known_languages_stay(spark):
    docs = table(spark, [(i, prose(i), "en") for i in range(8)] + [(8, None, "en"), (9, "", None), (10, "12 %", "en"), (11, "日本語のテキスト", None),
                                                                (12, prose(12), None), (None, prose(13), None), (0, prose(0), "en")])
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.schema == docs.schema
    assert ids(kept.collect()) == [None, 0, 0, *range(1, 8), 12]


def test_short_texts_of_known_languages_stay(spark):
    short = [(100 + i, " ".join(prose(i).split()[:3]), None) for i in range(300)]
    docs = table(spark, [(i, prose(i), "en") for i in range(40)] + short + [(999, "Это другой язык", None), (998, "xq zzkj wvvq", None)])
    kept = ids(pipeline.keep_known_languages(spark, docs, "").collect())
    assert kept == [*range(40), *range(100, 400)]


def test_one_of_each_group_of_near_copies_stays(spark):
    docs = table(spark, [(1, prose(1), "en"), (2, prose(1).upper(), "en"), (3, prose(3), None), (3, prose(3), None), (4, None, None), (5, "", None),
                         (6, prose(6), None), (6, prose(7), None), (None, prose(8), None)])
    kept = pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept.collect()) == [None, 1, 3, 4, 6, 6]


def test_repeated_passages_go_and_other_columns_stay(spark):
    shared = prose(20, 60)
    docs = table(spark, [(1, f"{shared} first", "en"), (2, f"second {shared} end", "en"), (3, shared, None), (4, None, None), (5, "x", None), (5, "x", None),
                         (None, shared, "en")])
    kept = pipeline.drop_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    rows = sorted(((r.doc_id or 0, r.text, r.lang, r.n_chars, r.row, r.component_id) for r in kept.collect()), key=str)
    assert rows == sorted([(0, shared, "en", len(shared), "r", 7), (1, f"{shared} first", "en", len(shared) + 6, "r", 7), (2, "second end", "en", 10, "r", 7),
                           (4, None, None, None, "r", 7), (5, "x", None, 1, "r", 7), (5, "x", None, 1, "r", 7)], key=str)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names the vocabulary files")
def test_packing_places_every_document_and_empty_tables_pass(spark):
    docs = table(spark, [(1, prose(1), "en"), (1, prose(1), "en"), (2, None, None), (None, "x", None)])
    placed = pipeline.pack_sequences(spark, docs, "").collect()
    assert ids(placed) == [None, 1, 1, 2] and len({(r.sequence_id, r.offset) for r in placed}) == 4
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").collect() == []
