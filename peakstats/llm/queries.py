"""The corpus operators over whole tables, as functions of ``(spark, tables_dir)``.

``tables_dir`` holds ``documents.parquet``, ``pages.parquet``, ``embeddings.parquet`` and ``benchmark.parquet``. Vocabulary
files are read from ``tokenizers``, by default the folder that the environment variable
``TOKENIZER_DIR`` names. Where an operator makes long values (ids, texts), the query returns
digests of them, so that two runs or two systems can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakstats.llm import alignment, bpe, language, lexical, neighbours, packing, pages, passages, simhash, token_files, tokens, web_archive
from peakstats.llm.storage import staged
from peakstats.session import new_work_path

BYTE_RANKS, WORD_TOKENIZER = "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json"
BYTE_LEVEL_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
CAPACITY, PACKING_END, FILE_END = 2048, 0, 2


def _tokenizers(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document by byte-level BPE and decode the ids again."""
    ranks = bpe.read_ranks(f"{_tokenizers(tokenizers)}/{BYTE_RANKS}")
    ids = _documents(spark, tables_dir).select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_documents(spark, tables_dir), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2,048."""
    return pack_documents(_documents(spark, tables_dir), tokenizers)


def pack_documents(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``packed_documents`` for a table of documents."""
    tokenizer = tokens.read_tokenizer(f"{_tokenizers(tokenizers)}/{WORD_TOKENIZER}")
    pieces = packing.token_pieces(documents, tokenizer, capacity=CAPACITY, end_id=PACKING_END)
    stored = staged(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(stored, CAPACITY)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter of them, chosen by a checksum of the id,
    is held out from training, to measure accuracy on."""
    documents = _documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page, laid out in lines."""
    return spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", pages.extract(F.col("html")).alias("text"))


def stored_token_ids(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files, and describe what the files hold."""
    tokenizer = tokens.read_tokenizer(f"{_tokenizers(tokenizers)}/{WORD_TOKENIZER}")
    folder = new_work_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, tables_dir), folder, tokenizer, FILE_END)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop passages of 50 words and more that an earlier document has already."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return passages.without_repeats(_documents(spark, tables_dir)).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Align the ids that two tokenizers give every document."""
    folder = _tokenizers(tokenizers)
    with open(f"{folder}/{PIECE_TOKENIZER}", "rb") as file:
        pieces = file.read()
    found = alignment.align(_documents(spark, tables_dir), tokens.read_tokenizer(f"{folder}/{BYTE_LEVEL_TOKENIZER}"), pieces)
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every web page as a WARC record, and describe the records that the archive holds."""
    folder = new_work_path(spark, "web-archive")
    web_archive.write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return web_archive.read_archive(spark, folder).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"), "record_type", "refers_to")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their words."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = lexical.search(lexical.index(_documents(spark, tables_dir)), items, k=10, query_id="item_id")
    return found.withColumnRenamed("query_id", "item_id")
