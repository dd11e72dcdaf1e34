"""A training corpus from raw documents, in four stages.

Each stage is a function of ``(spark, docs, tables_dir)``; its result is written as Parquet and is
the next stage's ``docs``. All but the last return the columns of the documents table, for the
documents that remain: those in a known language, one of each group of near copies, and their
text without the passages that an earlier document has. The last stage packs their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakstats.llm import language, passages, simhash
from peakstats.llm.queries import pack_documents
from peakstats.llm.storage import staged

# Texts of the learned languages score above 0.5; other scripts and noise near 0. The score of a short
# text can be lower by chance, by about one over the square root of its length.
LEAST_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that the documents are
    labelled with."""
    model = language.train(docs)
    least = F.lit(LEAST_SCORE) - 1 / F.sqrt(F.greatest(F.length("document.text"), F.lit(1)))
    found = docs.select(F.struct("*").alias("document"), language.identify(F.col("text"), model).alias("found"))
    return found.where((F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") > 0) & (F.col("found.score") >= least)).select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that repeat an id and its text are one document. An id with several texts stays, with
    all of them, if one of them has no near copy under a smaller id. Documents without an id stay."""
    groups = simhash.near_duplicates(docs, shingle=3, distance=2)
    ids = groups.groupBy("doc_id").agg(F.max("component_id").alias("component_id"), F.count("*").alias("n_rows"))
    # Only ids that go or stand in several rows: a small table, which the join needn't shuffle texts for.
    marked = staged(ids.where("component_id < doc_id or n_rows > 1"), "marked")
    single = docs.join(marked.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = marked.where("component_id = doc_id").select("doc_id")
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop passages of 50 words and more that a document with a smaller id has. A document of
    which nothing is left goes too; those without an id stay as they are."""
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    rest = passages.without_repeats(docs, keep=[c for c in docs.columns if c not in new])
    return rest.where("n_removed < n_words or n_removed = 0").select(*[new.get(c, F.col("row").getField(c).alias(c)) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of the remaining documents into sequences of 2,048."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), "corpus")
    return docs
