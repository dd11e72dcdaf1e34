"""Language identification with language-bitmask n-gram filters.

One Bloom filter per language holds the letter n-grams that are typical of it. The filters are
bit-sliced: each slot is a bitmask with one bit per language, so combining an n-gram's slots
answers for all languages at once. A text goes to the language whose filter knows most of its
n-grams, after taking out those that its fill alone would report.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakstats.llm.words import mix, text_slices

UNKNOWN = "und"
SLOTS, PROBES = 1 << 20, 3
_SPACED = np.arange(256, dtype=np.uint32)
_SPACED[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 4-byte grams of texts in lower case, with anything but letters as spaces, and the
    text of each. Grams without a letter and across texts are left out."""
    texts = pc.utf8_lower(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, np.uint8)[offsets[0]:offsets[-1]] if content else np.zeros(0, np.uint8)
    # A space on either side, so that a single short word has grams too.
    sizes = np.diff(offsets) + 4
    ends = np.cumsum(sizes)
    spaced = np.full(int(ends[-1]), 32, np.uint32)
    spaced[np.arange(len(data)) + np.repeat(4 * np.arange(len(texts)) + 2, np.diff(offsets))] = _SPACED[data]
    grams = spaced[:-3] | spaced[1:-2] << 8 | spaced[2:-1] << 16 | spaced[3:] << 24
    owner = np.repeat(np.arange(len(texts)), sizes)
    keep = (owner[:-3] == owner[3:]) & ((spaced[1:-2] != 32) | (spaced[2:-1] != 32))
    return grams[keep], owner[:-3][keep]


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    value = mix(grams.astype(np.uint64) + np.uint64(1))
    for probe in range(PROBES):
        yield (value >> np.uint64(20 * probe)) & np.uint64(SLOTS - 1)


@dataclass
class LanguageModel:
    """Languages in order of their bits, and the bitmask of each slot (64 languages a row)."""

    languages: list[str]
    masks: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language of each text and the share of its n-grams (0 to 1) that the language knows."""
        grams, owner = _grams(texts)
        total = np.bincount(owner, minlength=len(texts))
        known = [np.uint64(2**64 - 1)] * len(self.masks)
        for slots in _slots(grams):
            known = [k & row[slots] for k, row in zip(known, self.masks, strict=True)]
        shares = np.zeros((len(self.languages), len(texts)))
        for i in range(len(self.languages)):
            row, bit = divmod(i, 64)
            has = (known[row] >> np.uint64(bit)) & np.uint64(1)
            found = np.bincount(owner, weights=has, minlength=len(texts)) / np.maximum(total, 1)
            by_chance = (((self.masks[row] >> np.uint64(bit)) & np.uint64(1)).mean()) ** PROBES
            shares[i] = np.clip((found - by_chance) / max(1 - by_chance, 1e-9), 0, 1)
        letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = shares.argmax(axis=0)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), letters, strict=True)]
        return names, np.where(letters, shares.max(axis=0), 0.0)


def train(labelled: DataFrame, text: str = "text", language: str = "lang", texts_per_language: int = 1000,
          least_share: float = 0.01) -> LanguageModel:
    """Fit the filters to at most ``texts_per_language`` different texts of each language: those
    whose hash is smallest, so the choice doesn't depend on the order of rows.

    An n-gram belongs to a language if at least ``least_share`` of its texts hold it, and at
    least a third as many as of the language where it is most frequent. Null texts and
    languages are left out; without any labelled text every prediction is ``und``."""
    rows = labelled.select(F.col(text).alias("text"), F.col(language).cast("string").alias("lang")).dropna()
    # Where a language has many texts, only those with a small hash are ranked at all, and copies
    # once. The totals have one row per language.
    totals = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("total"))
    hashed = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)
    few = rows.join(F.broadcast(totals), "lang").where(hashed * F.col("total") < 2 * texts_per_language).select("lang", "text").distinct()
    order = Window.partitionBy("lang").orderBy(hashed, "text")
    hashed = few.select("lang", "text", F.row_number().over(order).alias("place"))
    sample = hashed.where(F.col("place") <= texts_per_language).select("lang", "text")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, codes = np.unique(batch.column("lang").to_pylist(), return_inverse=True)
            for first, texts in text_slices(batch.column("text"), 4 << 20):
                grams, owner = _grams(texts)
                pairs = np.unique(owner.astype(np.uint64) << np.uint64(32) | grams)
                of = codes[first + (pairs >> np.uint64(32)).astype(np.int64)].astype(np.uint64)
                keys, n = np.unique(of << np.uint64(32) | pairs & np.uint64(2**32 - 1), return_counts=True)
                lang = pa.array(names).take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
                gram = pa.array((keys & np.uint64(2**32 - 1)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([lang.cast(pa.string()), gram, pa.array(n)], names=["lang", "gram", "n"])

    sizes = sample.groupBy("lang").agg(F.count("*").alias("texts"))
    shares = (sample.mapInArrow(counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .join(F.broadcast(sizes), "lang").select("lang", "gram", (F.col("n") / F.col("texts")).alias("share")))
    typical = (shares.where(F.col("share") >= least_share)
               .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
               .where(F.col("share") * 3 >= F.col("most")).select("lang", "gram").toArrow())
    languages = sorted(set(typical.column("lang").to_pylist()))
    masks = np.zeros((max(1, -(-len(languages) // 64)), SLOTS), np.uint64)
    names, grams = np.array(typical.column("lang").to_pylist()), typical.column("gram").to_numpy()
    for i, name in enumerate(languages):
        for slots in _slots(grams[names == name]):
            masks[i // 64, slots] |= np.uint64(1 << i % 64)
    return LanguageModel(languages, masks)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for a text column, from whole texts. Null texts and those
    without a letter are ``und`` with score 0; ties go to the language that sorts first."""

    @F.arrow_udf("struct<lang string, score double>")
    def of(column: pa.Array) -> pa.Array:
        names, scores = [], [np.zeros(0)]
        for _, texts in text_slices(column):
            some, share = model.predict(texts)
            names += some
            scores.append(share)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

    return of(text)
