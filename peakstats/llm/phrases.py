"""Fingerprints from Lempel-Ziv phrases, for similarity as a compressor would see it.

A text is parsed as in LZ78: the next phrase is the longest one already in the text's dictionary
plus one more symbol, and joins the dictionary. Texts that share long stretches share phrases
that neither would build alone. The fingerprint keeps, for each of 128 bins of phrase hashes, a
byte of the smallest hash; the share of equal bytes estimates how much of two dictionaries agrees.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from peakstats.llm.words import mix, text_slices, words_of

BINS = 128
# Symbols are runs of up to four characters inside words: long enough for phrases to be telling,
# short enough for a text of a few words, or one without spaces, to have several.
_SYMBOLS = re.compile(r"\S{1,4}")


def lz_phrases(text: str) -> set[str]:
    """The dictionary that LZ78 builds for a text."""
    phrases: set[str] = set()
    add, phrase = phrases.add, ""
    for symbol in _SYMBOLS.findall(text):
        phrase += symbol
        if phrase not in phrases:
            add(phrase)
            phrase = ""
    if phrase:
        add(phrase + "\x00")  # the text ended inside a known phrase
    return phrases


def _signatures(texts: pa.Array) -> np.ndarray:
    """One row of ``BINS`` bytes per text; 0: no phrase fell into the bin."""
    joined = pa.array([" ".join(lz_phrases(t)) for t in texts.to_pylist()], pa.large_string())
    words = words_of(joined)
    hashes = mix(words.hashes())
    cell = words.owner() * BINS + (hashes >> np.uint64(57)).astype(np.int64)
    least = np.full(len(texts) * BINS, 2**64 - 1, np.uint64)
    np.minimum.at(least, cell, hashes)
    filled = np.zeros(len(least), bool)
    filled[cell] = True
    result = np.where(filled, 1 + mix(least) % np.uint64(255), 0).astype(np.uint8)
    return result.reshape(-1, BINS)


def phrase_fingerprint(text: Column) -> Column:
    """Fingerprint (binary, 128 bytes) of a text column. Whole texts are parsed; equal texts have
    equal fingerprints, and null texts and those of white space alone have 128 zero bytes."""

    @F.arrow_udf("binary")
    def of(column: pa.Array) -> pa.Array:
        rows = [row.tobytes() for _, texts in text_slices(column) for row in _signatures(texts)]
        return pa.array(rows, pa.binary())

    return of(text)


def shares_in_common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated share (0 to 1) of phrases in common, for fingerprints as rows of bytes; 1 for two
    without phrases."""
    filled = (one | other) > 0
    equal, total = ((one == other) & filled).sum(axis=1), filled.sum(axis=1)
    # One in 255 different phrases gets the same byte.
    return np.where(total > 0, np.clip((equal / np.maximum(total, 1) - 1 / 255) / (1 - 1 / 255), 0, 1), 1.0)


def likeness(one: Column, other: Column) -> Column:
    """``shares_in_common`` of two fingerprint columns; null if either is null."""

    @F.arrow_udf("double")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        known = pc.and_(left.is_valid(), right.is_valid())
        a, b = (np.frombuffer(b"".join(x.filter(known).to_pylist()), np.uint8).reshape(-1, BINS) for x in (left, right))
        known = known.to_numpy(zero_copy_only=False)
        out = np.zeros(len(left))
        out[known] = shares_in_common(a, b)
        return pa.array(out, mask=~known)

    return of(one, other)
