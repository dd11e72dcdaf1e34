"""Removal of passages that repeat across documents.

Of a passage that several documents share, the document with the smallest id keeps it. Passages
count from ``window`` consecutive words on. The work follows the repeated text, not all pairs:

1. Every window names one short phrase inside it, that with the smallest hash. Equal windows name
   equal phrases, so a window can only repeat if its phrase was named by two documents. Where the
   surroundings of a phrase, as far as any window around it reaches, also stand in an earlier
   document, all windows there repeat: this settles copies with one row for some twenty words.
2. The words of all other recurring phrases go to the documents that named them. Each slice of
   documents compiles its phrases into Aho-Corasick automata, a bounded number in each, and streams
   its texts through them to find every place. The windows around are confirmed by counting equal ones.
3. Confirmed windows go back to the documents that hold them later than others, which drop the
   words under them.

A frequent phrase or window is pre-aggregated before each shuffle, so it never gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from peakstats.llm.storage import staged
from peakstats.llm.words import Words, mix, run_hashes, span_hashes, text_slices, words_of

PHRASE = 8  # words of the phrase that a window names
SHARD = 1 << 14  # phrases of one automaton
LONG = 64  # bytes of a word that a phrase spells out


def _whole(words: Words, length: int) -> np.ndarray:
    """For each place whether a run of that many words stays inside its text."""
    owner = words.owner()
    return owner[:max(0, len(owner) - length + 1)] == owner[length - 1:]


def _named(phrases: np.ndarray, whole: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """Places of the phrases that windows name: the first smallest hash inside each window."""
    inside = window - phrase + 1
    places = [np.zeros(0, np.int64)]
    for low in range(0, len(whole), 1 << 16):
        seen = sliding_window_view(phrases[low:low + (1 << 16) + inside - 1], inside)
        named = seen.argmin(axis=1) + np.arange(low, low + len(seen))
        places.append(np.unique(named[whole[low:low + len(seen)]]))
    return np.unique(np.concatenate(places))


def _surroundings(words: Words, hashes: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """For each place a hash of all that windows around a phrase there can see of their text."""
    owner, at = words.owner(), np.arange(len(hashes))
    first = np.maximum(words.bounds[owner], at - (window - phrase))
    last = np.minimum(words.bounds[owner + 1], at + window)
    reach = (at - first).astype(np.uint64) * np.uint64(1 << 32) + (last - at).astype(np.uint64)
    return mix(span_hashes(hashes, first, last) ^ mix(reach))


def _spelled(texts: Iterable[bytes]) -> str:
    """The words of some texts with a space around each. Very long words stand as a digest."""
    words = [word for text in texts for word in text.split()]  # bytes split at ASCII white space
    if words and max(map(len, words)) > LONG:
        words = [w if len(w) <= LONG else hashlib.blake2b(w, digest_size=16).hexdigest().encode() for w in words]
    return b" ".join([b"", *words, b""]).decode()


def _places(spelled: str, phrases: Sequence[str], phrase: int) -> np.ndarray:
    """Where the phrases stand in a text, both as ``_spelled``: the number of their first word."""
    spaces = np.flatnonzero(np.frombuffer(spelled.encode("utf-32-le"), "<u4") == 0x20)
    found = [np.zeros(0, np.int64)]
    for low in range(0, len(phrases), SHARD):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for words in phrases[low:low + SHARD]:
            automaton.add_word(words)
        automaton.make_automaton()
        ends = np.fromiter((end for end, _ in automaton.iter(spelled)), np.int64)
        found.append(np.searchsorted(spaces, ends) - phrase)
    return np.concatenate(found)


def _around(places: np.ndarray, count: int, window: int, phrase: int) -> np.ndarray:
    """Which of ``count`` places begin a window that holds a phrase at one of ``places``."""
    begins = np.zeros(count + 1, np.int64)
    np.add.at(begins, np.clip(places - (window - phrase), 0, count), 1)
    np.add.at(begins, np.minimum(places + 1, count), -1)
    return np.cumsum(begins)[:count] > 0


def _rows(batch: pa.RecordBatch, window: int) -> Iterator[tuple[int, pa.Array, Words, np.ndarray, np.ndarray]]:
    for first, texts in text_slices(batch.column("text")):
        words = words_of(texts)
        yield first, texts, words, words.hashes(), _whole(words, window)


def _lists(batch: pa.RecordBatch, name: str, first: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of the lists of some rows."""
    lists = batch.column(name).slice(first, count)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(count), sizes), lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _told(lists: tuple[np.ndarray, np.ndarray], owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The places whose value stands in the list of their own text."""
    places = np.flatnonzero(np.isin(values, lists[1]))
    told = set(zip(lists[0].tolist(), lists[1].tolist(), strict=True))
    return places[np.fromiter((pair in told for pair in zip(owner[places].tolist(), values[places].tolist(), strict=True)), bool, len(places))]


def without_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 50,
                    keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` of every document.

    Words are those between ASCII white space. A word goes if a window of ``window`` consecutive
    words of the text covers it, and the same words also stand in a document with a smaller id.
    Windows are judged on the input, not on what is left. The text keeps its white space between
    remaining words; where nothing goes it is unchanged. Null texts have no words and stay null.
    Rows that share an id count as one document; those with a null id are left as they are.
    Columns named in ``keep`` come along unchanged, in a struct ``row``."""
    phrase = min(PHRASE, window)
    kept_columns = [F.struct(*keep).alias("row")] if keep else []
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *kept_columns)
    known = rows.where(F.col("doc_id").isNotNull()).select("doc_id", "text")

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts, words, hashes, whole in _rows(batch, window):
                runs = run_hashes(hashes, phrase)
                places = _named(runs, whole, window, phrase)
                around = _surroundings(words, hashes, window, phrase)
                _, distinct = np.unique(around[places] ^ mix(words.owner()[places].astype(np.uint64)), return_index=True)
                places = places[distinct]
                content = words.data.tobytes()
                spelled = [_spelled([content[a:b]]) for a, b in zip(words.starts[places].tolist(), words.ends[places + phrase - 1].tolist(), strict=True)]
                ids = batch.column("doc_id").take(pa.array(first + words.owner()[places]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(runs[places].view(np.int64)), pa.array(around[places].view(np.int64)),
                                                  pa.array(spelled, pa.string())], names=["doc_id", "phrase", "around", "words"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    named = staged(known.mapInArrow(phrases, f"doc_id {id_type}, phrase long, around long, words string"), "phrases")
    shared = named.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    recurring = staged(named.join(shared.select("phrase"), "phrase").drop("phrase"), "recurring")
    earliest = (recurring.groupBy("around").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                .where("first_id < last_id").select("around", "first_id"))
    copied = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    by_document = staged(recurring.join(earliest, "around", "left").groupBy("doc_id")
                         .agg(F.collect_set(F.when(~copied, F.col("words"))).alias("repeated"),
                              F.collect_set(F.when(copied, F.col("around"))).alias("copied")), "places")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts, words, hashes, whole in _rows(batch, window):
                repeated = pc.unique(batch.column("repeated").slice(first, len(texts)).flatten()).to_pylist()
                places = _places(_spelled(t.as_py().encode() for t in texts), repeated, phrase)
                settled = _told(_lists(batch, "copied", first, len(texts)), words.owner(), _surroundings(words, hashes, window, phrase))
                open_ = _around(places, len(whole), window, phrase) & ~_around(settled, len(whole), window, phrase)
                places = np.flatnonzero(open_ & whole)
                pairs = np.unique(np.stack([words.owner()[places].astype(np.uint64), run_hashes(hashes, window)[places]]), axis=1)
                ids = batch.column("doc_id").take(pa.array(first + pairs[0].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(pairs[1].view(np.int64))], names=["doc_id", "window"])

    candidates = staged(known.join(by_document.where(F.size("repeated") > 0), "doc_id").mapInArrow(windows, f"doc_id {id_type}, window long"), "windows")
    confirmed = (candidates.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                 .where("first_id < last_id").select("window", "first_id"))
    later = (candidates.join(confirmed, "window").where(F.col("doc_id") > F.col("first_id"))
             .groupBy("doc_id").agg(F.collect_set("window").alias("windows"))
             .join(by_document.where(F.size("copied") > 0).select("doc_id", "copied"), "doc_id", "full"))

    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts, words, hashes, whole in _rows(batch, window):
                counts, covered = np.diff(words.bounds), np.zeros(len(hashes) + window, np.int32)
                repeated, copied = (_lists(batch, c, first, len(texts)) for c in ("windows", "copied"))
                if len(repeated[1]) or len(copied[1]):
                    # Only what the window's own document was told to drop.
                    again = _around(_told(copied, words.owner(), _surroundings(words, hashes, window, phrase)), len(whole), window, phrase)
                    again[_told(repeated, words.owner(), run_hashes(hashes, window))] = True
                    places = np.flatnonzero(again & whole)
                    np.add.at(covered, places, 1)
                    np.add.at(covered, places + window, -1)
                gone = np.cumsum(covered)[:len(hashes)] > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
                kept = batch.column("text").slice(first, len(texts)).to_pylist()
                for row in np.flatnonzero(removed).tolist():
                    low, high = words.bounds[row], words.bounds[row + 1]
                    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone[low:high], [True]])))
                    starts = np.append(words.starts[low:high], words.texts[row + 1])
                    kept[row] = b"".join(words.data[starts[a]:starts[b]].tobytes()
                                         for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
                along = [batch.column(c).slice(first, len(texts)) for c in ("doc_id", *(["row"] if keep else []))]
                yield pa.RecordBatch.from_arrays([along[0], pa.array(counts), pa.array(removed), pa.array(kept, pa.string()), *along[1:]],
                                                 names=result.names)

    result = StructType([rows.schema["doc_id"], StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("text", StringType()), *rows.schema.fields[2:]])
    return rows.join(later, "doc_id", "left").mapInArrow(remaining, result)
