"""Token ids of whole texts by a vocabulary file of the tokenizers library.

The library encodes each distinct word once; its files split texts at white space before
anything else, so a word's ids don't depend on its neighbours. Strings that look like special
tokens are ordinary text. Null texts count as empty.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np

from peakstats.llm.vocabulary import Vocabulary


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(2)
def vocabulary(content: str) -> Vocabulary:
    """The worker's vocabulary for the content of a tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel part
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True

    def encode(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        each = [e.ids for e in tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(each), np.uint32)
        return np.fromiter(map(len, each), np.int64, len(each)), flat

    known = Vocabulary(encode, fold=True)
    known.largest_id = tokenizer.get_vocab_size() - 1
    return known
