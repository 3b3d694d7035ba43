"""Run array code over texts inside tasks, a few megabytes at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallyhouse.llm.columns import text_or_empty

# A task's working memory is a multiple of this or of its longest text, whichever is more.
SLICE_BYTES = 2 * 2**20


def sanitize_text(name: str) -> Column:
    """The text column as Python can read it: never null, with U+FFFD for bytes outside UTF-8."""
    return make_valid_utf8(text_or_empty(name))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], text: str, result_type: str
) -> Column:
    """The column that `kernel` computes from slices of the text column, one value per text."""

    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slice_by_bytes(texts):
                yield kernel(texts[part])

    return arrow_udf(over_slices, result_type)(sanitize_text(text))


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Runs of whole texts with about `SLICE_BYTES` each."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut a sequence of items into runs that exceed `limit` by less than their last item."""
    firsts = np.flatnonzero(
        np.diff(get_start_offsets(sizes) // limit, prepend=-1)
    ).tolist()
    return [slice(*ends) for ends in pairwise([*firsts, len(sizes)])]


def get_start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item begins if all are laid end to end."""
    return np.cumsum(sizes) - sizes


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lower-case the texts and split them at white space. A blank text is one empty word.

    Returns the distinct words, every word in order as its index among those, and the number of
    words of each text.
    """
    lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    words = lists.flatten().dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), lists.value_lengths().to_numpy()


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
