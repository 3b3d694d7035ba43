"""Byte-level BPE encoding and decoding by splitting at forced boundaries.

If a byte pair does not occur in any vocabulary token, no merge can join it, so every encoding has a
token boundary between the two bytes. Texts are split at these positions and at the tokenizer's word
boundaries. The resulting fragments are independent, so each batch deduplicates them, encodes them
with vectorized operations and concatenates their tokens. Splitting also keeps fragments short in
text without spaces. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.bpe_vocabulary import Vocabulary
from tallyhouse.llm.bpe_words import find_special_token_spans, find_word_boundaries
from tallyhouse.llm.columns import named, unique_column_name

_NO_MERGE = np.iinfo(np.int32).max


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``token_ids`` to every row, including duplicates. Null or empty text yields no tokens.

    Special tokens are not inserted, but any that appear literally in the text map to their ids.
    No truncation or padding is applied.
    """
    ids = map_texts(lambda texts: encode_texts(texts, vocabulary), text, "array<int>")
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids") -> DataFrame:
    """Decode token ids, including special tokens, into a ``decoded`` text column.

    A null array yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return decode_ids(id_lists, vocabulary)

    return df.withColumn("decoded", decode_udf(coalesce(named(ids), array())))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in one pass, equivalent to `encode` then `decode`."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [ids, decode_ids(ids, vocabulary)], ["ids", "text"]
        )

    temp_col = unique_column_name(docs, "both")
    encoded = docs.withColumn(
        temp_col, map_texts(round_trip, text, "ids array<int>, text string")
    )
    output_cols = {"token_ids": col(temp_col)["ids"], "decoded": col(temp_col)["text"]}
    return encoded.withColumns(output_cols).drop(temp_col)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text as a list of token ids. Texts must be non-null."""
    fragments, text_offsets = split_fragments(texts, vocabulary)
    dict_encoded = fragments.dictionary_encode()
    tokens = _apply_merges(dict_encoded.dictionary, vocabulary).take(
        dict_encoded.indices
    )
    return pa.ListArray.from_arrays(tokens.offsets.take(text_offsets), tokens.values)


def decode_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to text. Lists must be non-null."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    data, token_offsets = _to_bytes_and_offsets(
        vocabulary.tokens.take(valid_ids).fill_null(b"")
    )
    list_offsets = id_lists.offsets.to_numpy()
    texts = _to_binary_array(
        data, token_offsets[list_offsets - list_offsets[0]]
    ).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def split_fragments(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all fragments in order, and each text's offsets into that array."""
    data, text_offsets = _to_bytes_and_offsets(texts)
    special_spans = find_special_token_spans(data, text_offsets, vocabulary.special_ids)
    segment_offsets = np.union1d(text_offsets, special_spans)
    is_boundary = find_word_boundaries(
        data, segment_offsets, vocabulary.character_classes
    )
    is_boundary[1:-1] |= vocabulary.forced_cuts[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    offsets = np.flatnonzero(is_boundary)
    return _to_binary_array(data, offsets), np.searchsorted(offsets, text_offsets)


def _apply_merges(fragments: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode the fragments, applying each unfinished one's lowest-rank merge per iteration."""
    tokens, frag_ids = _get_initial_tokens(fragments, vocabulary)
    ranks = _get_merge_ranks(tokens, frag_ids, np.arange(len(tokens)), vocabulary)
    finished = [(tokens[:0], frag_ids[:0])]
    while len(tokens):
        starts = np.flatnonzero(np.diff(frag_ids, prepend=np.int32(-1)))
        sizes = np.diff(starts, append=len(frag_ids))
        min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
        is_active = min_ranks != _NO_MERGE
        finished.append((tokens[~is_active], frag_ids[~is_active]))

        left_idx = _drop_overlapping_pairs(
            np.flatnonzero((ranks == min_ranks) & is_active)
        )
        tokens[left_idx] = vocabulary.merged_ids[ranks[left_idx]]
        ranks[left_idx] = -1
        is_active[left_idx + 1] = False
        tokens = tokens[is_active]
        frag_ids = frag_ids[is_active]
        ranks = ranks[is_active]
        merged_idx = np.flatnonzero(ranks < 0)
        stale_idx = np.concatenate([merged_idx, merged_idx[merged_idx > 0] - 1])
        ranks[stale_idx] = _get_merge_ranks(tokens, frag_ids, stale_idx, vocabulary)

    tokens, frag_ids = map(np.concatenate, zip(*finished))
    order = np.argsort(frag_ids, kind="stable")
    offsets = np.searchsorted(
        frag_ids[order], np.arange(len(fragments) + 1, dtype=np.int32)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), tokens[order])


def _get_initial_tokens(
    fragments: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return one token id per byte or special token, and the fragment index of each."""
    data, offsets = _to_bytes_and_offsets(fragments)
    tokens = vocabulary.byte_ids[data]
    frag_ids = np.repeat(np.arange(len(fragments), dtype=np.int32), np.diff(offsets))
    for special_token, token_id in vocabulary.special_ids.items():
        if (idx := fragments.index(special_token).as_py()) >= 0:
            tokens[offsets[idx] : offsets[idx + 1]] = -1
            tokens[offsets[idx]] = token_id
    return tokens[tokens >= 0], frag_ids[tokens >= 0]


def _get_merge_ranks(
    tokens: np.ndarray,
    frag_ids: np.ndarray,
    left_idx: np.ndarray,
    vocabulary: Vocabulary,
) -> np.ndarray:
    """Return the merge rank of each token at `left_idx` with the next token in its fragment."""
    right_idx = np.minimum(left_idx + 1, len(tokens) - 1)
    ranks = vocabulary.merge_ranks(tokens[left_idx], tokens[right_idx])
    can_merge = (
        (ranks >= 0)
        & (left_idx < right_idx)
        & (frag_ids[left_idx] == frag_ids[right_idx])
    )
    return np.where(can_merge, ranks, _NO_MERGE).astype(np.int32)


def _drop_overlapping_pairs(left_idx: np.ndarray) -> np.ndarray:
    """Resolve overlaps, as with a repeated character, by keeping alternate pairs from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(left_idx, prepend=-2) > 1, left_idx, 0)
    )
    return left_idx[(left_idx - run_starts) % 2 == 0]


def _to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values as a contiguous byte array, along with their offsets into it."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
