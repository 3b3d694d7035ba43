"""Load a byte-level BPE tokenizer file into the lookup tables that tasks use for encoding."""

import json
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.bpe_words import character_classes

# Tokenizer files map these bytes to the same code points, and all others to U+0100 onwards.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_SPECIAL_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables, small enough (a few megabytes) to serialize with the tasks.

    Attributes:
        tokens: Token bytes, indexed by token id.
        byte_ids: The token id of each single byte.
        merge_pairs: The two input ids of each merge, packed into one integer, in rank order.
        merged_ids: The output token id of each merge.
        forced_cuts: Mask indexed by ``256 * first + second``; true if no token has that byte pair.
        special_ids: The ids of special tokens, which are matched literally before any other step.
        character_classes: The character class of each code point, used for pre-tokenization.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    merge_pairs: pd.Index
    merged_ids: np.ndarray
    forced_cuts: np.ndarray
    special_ids: dict[bytes, int]
    character_classes: np.ndarray

    def merge_ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or -1 if the pair has no merge."""
        return self.merge_pairs.get_indexer(_pack_pair_keys(left_ids, right_ids))


def load_vocabulary(path: str) -> Vocabulary:
    """Load a JSON file in the tokenizers library's format. Only the driver needs access to it.

    Raises:
        ValueError: The tokenizer is not plain byte-level BPE, so encoding would be incorrect.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = tokenizer["model"]["vocab"]
    pairs = [
        m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]
    ]
    merges = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
    ).reshape(-1, 3)
    if not _are_merges_ordered(merges):
        raise ValueError(
            f"{path} has a merge that makes a token after another has used it"
        )

    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES}
    char_to_byte.update(
        (chr(256 + offset), byte) for offset, byte in enumerate(remapped_bytes)
    )
    special_ids = {
        added["content"].encode(): added["id"] for added in tokenizer["added_tokens"]
    }
    special = {token_id: token for token, token_id in special_ids.items()}
    regular = {
        i: bytes(map(char_to_byte.get, tok))
        for tok, i in ids.items()
        if i not in special
    }
    forced_cuts = np.ones(256 * 256, bool)
    forced_cuts[
        [256 * a + b for token in regular.values() for a, b in pairwise(token)]
    ] = False
    tokens = regular | special
    return Vocabulary(
        tokens=pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary()),
        byte_ids=np.array(
            [ids[c] for c in sorted(char_to_byte, key=char_to_byte.get)], np.int32
        ),
        merge_pairs=pd.Index(_pack_pair_keys(merges[:, 0], merges[:, 1])),
        merged_ids=merges[:, 2],
        forced_cuts=forced_cuts,
        special_ids=special_ids,
        character_classes=character_classes(),
    )


def _pack_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    return (
        model.get("type", "BPE") == "BPE"
        and not any(map(model.get, _MODEL_OPTIONS))
        and not tokenizer["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            any(map(t.get, _SPECIAL_TOKEN_OPTIONS)) for t in tokenizer["added_tokens"]
        )
    )


def _are_merges_ordered(merges: np.ndarray) -> bool:
    """Check that a merge only enables later ones, so all its occurrences can be merged at once."""
    ranks = np.arange(len(merges))
    creation_ranks = np.full(merges.max(initial=0) + 1, -1)
    np.maximum.at(creation_ranks, merges[:, 2], ranks)
    return bool((creation_ranks[merges[:, :2]] < ranks[:, None]).all())
