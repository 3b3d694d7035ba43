"""Byte-level BPE pre-tokenization: split text at special tokens and word boundaries.

A word is an English contraction, or a run of letters, digits, other symbols or whitespace.
The last space before a word belongs to that word.
"""

import re
import sys
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _SPACE: r"\s+"}

# Contraction suffixes, without the apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_classes() -> np.ndarray:
    """Return the character class of every code point.

    Uses the tokenizers library, because its Unicode version may differ from Python's.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        runs = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(all_chars)
        for _, (start, end) in runs:
            classes[start:end] = char_class
    return classes


def find_special_token_spans(
    data: np.ndarray, text_offsets: np.ndarray, tokens: Collection[bytes]
) -> np.ndarray:
    """Return the (start, end) of each special token, matching leftmost-longest within each text."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    )
    text_ranges = pairwise(text_offsets.tolist()) if tokens else ()
    spans = [
        m.span() for bounds in text_ranges for m in pattern.finditer(data.data, *bounds)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def find_word_boundaries(
    data: np.ndarray, splits: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return a word boundary mask over the byte offsets of UTF-8 `data`, including its end.

    `splits` are offsets that no word or lookahead may cross. They must include 0 and the end.
    """
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    code_points = np.frombuffer(
        (str(data.data, "utf-8") + "\0").encode("utf-32-le"), "<u4"
    )
    classes = class_table[code_points]
    is_split = np.zeros(len(code_points), bool)
    is_split[np.searchsorted(offsets, splits)] = True

    is_word_start = is_split.copy()
    is_word_start[1:] |= classes[1:] != classes[:-1]
    precedes_word = (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_split[1:]
    is_word_start[:-1] |= precedes_word
    is_word_start[1:] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, start=1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~is_split[matches + i]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[offsets[is_word_start]] = True
    return boundaries
