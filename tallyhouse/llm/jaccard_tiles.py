"""Per-tile steps of the Jaccard join. A tile pairs two bounded blocks of texts, or one with itself.

Pairs exist only as in-memory arrays. Each tile emits at most one row per text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tallyhouse.llm.minhash import mix_bits, build_shingle_sets

SCREENED_SCHEMA = "node bigint, partners binary"
VERIFIED_SCHEMA = "node bigint, other bigint, links bigint"


def screen_candidates(
    tile: pa.Table, bands: int, checkpoints: Sequence[tuple[slice, int]]
) -> pa.Table:
    """Return the nodes with at least one candidate pair left after signature pruning.

    Pairs that match in a whole band are compared one signature chunk at a time. Each entry of
    `checkpoints` is a chunk and the cumulative matches a pair needs to pass it.
    ``partners`` is a bitmap over the returned rows, ordered by node. Each pair is recorded once.
    """
    tile = tile.sort_by("node")
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), "<u2")
    signatures = signatures.reshape(tile.num_rows, -1)
    left, right = _find_band_collisions(signatures, tile["block"].to_numpy(), bands)
    matches = np.zeros(len(left), np.uint16)
    for chunk, min_matches in checkpoints:
        for values in np.ascontiguousarray(signatures[:, chunk].T) if len(left) else ():
            matches += values.take(left) == values.take(right)
        keep_mask = matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]

    pairs = np.zeros((tile.num_rows, tile.num_rows), bool)
    pairs[left, right] = True
    has_pair = pairs.any(axis=0) | pairs.any(axis=1)
    partners = np.packbits(pairs[has_pair][:, has_pair], axis=1)
    return pa.table(
        {
            "node": tile["node"].filter(has_pair),
            "partners": pa.array([bits.tobytes() for bits in partners], pa.binary()),
        }
    )


def verify_candidates(tile: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    """Compute the exact Jaccard similarity of the screened pairs from their ``content``.

    Returns one row per node with a match at or above `threshold`. ``links`` is the sum of its
    matches' ``copies``, and ``other`` is the smallest node in its component within the tile.
    """
    tile = tile.sort_by("node")
    bits = np.frombuffer(b"".join(tile["partners"].to_pylist()), np.uint8)
    pairs = np.unpackbits(
        bits.reshape(tile.num_rows, -1), axis=1, count=tile.num_rows
    ).view(bool)
    _prune_dissimilar_pairs(
        pairs,
        build_shingle_sets(tile["content"].combine_chunks(), shingle_words),
        threshold,
    )

    left, right = np.nonzero(pairs)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.zeros(tile.num_rows, np.int64)
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    roots = nodes[_label_components(tile.num_rows, left, right)]
    return pa.table({"node": nodes, "other": roots, "links": links}).filter(links > 0)


def _find_band_collisions(
    signatures: np.ndarray, blocks: np.ndarray, bands: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that match in any band, across two blocks or within a one-block tile."""
    keys = np.zeros((bands, len(signatures)), np.uint64)
    for values in signatures.reshape(len(signatures), bands, -1).T:
        keys = mix_bits(keys + values)
    low_rows = np.flatnonzero(blocks == blocks.min())
    high_rows = np.flatnonzero(blocks == blocks.max())
    collisions = np.zeros((len(low_rows), len(high_rows)), bool)
    for low_keys, high_keys in zip(
        keys.take(low_rows, axis=1), keys.take(high_rows, axis=1)
    ):
        collisions |= low_keys[:, None] == high_keys
    rows, columns = np.nonzero(
        np.triu(collisions, 1) if len(low_rows) == len(blocks) else collisions
    )
    return low_rows[rows], high_rows[columns]


def _prune_dissimilar_pairs(
    pairs: np.ndarray, sets: list[np.ndarray], threshold: float
) -> None:
    """Clear the entries of `pairs` whose shingle sets have a Jaccard similarity below `threshold`.

    Each set is first replaced by its symmetric difference with the tile's majority shingles. This
    preserves pairwise differences and leaves few shingles per set in a large near-duplicate group.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    doc_freqs = np.bincount(np.concatenate(sets))
    majority_shingles = np.flatnonzero(2 * doc_freqs > len(sets))
    if len(majority_shingles):
        sets = [
            np.setxor1d(shingles, majority_shingles, assume_unique=True)
            for shingles in sets
        ]
    delta_sizes = np.array([len(shingles) for shingles in sets])
    in_current_set = np.zeros(len(doc_freqs), bool)
    for row in np.flatnonzero(pairs.any(axis=1)):
        partners = np.flatnonzero(pairs[row])
        in_current_set[sets[row]] = True
        hits = in_current_set[
            np.concatenate([sets[partner] for partner in partners.tolist()])
        ]
        in_current_set[sets[row]] = False
        overlaps = np.diff(
            np.append(0, hits.cumsum())[delta_sizes[partners].cumsum()], prepend=0
        )
        diff_sizes = delta_sizes[row] + delta_sizes[partners] - 2 * overlaps
        total_sizes = sizes[row] + sizes[partners]
        pairs[row, partners] = (total_sizes - diff_sizes) / (
            total_sizes + diff_sizes
        ) >= threshold


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        unmerged = labels[left] != labels[right]
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
    return labels
