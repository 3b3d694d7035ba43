"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

1. Identical texts are deduplicated into one node with a MinHash signature.
2. Nodes that match in an LSH band share a bucket and become candidates. They are sorted by their
   largest bucket and partitioned into blocks of bounded size, so a small group fits in one block
   and a huge one spans many. Two blocks that share a bucket form a tile, the unit of work.
3. Each tile compares its candidates' signatures chunk by chunk, and prunes a pair once its
   posterior probability of reaching the threshold is below a tolerance (Satuluri and
   Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search", VLDB 2012).
4. Texts are fetched only for the remaining pairs, to compute their exact similarity.

Buckets are never capped and pairs are never materialized as rows: tiles emit link counts and a
spanning forest. Counting the links within a group of distinct but similar texts is still
quadratic, but the work is distributed across the group's tiles.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)

from tallyhouse.llm import jaccard_tiles
from tallyhouse.llm.batches import map_texts, sanitize_text
from tallyhouse.llm.columns import named, unique_column_name, text_or_empty
from tallyhouse.llm.contents import digest_of, with_contents
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.minhash import min_required_matches, compute_minhashes
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import fits_broadcast, lookup_join
from tallyhouse.operators.numbering import add_prefix_sum
from tallyhouse.storage.scratch import materialize

# Number of signature values compared between checks of the posterior.
_SIGNATURE_CHUNK_SIZE = 32

# A text counts toward block capacity by its number of shingles, with this as the minimum.
_SHINGLES_PER_ROW = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and search settings for near-duplicate detection.

    There are no false positives. With the defaults, the false negative rate is about 5 in a million
    for pairs exactly at the threshold, and far lower for more similar pairs.

    Attributes:
        shingle_words: Words per shingle. Words are lowercased and split on whitespace. A shorter
            text, including an empty one, is a single shingle.
        threshold: Minimum Jaccard similarity for two texts to be linked.
        bands, band_values: Number of LSH bands, and of MinHash values per band.
        tolerance: A pair is pruned once its probability of reaching the threshold is below this.
        block_rows: Maximum texts per block. Bounds task memory without affecting results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6
    block_rows: int = 1024

    @property
    def signature_values(self) -> int:
        return self.bands * self.band_values

    def checkpoints(self) -> list[tuple[slice, int]]:
        """Return each signature chunk with the cumulative matches a pair needs to pass it."""
        chunks = [
            slice(start, min(start + _SIGNATURE_CHUNK_SIZE, self.signature_values))
            for start in range(0, self.signature_values, _SIGNATURE_CHUNK_SIZE)
        ]
        return [
            (c, min_required_matches(c.stop, self.threshold, self.tolerance))
            for c in chunks
        ]


def find_near_duplicate_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning `key`, ``class_id`` and ``n_links`` for each input row.

    ``n_links`` counts the other rows similar to this one, including exact duplicates and repeated
    rows. A cluster is a connected component of the similarity graph. ``class_id`` is its maximum
    id, and is null only if all its ids are. Null, empty and blank texts all match each other.
    """
    row_digests, nodes, clusters = _link_similar_texts(docs, config, key, text)
    assignments = (
        nodes.join(clusters, "node", "left")
        .select(
            "digest",
            coalesce("leader.id", "id").alias("class_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    return lookup_join(row_digests, materialize(assignments), ["digest"]).select(
        col("id").alias(key),
        coalesce("class_id", "id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unchanged row per `find_near_duplicate_clusters` cluster: the one with the max id."""
    _, nodes, clusters = _link_similar_texts(docs, config, key, text)
    if not nodes.filter("copies > 1").isEmpty():
        docs = drop_exact_duplicates(docs, key, text)
    digest_col = unique_column_name(docs, "beaten")
    duplicates = clusters.filter(col("node") != col("leader.node")).join(nodes, "node")
    duplicates = materialize(duplicates.select(col("digest").alias(digest_col)))
    if fits_broadcast(duplicates):
        duplicates = broadcast(duplicates)
    return docs.join(
        duplicates, digest_of(text_or_empty(text)) == col(digest_col), "left_anti"
    )


def _link_similar_texts(
    docs: DataFrame, config: SimilarityConfig, key: str, text: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row digests, a node per distinct text, and linked nodes' ``links`` and ``leader``."""
    sketches = materialize(_compute_signatures(docs, config, key, text))
    nodes = materialize(
        sketches.groupBy("digest", "signature", "weight")
        .agg(F.max("id").alias("id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    checkpoints = config.checkpoints()
    screened = _apply_per_tile(
        _assign_tiles(nodes, config).join(nodes.select("node", "signature"), "node"),
        lambda tile: jaccard_tiles.screen_candidates(tile, config.bands, checkpoints),
        jaccard_tiles.SCREENED_SCHEMA,
    )
    candidates = materialize(
        screened.join(nodes.select("node", "digest", "copies"), "node")
    )
    verified = _apply_per_tile(
        with_contents(candidates, docs, text).withColumn(
            "content", sanitize_text("content")
        ),
        lambda tile: jaccard_tiles.verify_candidates(
            tile, config.shingle_words, config.threshold
        ),
        jaccard_tiles.VERIFIED_SCHEMA,
    )
    return sketches.select("id", "digest"), nodes, _assign_clusters(verified, nodes)


def _compute_signatures(
    docs: DataFrame, config: SimilarityConfig, key: str, text: str
) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        minhashes, shingle_counts = compute_minhashes(
            texts, config.shingle_words, config.signature_values
        )
        # 16 bits per value are enough: a hash collision can keep an extra pair but never drop one.
        signatures = pa.array(
            [row.tobytes() for row in minhashes.astype("<u2")], pa.binary()
        )
        weights = pa.array(shingle_counts.clip(min=_SHINGLES_PER_ROW), pa.int64())
        return pa.StructArray.from_arrays(
            [signatures, weights], ["signature", "weight"]
        )

    return docs.select(
        named(key).alias("id"),
        digest_of(text_or_empty(text)).alias("digest"),
        map_texts(compute_sketches, text, "signature binary, weight bigint").alias(
            "sketch"
        ),
    ).select("id", "digest", "sketch.*")


def _assign_tiles(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each candidate ``node`` and its ``block``, once per ``tile`` it belongs to.

    One bucket may hold much of the corpus, so both bucket joins use `lookup_join` to handle skew.
    """
    band_bytes = 2 * config.band_values
    buckets = [
        xxhash64(lit(band), substring("signature", 1 + band * band_bytes, band_bytes))
        for band in range(config.bands)
    ]
    postings = nodes.select("node", "weight", explode(array(*buckets)).alias("bucket"))
    bucket_sizes = (
        postings.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    collisions = materialize(
        lookup_join(postings, materialize(bucket_sizes), ["bucket"], "inner")
    )

    largest_bucket = F.max(struct("size", "bucket")).alias("home")
    candidates = collisions.groupBy("node", "weight").agg(largest_bucket)
    capacity = config.block_rows * _SHINGLES_PER_ROW
    blocks = add_prefix_sum(candidates, ["home", "node"], "weight", "before").select(
        "node", expr(f"before div {capacity}").alias("block")
    )
    block_postings = materialize(
        collisions.select("node", "bucket").join(blocks, "node")
    )
    neighbours = block_postings.select(
        "bucket", col("block").alias("neighbour")
    ).distinct()
    tile = struct(
        least("block", "neighbour").alias("low"),
        greatest("block", "neighbour").alias("high"),
    )
    block_pairs = lookup_join(
        block_postings, materialize(neighbours), ["bucket"], "inner"
    )
    return block_pairs.select("node", "block", tile.alias("tile")).distinct()


def _apply_per_tile(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], result_schema: str
) -> DataFrame:
    """Apply `func` to each ``tile`` and materialize the result to avoid recomputation."""

    def process_tile(tile: pa.Table) -> pa.Table:
        result = func(tile)
        return result.append_column("tile", pa.repeat(tile["tile"][0], result.num_rows))

    schema = f"{result_schema}, tile struct<low bigint, high bigint>"
    return materialize(df.groupBy("tile").applyInArrow(process_tile, schema))


def _assign_clusters(verified: DataFrame, nodes: DataFrame) -> DataFrame:
    members = materialize(
        connected_components(verified.select("node", "other"))
        .join(verified.groupBy("node").agg(F.sum("links").alias("links")), "node")
        .join(nodes.select("node", "id"), "node")
    )
    leaders = members.groupBy("component").agg(
        F.max(struct("id", "node")).alias("leader")
    )
    return lookup_join(members, materialize(leaders), ["component"]).select(
        "node", "links", "leader"
    )
