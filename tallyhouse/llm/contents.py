"""Reference texts by digest, so queries can run on narrow rows and fetch only needed texts late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, sha2, unhex, xxhash64

from tallyhouse.llm.columns import text_or_empty
from tallyhouse.operators.joins import fits_broadcast


def digest_of(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text column."""
    return unhex(sha2(content, 256))


def with_contents(
    digests_df: DataFrame, docs: DataFrame, text_col: str, all_wanted: bool = False
) -> DataFrame:
    """Add the ``content`` from `docs` to each row of `digests_df`, joining on ``digest``.

    Each text is shuffled at most once per input partition, however many duplicates it has. If the
    requested digests are small enough to broadcast, other texts are filtered out before the
    shuffle. Set `all_wanted` to skip this filter when every text is requested.
    """
    content = text_or_empty(text_col)
    contents_df = docs.select(
        digest_of(content).alias("digest"), content.alias("content")
    )
    hashes_df = digests_df.select(xxhash64("digest").alias("mark"))
    if not all_wanted and fits_broadcast(hashes_df):
        join_condition = xxhash64("digest") == col("mark")
        contents_df = contents_df.join(
            broadcast(hashes_df), join_condition, "left_semi"
        )
    return contents_df.dropDuplicates(["digest"]).join(digests_df, "digest")
