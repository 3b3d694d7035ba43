"""Exact deduplication that avoids skew when one text makes up much of the corpus.

Duplicates are aggregated in three stages. Each groups by the full content as well as the digest, so
a hash collision never merges different texts.

1. Map side: each task emits each of its distinct texts once (Spark's partial aggregation).
2. Per digest and salt: a digest-only pass determines how many salts each digest needs. Most need
   none and are final after this stage, which is the only shuffle of the full corpus.
3. Global: the per-salt results of each hot digest are merged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from tallyhouse.llm.columns import named, text_or_empty
from tallyhouse.llm.contents import digest_of
from tallyhouse.operators.joins import find_hot_keys, lookup_join
from tallyhouse.storage.scratch import materialize

Digest = Callable[[Column], Column]


def find_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Digest = digest_of,
) -> DataFrame:
    """Return `id_col`, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Rows are grouped by identical text, treating null as empty. The row with the highest id is kept,
    with null ids ranked lowest. Duplicate rows all count, and exactly one row per group is kept.
    """
    salted_df = _salt_hot_digests(
        docs, struct(named(id_col).alias("id")), text_col, digest
    )
    partial_df = materialize(
        salted_df.groupBy("digest", "salt", "content")
        .agg(sort_array(collect_list("row"), asc=False)["id"].alias("ids"))
        .select(
            monotonically_increasing_id().alias("part"),
            "digest",
            when(col("salt").isNotNull(), col("content")).alias("content"),
            "ids",
        )
    )
    partial_max = struct(col("ids")[0].alias("id"), "part")
    partial_size = size("ids").cast("bigint")
    merged_df = (
        partial_df.filter(col("content").isNotNull())
        .groupBy("digest", "content")
        .agg(
            collect_list("part").alias("parts"),
            F.max(partial_max).alias("winner"),
            F.sum(partial_size).alias("size"),
        )
        .select(explode("parts").alias("part"), "winner", "size")
    )
    resolved_df = lookup_join(
        partial_df.drop("content"), merged_df, ["part"]
    ).withColumns(
        {
            "winner": coalesce("winner", partial_max),
            "size": coalesce("size", partial_size),
        }
    )
    return resolved_df.select("*", posexplode("ids").alias("place", "id")).select(
        col("id").alias(id_col),
        col("winner.id").alias("keep_id"),
        col("size").alias("group_size"),
        ((col("place") == 0) & (col("part") == col("winner.part"))).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Digest = digest_of,
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as kept, with all columns unchanged.

    Ties on the highest id within a group are broken by the other column values.
    """
    # Blank out the text to avoid shuffling it twice; it is already in the grouping key.
    blank_text = when(named(text_col).isNotNull(), "").alias(text_col)
    row = struct(
        *[blank_text if name == text_col else named(name) for name in docs.columns]
    )
    max_row = max_by("row", struct(col("row")[id_col], to_json("row"))).alias("row")

    partial_df = (
        _salt_hot_digests(docs, row, text_col, digest)
        .groupBy("digest", "salt", "content")
        .agg(max_row)
    )
    hot_df = (
        partial_df.filter(col("salt").isNotNull())
        .groupBy("digest", "content")
        .agg(max_row)
    )
    deduplicated_df = (
        partial_df.filter(col("salt").isNull()).drop("salt").unionByName(hot_df)
    )

    columns = {name: col("row")[name] for name in docs.columns}
    columns[text_col] = concat(columns[text_col], "content")
    return deduplicated_df.select(
        *[column.alias(name) for name, column in columns.items()]
    )


def _salt_hot_digests(
    docs: DataFrame, row: Column, text_col: str, digest: Digest
) -> DataFrame:
    """Return each document's ``row``, ``content`` and ``digest``, plus a ``salt`` for hot digests.

    Duplicates within a partition get the same salt, so map-side aggregation still combines them.
    """
    content = text_or_empty(text_col)
    df = docs.select(
        row.alias("row"), content.alias("content"), digest(content).alias("digest")
    )
    joined_df = df.join(find_hot_keys(df.select("digest")), "digest", "left")
    return joined_df.withColumn("salt", pmod(spark_partition_id(), "_pieces")).drop(
        "_pieces"
    )
