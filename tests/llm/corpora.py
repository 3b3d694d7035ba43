"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.operators.frames import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

LONG_TEXT = " ".join(f"w{i}" for i in range(60_000))

# Covers nulls in every column, blank and long texts, and duplicate texts, IDs and rows.
EDGE_CASE_ROWS = [
    (1, "one two three four five six", "a"),
    (1, "one two three four five six", "a"),
    (1, "another text under the same id", "b"),
    (2, "one two three four five six", None),
    (None, "a text without an id", "a"),
    (None, None, None),
    (3, "", "b"),
    (4, None, "b"),
    (5, " \n\t", "a"),
    (6, LONG_TEXT, "a"),
    (7, "ünï 中文 😀 \0 end", "é"),
]

# Column names that the operators use internally, plus names that need quoting.
CLASHING_NAMES = (
    "id row digest content salt part size score label copies pattern draw segments ticket turn "
    "places node both beaten marks tokens _pieces _range a.b back`tick"
).split()


def make_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame from tuples. Missing trailing values become null."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_small_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def write_table(folder, name, **columns):
    pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def prose(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    return [f"w{int(3000 ** rng.random())}" for _ in range(num_words)]


def mutate_words(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    mutated = list(words)
    for _ in range(num_edits):
        mutated[rng.randrange(len(mutated))] = f"x{rng.randrange(10**6)}"
    return mutated
