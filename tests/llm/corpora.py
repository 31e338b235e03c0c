"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMNS = (
    "key start end position word high low node row rank host score kept first copies label_id "
    "n_links n_hit n_dropped findings segments hit_spans component_id data prompt"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "ghijklmnéü"))


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    """Return `text` after `edits` random word replacements, deletions or duplications."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"new{rng.random()}"], [words[index]] * 2, [""]]
        )
    return " ".join(words)


def edge_case_rows(text: str) -> list[Document]:
    """Return null, empty and blank texts, duplicate and null ids, and a duplicate row of `text`."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n"),
        (9004, text),
        (9004, text),
        (9005, random_text(9005, 120)),
        (9005, random_text(9006, 120)),
        (None, text + " more"),
        (None, None),
        (-(2**62), "😀 \x00 İ ǅ ß x"),
    ]


def make_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Build a three-partition DataFrame from `rows`, with `COLLIDING_COLUMNS` added."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_colliding_columns(spark.createDataFrame(table).repartition(3))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in COLLIDING_COLUMNS})


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    column_values = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    ).to_pydict()
    return list(zip(*column_values.values()))


def brute_force_clusters(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the minimum non-null id in its connected component.

    `edges` are pairs of row indices.
    """
    components = [{row} for row in range(len(ids))]
    degrees = [0] * len(ids)
    for a, b in edges:
        degrees[a] += 1
        degrees[b] += 1
        if components[a] is not components[b]:
            for row in (merged := components[a] | components[b]):
                components[row] = merged
    min_ids = [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
    return list(zip(degrees, min_ids))


def all_pairs(count: int) -> Iterable[tuple[int, int]]:
    return combinations(range(count), 2)
