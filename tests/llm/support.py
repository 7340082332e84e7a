"""Helpers for building small corpora, and reference implementations of the operators."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

TEXT_SCHEMA = "doc_id BIGINT, text STRING"
VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"

# Column names that the operators use internally.
CLASHING_COLUMNS = """batch block bucket cluster count digest document dropped id key line lines piece place
    root score size spans start stretch tokens weight""".split()


def make_text_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with the given texts and sequential ids starting at 0."""
    return make_df(spark, TEXT_SCHEMA, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CLASHING_COLUMNS``, with the name as its literal value."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def words(
    rng: random.Random, count: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate ``count`` random words."""
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(count)]


def table(data_dir: str, name: str) -> pa.Table:
    """Read a shared test table from Parquet."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def query_documents(documents: pa.Table, sql: str) -> pa.Table:
    """Run SQL in DuckDB over a table of documents."""
    with duckdb.connect() as connection:
        return pa.table(connection.register("documents", documents).sql(sql))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
