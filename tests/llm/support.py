"""Helpers for building small test corpora, and brute-force reference implementations."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_physical_plan, sample_dir

DOCS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_address",
        "_cell",
        "_epoch",
        "_found",
        "_last",
        "_leaf",
        "_locator",
        "_metadata",
        "_salt",
        "_salts",
    ),
    *(
        "_start",
        "_unwanted",
        "_word",
        "a.b",
        "bucket",
        "count",
        "digest",
        "doc",
        "kept",
        "n_tokens",
        "node",
        "row",
    ),
)


def create_arrow_table(
    rows: Iterable[Sequence], schema: pa.Schema = DOCS_SCHEMA
) -> pa.Table:
    """Create an Arrow table from the rows."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, with an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    df = spark.createDataFrame(create_arrow_table(rows, schema))
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def append_parquet_file(
    directory: Path, rows: Iterable[Sequence], schema: pa.Schema = DOCS_SCHEMA
) -> str:
    """Write the rows to a new Parquet file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, schema), directory / f"{uuid4().hex}.parquet"
    )
    return str(directory)


def load_sample_rows(table: str, scale_factor: str = "sf0.01") -> list[dict]:
    """Load a sample table as a list of dicts."""
    return pq.read_table(f"{sample_dir(scale_factor)}/{table}.parquet").to_pylist()


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, returning an empty string for null input."""
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` words of random lowercase letters."""
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8))) for _ in range(count)
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    """Return the distinct five-word shingles. A text of one to four words yields a single shingle."""
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def links_of(sets: dict[int, set]) -> list[tuple[int, int]]:
    """Return the pairs of keys whose sets have a Jaccard similarity of at least 0.75."""
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if not sets[a].isdisjoint(sets[b])
        and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]


def brute_force_shingle_dedup(
    rows: Sequence[tuple[int, str | None]],
) -> list[tuple[int, int, int, bool]]:
    """Compare all pairs and return each row's document ID, shingle count, group ID and keep flag."""
    shingles = {doc_id: shingles_of(text) for doc_id, text in rows}
    roots = find_connected_components(shingles, links_of(shingles))
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in rows
    )


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Python, Arrow or pandas UDF operator."""
    return any(
        operator in get_physical_plan(df)
        for operator in ("EvalPython", "InArrow", "InPandas")
    )
