"""Synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from evenkeel.session import create_small_dataframe
from tests.support import find_connected_components

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id doc node label draw features size n a b count kept score rate copies digest document identity block page "
    "content payload key space vector n_tokens piece_ids component_id keep_id group_size m s"
).split()


def table(spark, rows, schema=DOCUMENTS_SCHEMA) -> DataFrame:
    return create_small_dataframe(spark, rows, schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
        | {"odd.name": expr("map(1, 2)")}
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta re mi so lu ka ne vo di pa"
) -> str:
    """Generate sentences of random pseudo-words."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{word}." if rng.random() < 0.1 else word for word in words
    ).capitalize()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random words replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [generate_text(rng, 1)][: rng.randint(0, 3)]
    return " ".join(words)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in ("documents", "embeddings", "pages", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def min_id_per_component(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the smallest non-null ID in each row's connected component. Edges are pairs of row indices."""
    min_ids = list(ids)
    for component in find_connected_components(edges):
        for i in component:
            min_ids[i] = min(
                (ids[j] for j in component if ids[j] is not None), default=None
            )
    return min_ids


def jaccard_components(docs: list[tuple], width: int, threshold: float) -> list[tuple]:
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [extract_shingles(text) for _, text in docs]
    min_similarity = Fraction(str(threshold))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and len(x & y) >= min_similarity * len(x | y)
    ]
    return list(zip(ids, map(len, shingle_sets), min_id_per_component(ids, edges)))


def remove_repeated_substrings(docs: list[tuple], length: int) -> list[tuple]:
    """Remove repeated substrings and return each document's ID, original size, removed ranges and retained bytes."""
    seen, results = set(), []
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                duplicate_mask[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        removed = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                removed,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results
