"""Synthetic corpora and brute-force reference implementations for testing the operators."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id version row block shard size count node group sketch label component kept score ids removed offset rank "
    "trains deleted host path verdict value tokenizer n_tokens toxic spans whole"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with up to three partitions from (id, text) or (id, text, source) tuples."""
    records = [
        (doc_id, text, "en", (*source, "web")[0], len(text or ""))
        for doc_id, text, *source in rows
    ]
    return frame(spark, DOCUMENTS_SCHEMA, records).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
            if name not in df.columns
        }
    )


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate ``n_words`` random words from ``seed``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def replace_random_words(words: Sequence[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    edited_words = list(words)
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), n_edits),
        generate_words(10**6 + seed, n_edits),
    ):
        edited_words[index] = word
    return edited_words


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words_of((text or "").translate(_LOWER_CASE))


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
