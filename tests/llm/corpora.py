"""Small test corpora. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' internal columns or need quoting.
COLLIDING_COLUMNS = (
    *(
        "owner",
        "variant",
        "block",
        "start",
        "end",
        "n",
        "band",
        "draw",
        "root",
        "node",
        "repeat",
        "fit",
        "key",
    ),
    *("_c0", "_c1", "_salt", "odd.name", "with `tick`"),
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(
    seed: Hashable, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: Hashable, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = random_text((seed, edit), 1)
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, periodic and very long texts, duplicate rows and IDs, and null IDs."""
    duplicate_row = (9006, random_text("twice", 120))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n "),
        (9003, "12 + 34 = 46!"),
        (9004, "ÄÖÜ 漢字\u00a0かな 🙂 " * 90),
        (9005, random_text("long", 30_000)),
        duplicate_row,
        duplicate_row,
        (9007, random_text("one id", 90)),
        (9007, random_text("another text", 90)),
        (None, random_text("no id", 90)),
        (None, None),
        (-9008, "a" * 3000),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions and an extra column for each name in ``COLLIDING_COLUMNS``."""
    return (
        create_local_df(spark, rows, ddl)
        .repartition(3)
        .select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))
    )


def create_invalid_utf8_df(spark: SparkSession) -> DataFrame:
    """Create a single-row DataFrame whose text is not valid UTF-8."""
    return spark.sql(
        "select 1L as doc_id, string(concat(binary('abc '), unhex('80FF'), binary(' abd'))) as text"
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_columns_preserved(rows: Sequence[dict]) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
