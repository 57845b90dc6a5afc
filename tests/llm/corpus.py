"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.operators.frames import create_literal_df

Document = tuple[int | None, str | None]

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def words(rng: Random, n_words: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_prose(rng: Random, n_words: int) -> str:
    """Generate ``n_words`` words of text, ten words per sentence and three sentences per line."""
    tokens = words(rng, n_words)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


_REPEATED_TEXT = generate_prose(Random(9001), 60)

# Exceeds the batch slice size, so it is processed separately from adjacent rows.
LONG_TEXT = generate_prose(Random(9002), 160_000)

EDGE_CASE_ROWS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "\x00 ÉcOLE İK \U0001f600 一"),
    (9005, _REPEATED_TEXT),
    (9005, _REPEATED_TEXT),
    (9006, generate_prose(Random(9003), 70)),
    (9006, generate_prose(Random(9004), 80)),
    (None, generate_prose(Random(9005), 60)),
    (None, _REPEATED_TEXT),
    (None, None),
    (-9007, LONG_TEXT),
]

# Intermediate column names used by operators, which input columns may collide with.
INTERNAL_COLUMN_NAMES = (
    "value",
    "Result",
    "variant",
    "digest",
    "node",
    "position",
    "line",
    "words",
    "row",
    "rank",
    "count",
    "seed",
    "draw",
    "found",
    "length",
    "a.b",
)


def create_documents_df(
    spark: SparkSession, rows: Iterable[Document], *output_cols: str
) -> DataFrame:
    """Build a DataFrame with extra columns that collide with internal names and ``output_cols``."""
    extra_cols = {name: F.lit(name) for name in (*INTERNAL_COLUMN_NAMES, *output_cols)}
    return (
        create_literal_df(spark, rows, "doc_id long, text string")
        .repartition(3)
        .withColumns(extra_cols)
    )


def collect_checked_results(
    result_df: DataFrame, input_rows: Sequence[Document]
) -> list:
    """Collect the result, asserting that all input rows are preserved unchanged."""
    results = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter((row.doc_id, row.text) for row in results) == Counter(input_rows)
    assert all(row[name] == name for row in results for name in INTERNAL_COLUMN_NAMES)
    return results


def write_corpus(
    output_dir: Path,
    rows: Sequence[Document],
    items: Sequence[str] = (),
    langs: Sequence | None = None,
) -> str:
    """Write ``rows`` as the documents and ``items`` as the benchmark, and return the directory."""
    texts = [text for _, text in rows]
    documents = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or [None] * len(rows), pa.string()),
        "source": pa.array(["web"] * len(rows), pa.string()),
        "n_chars": pa.array([text and len(text) or 0 for text in texts], pa.int64()),
    }
    benchmark = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(pa.table(documents), output_dir / "documents.parquet")
    pq.write_table(pa.table(benchmark), output_dir / "benchmark.parquet")
    return str(output_dir)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def sliding_windows(items: Sequence, width: int) -> list[tuple]:
    return list(zip(*(items[offset:] for offset in range(width))))


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def count_rows(df: DataFrame, n_cols: int | None = None) -> Counter:
    """Count occurrences of each row, optionally using only the first ``n_cols`` columns."""
    return Counter(tuple(row)[:n_cols] for row in df.collect())
