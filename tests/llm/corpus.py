"""Small test corpora and pure Python reference implementations of logic shared by several operators.

All texts are synthetic.
"""

import random
import re
import string
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

CONFLICTING_COLUMN_NAMES = (
    "row score size count copies spans digest ids length offset rank label lot term family kept n address stratum"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "ÉCOLE école Straße 日本語 🙂 no break wide\x00nul \x1c\x85",
    "a b\n\n \na b\na b\r\n#*$%&|<>",
    "x" * 3000,
    "again " * 3000,
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_into_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def make_vocabulary(size: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 9)))
        for _ in range(size)
    ]


def make_random_text(rng: random.Random, vocabulary: list[str], n_words: int) -> str:
    return " ".join(rng.choices(vocabulary, k=n_words))


def with_edge_case_rows(texts: list[str | None]) -> list[tuple]:
    """Return (doc_id, text) rows for ``texts``, plus edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under an id that is taken"),
        (None, "a row that has no id"),
    ]


def documents(spark, rows: list[tuple], partitions: int = 3):
    """Build a DataFrame from (doc_id, text[, source]) rows, adding columns that collide with operators' own names."""
    full_rows = [
        (doc_id, text, None, *(source or [None]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    table = pa.table(
        list(map(list, zip(*full_rows))) or [[]] * 5, schema=_DOCUMENT_SCHEMA
    )
    df = spark.createDataFrame(table).repartition(partitions)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def checksum_ids(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
