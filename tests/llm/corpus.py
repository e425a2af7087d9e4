"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import hashlib
import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from riskframe.sources.local import create_local_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    """row row_key count score strength kept host vertex node root bucket start weight
    overlap matches secrets token_ids decoded measures base_failed label found removed n_words
""".split()
)

_SYLLABLES = "ka lo mi ne su ta ri ve on el ar is um é ñu ßa".split()


def generate_text(seed, n_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng, parts = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        parts.append(word.title() if rng.random() < 0.1 else word)
        parts.append(rng.choices((" ", ", ", ". ", ".\n"), (30, 2, 2, 1))[0])
    return "".join(parts[:-1])


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def with_doc_ids(texts, start_id=0):
    return list(enumerate(texts, start_id))


EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\x0b\x0c"),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "İ\u212a 😀 É é\u00a0x\u2028y\x00z\x1c\x85"),
    (9007, generate_text("repeated row", 90)),
    (9007, generate_text("repeated row", 90)),
    (9008, generate_text("shared id", 70)),
    (9008, generate_text("other text", 70)),
    (None, generate_text("no id", 60)),
    (None, None),
    (9009, generate_text("very long", 40_000)),
    (9010, "x" * 20_000),
]


def _make_document_records(docs):
    return [
        dict(
            doc_id=doc_id,
            text=text,
            lang=None,
            source="web",
            n_chars=len(text) if text else None,
        )
        for doc_id, text in docs
    ]


def make_documents_df(spark, docs):
    """Build a three-partition DataFrame from (doc_id, text) pairs, with conflicting columns."""
    df = create_local_table(
        spark, _make_document_records(docs), DOCUMENTS_SCHEMA
    ).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def write_table(data_dir, name, table):
    pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def write_documents(spark, data_dir, docs):
    return write_table(data_dir, "documents", make_documents_df(spark, docs).toArrow())


def write_pairs(data_dir, name, pairs, **column_types):
    rows = [dict(zip(column_types, pair)) for pair in pairs]
    return write_table(
        data_dir, name, pa.Table.from_pylist(rows, pa.schema(column_types))
    )


def read_pairs(data_dir, name="documents"):
    table = pq.read_table(Path(data_dir) / f"{name}.parquet")
    return list(zip(table.column(0).to_pylist(), table.column(1).to_pylist()))


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assert_rows(df, expected):
    """Assert that the DataFrame's leading columns equal the expected tuples, ignoring row order."""
    expected = list(expected)
    n_columns = len(expected[0]) if expected else None
    actual = [tuple(row)[:n_columns] for row in df.collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
