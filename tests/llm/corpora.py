"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa

DOCS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  lead and trail\n",
    "no\u00a0break\u2003here\x1c\x85 and\x00nul",
    "İstanbul ΟΔΟΣ Straße e\u0301 😀😀 日本語のテキスト",
    "12345 ### $$$",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "count",
    "salt",
    "place",
    "doc",
    "found",
    "row",
    "kept",
    "n_words",
    "a.b",
    "rank",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, length, vocabulary=50_000):
    """Return a list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(original, num_edits, seed):
    """Return a copy of a word list with random substitutions, deletions and insertions."""
    rng, edited = random.Random(seed), list(original)
    for i in range(num_edits):
        pos = rng.randrange(len(edited))
        num_removed, num_added = rng.choice([(1, 1), (1, 0), (0, 1)])
        edited[pos : pos + num_removed] = [f"x{seed}y{i}"] * num_added
    return edited


def table(spark, rows, schema=DOCS_SCHEMA):
    columns = [[row[i] for row in rows] for i in range(len(schema))]
    return spark.createDataFrame(pa.table(columns, schema=schema)).repartition(3)


def make_docs_df(spark, texts):
    """Create a documents DataFrame with ids starting at 0; word lists are joined with spaces."""
    joined = [" ".join(text) if isinstance(text, list) else text for text in texts]
    return table(spark, list(enumerate(joined)))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"map('k', 'v') AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
