"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq

from tests.support import frame

# Synthetic edge cases for text processing: null, blank, unusual whitespace and non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and trailing  \n",
    "no\xa0break em\x85next\x1cseparator",
    "ÄÖ İstanbul ΣΊΣΥΦΟΣ ß",
    "日本語のテキスト、句読点。🙂🙂",
    "it's they'll 'tis o''clock !'s <|endoftext|> x<|endoftext|><|endoftext|>'s",
    "nul\x00byte </s> <s>",
]


def documents(spark, rows, num_partitions=3):
    """Create a ``(doc_id, text)`` DataFrame. Bare texts use their zero-based index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return frame(spark, rows, "doc_id long, text string").coalesce(num_partitions)


def with_conflicting_columns(df):
    """Add columns that collide with operators' internal names, plus one that needs quoting."""
    names = "spans row rank d r fingerprint component_id chunk bucket size toxic start".split()
    return df.selectExpr("*", *(f"'kept' AS {name}" for name in names), "7 AS `a.b``c`")


def generate_text(seed, num_words, vocabulary=50_000):
    """Generate random words. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text, lower=False):
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def read_table_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sort_nulls_first(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_nulls_first(rows):
    """Sort tuples in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
