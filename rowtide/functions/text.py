"""String helpers for JSON validation, hashing, topic names and SQL quoting."""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's default timestamp formats truncate to milliseconds.
_LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object in valid UTF-8. Never returns null.

    Spark's parser stops after the first value and returns partial results for malformed input.
    The text is therefore wrapped in an array and followed by a sentinel, which is parsed as the
    second element only if everything before it is well-formed.
    """
    wrapped = F.concat(
        F.lit("["), F.try_validate_utf8(text), F.lit(',{"__end__":true}]')
    )
    parsed = F.from_json(wrapped, "array<struct<__end__:boolean>>", _STRICT_JSON)
    expected_sql = "array(named_struct('__end__', NULL), named_struct('__end__', true))"
    return parsed.eqNullSafe(F.expr(expected_sql))


def digest(struct_col: Column | str) -> Column:
    """Return the SHA-256 hash of a struct, or null for null input.

    The hash is much cheaper to shuffle than the full row. It is computed over the struct's JSON,
    which includes field names and so distinguishes nulls, empty strings and adjacent fields.
    """
    return F.unhex(F.sha2(F.to_json(struct_col, _LOSSLESS_JSON), 256))


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def topic_name(*parts: Column) -> Column:
    """Join ``parts`` with dots, replacing invalid topic name characters with underscores."""
    return F.regexp_replace(F.concat_ws(".", *parts), r"[^A-Za-z0-9._-]", "_")


def hash_suffix(text: str) -> str:
    """Return a 12-character hex hash of ``text`` for use in a directory or table name."""
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def hash_suffix_column(text: Column | str) -> Column:
    """Compute ``hash_suffix`` as a column expression."""
    return F.substring(F.sha2(text, 256), 1, 12)


def quote_name(name: str) -> str:
    """Quote a column, table or database name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
