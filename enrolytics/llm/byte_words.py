"""Words of UTF-8 texts, taken apart as bytes.

One table of 256 bytes turns A-Z into a-z and every other ASCII character that
is neither letter nor digit into a blank, so a text becomes words by two calls
that run in C. Bytes of other characters stay, so such characters are letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TABLE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_in(text: bytes) -> list[bytes]:
    """Lower-cased words in their order; none for an empty text."""
    return text.translate(TABLE).split()


def utf8(text: str = "text") -> Column:
    """The text column as bytes; NULL is empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")
