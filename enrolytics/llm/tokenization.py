"""Token ids and counts of whole texts with a byte-level BPE tokenizer file.

Two facts about the tokenizer's split pattern carry this module. A word never
runs on into white space that follows it, and a letter or digit never shares a
token with a punctuation mark after it. Cutting a text at such places and
encoding the parts alone therefore gives the same ids as encoding it whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"

# White space as the tokenizer's pattern sees it (the Unicode property).
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A part is leading white space with the word after it. Marks that can stand
# inside a special token ("<", "|", ">") or open a contraction ("'") never
# begin a part of their own.
PARTS = re.compile(
    f"[{SPACE}]*+(?:[^\\W_]++(?:(?=[.,;:!?*$%&#])|[^{SPACE}]*+)|[^{SPACE}]++)|[{SPACE}]++")
STABLE_CUT = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")

# Words seen before keep their ids in each Python worker, in two halves of this
# many words: near 90 MB in all.
CACHED_PARTS = 200_000
CACHED_PART_CHARS = 48

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512

# The model's vocabulary writes each byte as a printable character: itself where
# it is one, else the next free character from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - PRINTABLE))}

_encoders: dict[str, "Encoder"] = {}


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encoder(path: str | None = None) -> "Encoder":
    """This process's encoder for a tokenizer file."""
    path = tokenizer_path(path)
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


class Encoder:
    """Encodes whole texts; ids are packed as little-endian 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def packed_ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text, encoding every word not seen lately once.

        A full cache becomes the older one, from which words still in use return.
        """
        for some in batched(texts, 64):
            parts = [PARTS.findall(text) for text in some]
            if len(self.cache) >= CACHED_PARTS:
                self.cache, self.older = {}, self.cache
            cache, older = self.cache, self.older
            missing = set().union(*parts).difference(cache)
            unknown = missing.difference(older)
            cache.update((part, older[part]) for part in missing - unknown)
            fresh = self._encode_parts(unknown)
            long_parts = [part for part in fresh if len(part) > CACHED_PART_CHARS]
            cache.update(fresh)
            for each in parts:
                yield b"".join(map(cache.__getitem__, each))
            for part in long_parts:
                del cache[part]

    def _encode_parts(self, parts: set[str]) -> dict[str, bytes]:
        """Ids of each part. A single word of letters is never split further,
        so it goes to the model without the search for words before it."""
        fresh, others = {}, []
        for part in parts:
            if part[part[0] == " ":].isalpha():
                tokens = self.model.tokenize(
                    part.encode().decode("latin-1").translate(BYTE_CHARACTERS))
                fresh[part] = array("I", [token.id for token in tokens]).tobytes()
            else:
                others.append(part)
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        fresh.update((part, array("I", e.ids).tobytes()) for part, e in zip(others, encoded))
        return fresh

    def count(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
        """Tokens of one huge text, encoded in overlapping chunks.

        Neighbouring chunks are spliced at a place in their overlap where both
        end a token and where a word meets the white space after it, which no
        token crosses. Without such a place the overlap doubles, and once it
        spans the chunk the chunk itself grows, up to the rest of the text.
        """
        begin, end, total = 0, min(chunk, len(text)), 0
        left = self._spans(text, begin, end)
        while end < len(text):
            width, splice = overlap, None
            while splice is None and end - width > begin:
                start = end - width
                stop = min(start + max(chunk, 2 * width), len(text))
                right = self._spans(text, start, stop)
                shared = {b for _, b in left} & {a for a, _ in right}
                splice = next((cut.start() for cut in STABLE_CUT.finditer(text, start + 1, end)
                               if cut.start() in shared and begin < cut.start() < end), None)
                width *= 2
            if splice is None:
                end = min(end + (end - begin), len(text))
                left = self._spans(text, begin, end)
                continue
            total += sum(a < splice for a, _ in left)
            begin, end, left = splice, stop, [s for s in right if s[0] >= splice]
        return total + len(left)

    def _spans(self, text: str, begin: int, end: int) -> list[tuple[int, int]]:
        """Character spans in ``text`` of the tokens of ``text[begin:end]``."""
        offsets = self.tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
        return [(begin + a, begin + b) for a, b in offsets]


def token_count(text: Column, path: str | None = None, chunk: int = CHUNK_CHARS) -> Column:
    """Tokens of each text. Texts longer than ``chunk`` characters are encoded
    in overlapping chunks; NULL counts as empty."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        tool = encoder(path)
        counts = [0] * len(texts)
        short = [i for i, t in enumerate(texts) if len(t) <= chunk]
        for i, ids in zip(short, tool.packed_ids([texts.iat[i] for i in short])):
            counts[i] = len(ids) // 4
        for i, text in enumerate(texts):
            if len(text) > chunk:
                counts[i] = tool.count(text, chunk)
        return pd.Series(counts, dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, limit: int = 1024, path: str | None = None) -> DataFrame:
    """``doc_id``, UTF-8 bytes, tokens and whether the tokens exceed ``limit``.

    One row per input row: repeated rows repeat, an empty or NULL text has no
    bytes and no tokens, an empty table gives an empty result, and columns
    other than ``doc_id`` and ``text`` are not read.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                          .alias("n_bytes"), token_count(F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
