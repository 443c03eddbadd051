"""Token counts of whole documents, huge ones included.

A huge document is encoded in overlapping chunks with offsets, so no more than
a chunk's encoding is in memory.  Two neighbours are joined where both begin a
word at the same character.  Left of such a place the left chunk is right,
because its words there were cut without sight of its end; from there on both
cut the same words, because a word rule looks only ahead.  Where an overlap has
no such place, as in one enormous word, it is widened until it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from latentspark.llm.tokens import TokenEncoder, default_tokenizer, encoder

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
TOKEN_LIMIT = 1024


@dataclass
class _Chunk:
    begin: int
    end: int
    starts: dict[int, int]  # character at which a word begins -> index of its first token
    n_tokens: int


def _encode_chunk(text: str, tokens: TokenEncoder, begin: int, end: int) -> _Chunk:
    found = tokens.library.encode(text[begin:end], add_special_tokens=False)
    words, starts = found.word_ids, {}
    for i, (at, _) in enumerate(found.offsets):
        if i == 0 or words[i] != words[i - 1]:
            starts[begin + at] = i
    return _Chunk(begin, min(end, len(text)), starts, len(words))


def count_tokens(text: str, tokens: TokenEncoder, chunk: int = CHUNK_CHARS,
                 overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of the whole text, as one call of the library would count them."""
    if len(text) <= chunk:
        return len(tokens.encode(text)) // 4
    # A chunk's end may cut a special token's string, so no place near it is trusted.
    blind = 2 + max(map(len, tokens.specials), default=0)
    total, since, left = 0, 0, _encode_chunk(text, tokens, 0, chunk)
    while left.end < len(text):
        width, place = overlap, None
        while place is None and left.end < len(text):
            right = _encode_chunk(text, tokens, max(since, left.end - width), left.end + chunk)
            place = max((p for p in right.starts if max(right.begin, since) < p
                         <= left.end - blind and p in left.starts), default=None)
            if place is None and right.begin > since:
                width *= 2
            elif place is None:  # a word fills the whole chunk: take a longer one
                left, width = _encode_chunk(text, tokens, since, 2 * left.end - since), overlap
        if place is None:
            break
        total += left.starts[place] - left.starts[since]
        since, left = place, right
    return total + left.n_tokens - left.starts[since]


def token_counts(docs: DataFrame, tokenizer: str | None = None,
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of (doc_id, text).

    No row moves.  A null text counts as empty: 0 bytes, 0 tokens.  Repeated
    rows and rows without an id are counted each.
    """
    tokenizer = tokenizer or default_tokenizer("byte_bpe_50k.json")

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = encoder(tokenizer)
        for texts in batches:
            yield pd.Series([count_tokens(t or "", tokens) for t in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
