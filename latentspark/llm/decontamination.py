"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, units after a number and capitalized words
inside a sentence turn into typed placeholders.  Windows of ``WINDOW`` words, or
of a whole shorter item, are joined with the benchmark's windows by hash: as
they stand, and as templates unless these are mostly placeholders.  Along one
alignment each original value must always stand for the same new value;
otherwise its windows don't count.  A document leaks an item if such windows
cover at least half of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from latentspark.llm.tokens import BoundedMemory
from latentspark.session import work_dir

WINDOW = 8
LEAST_SHARE = 0.5
SIEVE_BITS = 26  # 8 MB, whatever the benchmark's size
PAGE_BITS = 15  # of the sieve, built page by page
CHUNK_CHARS = 4_000_000  # text that is hashed at once
UNITS = frozenset("mm cm m km in ft mi mg g kg t lb oz ml l s min h kmh mph eur usd percent "
                  "metres meters miles hours minutes seconds days euros dollars".split())
PARTS = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[.!?:]+")
# Codes of placeholders; words and numbers have larger ones, with a bit for each trait.
MARK, NUMBER, UNIT, NAME, FIRST_WORD = map(np.uint64, (0, 2, 4, 6, 8))
CAPITAL, UNIT_WORD, FIGURE, TRAITS = map(np.uint64, (1, 2, 4, 7))
MIX = np.uint64(0x9E3779B97F4A7C15)
ITEM_WINDOWS = ("item long, item_id long, n_words int, place int, key long, "
                "originals array<long>")  # the words behind placeholders, null for others


def _code(part: str) -> int:
    if not part[0].isalnum():
        return 0
    word = part.lower()
    traits = (4 if not part[0].isalpha() else
              (part[0].isupper() and part[1:].islower()) | 2 * (word in UNITS))
    return xxhash.xxh64_intdigest(word) & ~7 | 8 | traits


# Codes of what stands between white space, as bytes.
_span_codes = BoundedMemory(
    lambda span: np.array([_code(p) for p in PARTS.findall(span)], dtype=np.uint64).tobytes(),
    limit=40_000, use="templates")


def templates(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(template, words, ends): codes of all texts in a row, and where each text ends."""
    mark = MARK.tobytes()
    parts = [mark + b"".join(map(_span_codes.__getitem__, t.split())) for t in texts]
    codes = np.frombuffer(b"".join(parts), dtype=np.uint64)
    kept = np.flatnonzero(codes)
    before, codes = codes[kept - 1], codes[kept]
    template = words = codes & ~TRAITS
    figure = codes & FIGURE > 0
    template = np.where((codes & CAPITAL > 0) & ~figure & (before != MARK), NAME, template)
    template = np.where((codes & UNIT_WORD > 0) & ~figure & (before & FIGURE > 0), UNIT, template)
    template = np.where(figure, NUMBER, template)
    return template, words, np.searchsorted(kept, np.cumsum([len(p) // 8 for p in parts]))


def windows(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` codes."""
    n = max(0, len(codes) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length if n else 0):
        out ^= codes[k:k + n]
        out *= MIX
        out ^= out >> np.uint64(29)
    return out


def _item_windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for item, item_id, text in frame.itertuples(index=False):
            template, words, _ = templates([text])
            originals = [int(w) if t < FIRST_WORD else None
                         for t, w in zip(template, words.view(np.int64))]
            length = min(WINDOW, len(words))
            keys = [windows(codes, length).view(np.int64).tolist() for codes in (words, template)]
            for at, (exact, typed) in enumerate(zip(*keys) if length else ()):
                # A template that is mostly placeholders says too little.
                telling = (template[at:at + length] >= FIRST_WORD).sum() > WINDOW // 2
                for key in {exact, typed} if telling else {exact}:
                    rows.append((item, item_id, len(words), at, key, originals[at:at + length]))
        yield pd.DataFrame(rows, columns=["item", "item_id", "n_words", "place", "key", "originals"])


def _sieve(items: DataFrame) -> np.ndarray:
    """One bit for each value of a hash's first ``SIEVE_BITS`` bits: does a window have it?"""
    place = F.shiftrightunsigned("key", 64 - SIEVE_BITS)
    pages = items.groupBy(F.shiftright(place, PAGE_BITS).alias("page")).agg(
        F.bitmap_construct_agg(place.bitwiseAND((1 << PAGE_BITS) - 1)).alias("bits"))
    sieve = np.zeros((1 << (SIEVE_BITS - PAGE_BITS), 1 << (PAGE_BITS - 3)), dtype=np.uint8)
    for page, bits in pages.collect():
        sieve[page] = np.frombuffer(bits, dtype=np.uint8)
    return sieve.ravel()


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Begin and end of runs of texts with at most ``CHUNK_CHARS`` together, or of one text."""
    begin = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text) > CHUNK_CHARS:
            yield begin, at
            begin, size = at, 0
        size += len(text)
    if texts:
        yield begin, len(texts)


def _known_windows(sieve: np.ndarray, lengths: list[int]):
    """Finds the windows of texts that may be in the benchmark."""
    def windows_of(own: pa.RecordBatch, texts: list[str]) -> Iterator[pa.RecordBatch]:
        template, words, ends = templates(texts)
        for length, codes in product(lengths, (words, template)):
            keys = windows(codes, length)
            bit = keys >> np.uint64(64 - SIEVE_BITS)
            at = np.flatnonzero(sieve[bit >> np.uint64(3)] >> (bit & np.uint64(7)) & np.uint64(1))
            owner = np.searchsorted(ends, at, side="right")
            inside = at + length <= ends[owner]
            at, owner = at[inside], owner[inside]
            held = words[at[:, None] + np.arange(length)].view(np.int64)
            columns = {"at": pa.array(at), "key": pa.array(keys[at].view(np.int64)),
                       "words": pa.ListArray.from_arrays(
                           np.arange(len(at) + 1, dtype=np.int32) * length, held.ravel())}
            found = own.take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([*found.columns, *columns.values()],
                                             names=[*found.schema.names, *columns])

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, own = batch["text"].to_pylist(), batch.drop_columns(["text"])
            for begin, end in _chunks(texts):
                yield from windows_of(own.slice(begin, end - begin), texts[begin:end])

    return known


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The columns of ``docs`` but text, item_id, share and reworked for each item in each text.

    Every row of (item_id, text) is an item of its own, also if several share an
    id.  Items without an id or a word are not searched.  A null text holds nothing.
    """
    spark = docs.sparkSession
    path = f"{work_dir(spark, 'benchmark')}/windows"
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long"), "text").distinct()
    items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text").mapInPandas(
        _item_windows, ITEM_WINDOWS).write.parquet(path)
    items = spark.read.schema(ITEM_WINDOWS).parquet(path)

    lengths = [r[0] for r in items.select(F.size("originals")).distinct().collect()]  # 8 at most

    own = [c for c in docs.columns if c != "text"]
    texts = docs.where("text is not null").select(
        F.monotonically_increasing_id().alias("row"), *own, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.drop("text").schema)
    known = texts.mapInArrow(_known_windows(_sieve(items), lengths),
                              f"{schema}, at long, key long, words array<long>")
    pairs = F.zip_with("originals", "words", lambda a, b: F.when(
        a.isNotNull(), F.struct(a.alias("old"), b.alias("new"))))
    group = ["row", *own, "item", "item_id", "n_words"]
    lines = known.join(items, "key").where(F.size("words") == F.size("originals")).groupBy(*group, (F.col("at") - F.col("place")).alias("shift")).agg(
        F.array_distinct(F.flatten(F.collect_list(F.array_compact(pairs)))).alias("values"),
        F.array_distinct(F.flatten(F.collect_list(F.sequence(
            F.col("place"), F.col("place") + F.size("words") - 1)))).alias("places"))
    agreed = lines.where(F.size("values") == F.size(F.array_distinct(F.col("values.old"))))
    return agreed.groupBy(*group).agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("n_words")).alias("share"),
        F.max(F.exists("values", lambda v: v["old"] != v["new"])).alias("reworked")).where(
        F.col("share") >= LEAST_SHARE).select(*own, "item_id", "share", "reworked")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share, reworked) for each benchmark item in each document."""
    return leaks(docs.select("doc_id", "text"), benchmark)


def drop_contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    text_hash = F.xxhash64("text")
    path = f"{work_dir(docs.sparkSession, 'leaks')}/documents"
    # Written first, so that the join knows how few they are.
    leaks(docs.select("doc_id", text_hash.alias("text_hash"), "text"), benchmark).select(
        F.col("doc_id").alias("leaked_id"), "text_hash").distinct().write.parquet(path)
    leaked = docs.sparkSession.read.parquet(path)
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["leaked_id"])
                     & (F.xxhash64(docs["text"]) == leaked["text_hash"]), "left_anti")
