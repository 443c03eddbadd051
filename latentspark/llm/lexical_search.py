"""Exact top documents for keyword queries, with most texts left unread.

The index holds one row for each group of documents of similar size: a bit matrix
with a row for each slot of a Bloom filter and a column for each document.  The
bitwise "and" of a term's slots shows which documents may hold it; a document that
holds it is never missed.  Further slots say whether it may occur twice, three
times and so on.  Each slice adds a weight to its documents, and the sums are upper
bounds of their scores.

A search first scores the documents of the highest bounds exactly, which gives a
score that the last result must reach.  Then it reads and scores every document
whose bound does too.  The others can't be among the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from latentspark.llm.tokens import BoundedMemory
from latentspark.operators.broadcast import broadcast_if_small
from latentspark.operators.ranking import top_k_per_group
from latentspark.session import ensure_checkpoint_dir, work_dir

GROUP = 512  # documents in a bit matrix, or scored at a time
SLOTS_PER_TERM, PROBES = 12, 4
# A term that may occur LEVELS[i] times, but not LEVELS[i + 1], occurs fewer than the latter.
LEVELS = np.array([1, 2, 3, 4, 6, 9, 14, 24, 48, 128])
QUERIES = 256  # scored together; more are taken in turn
MIX = np.uint64(0x9E3779B97F4A7C15)

# Lower-case letters, digits and all bytes above ASCII stay; the rest separates terms.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

_term_hashes = BoundedMemory(lambda term: xxhash.xxh64_digest(term), limit=200_000, use="search")


def term_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ascending hashes of a text's terms and how often each occurs."""
    found = b"".join(map(_term_hashes.__getitem__, text.translate(_FOLD).split()))
    return np.unique(np.frombuffer(found, dtype=np.uint64), return_counts=True)


def _slots(terms: np.ndarray, level: np.ndarray, size: int) -> np.ndarray:
    """The slots (terms x PROBES) of each term at a level, in a filter of ``size`` slots."""
    key = (terms ^ (level.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) * MIX
    key ^= key >> np.uint64(32)
    step = key * MIX | np.uint64(1)
    return ((key[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) >> np.uint64(20)) % np.uint64(size)


def _levels(counts: np.ndarray) -> np.ndarray:
    """How many of LEVELS each count reaches."""
    return np.searchsorted(LEVELS, counts, side="right")


def _matrix(group: list[tuple]) -> tuple[int, bytes]:
    """(slots, bit matrix) of documents given as (terms, counts)."""
    reached = [_levels(counts) for _, counts in group]
    size = SLOTS_PER_TERM * max(8, max(int(r.sum()) for r in reached)) | 1
    bits = np.zeros((size, -(-len(group) // 8)), dtype=np.uint8)
    for column, ((terms, _), n) in enumerate(zip(group, reached)):
        level = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        slots = _slots(np.repeat(terms, n), level, size).ravel()
        bits[slots, column // 8] |= np.uint8(128 >> column % 8)
    return size, bits.tobytes()


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        docs = [term_counts(text) for text in batch["text"]]
        # Sizes in a group differ by less than a factor of two, so short texts get short columns.
        sizes = np.array([len(terms).bit_length() for terms, _ in docs])
        groups = [np.flatnonzero(sizes == size) for size in np.unique(sizes[sizes > 0])]
        for part in (alike[k:k + GROUP] for alike in groups for k in range(0, len(alike), GROUP)):
            group = [docs[k] for k in part]
            terms, held = np.unique(np.concatenate([t for t, _ in group]), return_counts=True)
            size, bits = _matrix(group)
            lengths = np.array([counts.sum() for _, counts in group], dtype=np.int64)
            yield pd.DataFrame({
                "docs": [len(group)], "length": [int(lengths.sum())], "slots": [size], "bits": [bits],
                "keys": [batch["key"].to_numpy()[part].tobytes()], "lengths": [lengths.tobytes()],
                "terms": [terms.tobytes()], "held": [held.astype(np.int64).tobytes()]})


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.cast("binary").alias("text"),
                       F.xxhash64("doc_id", text).alias("key"))


def write_index(docs: DataFrame, path: str) -> None:
    """Write the index of (doc_id, text); null texts have no terms and are left out."""
    (_texts(docs).select("key", "text").mapInPandas(
        _build, "docs long, length long, slots long, bits binary, keys binary, lengths binary, "
                "terms binary, held binary").write.parquet(path))


class QueryBlock:
    """Queries with the weights of their terms; all numbers stay exact in doubles."""

    def __init__(self, queries: list[tuple], n_docs: int, length: int):
        self.ids = [item for item, _ in queries]
        self.n_docs, self.length = n_docs, length
        terms = [term_counts((text or "").encode())[0] for _, text in queries]
        self.terms = np.unique(np.concatenate(terms)) if terms else np.zeros(0, dtype=np.uint64)
        self.asked = np.zeros((len(self.terms), len(queries)))
        for column, found in enumerate(terms):
            self.asked[np.searchsorted(self.terms, found), column] = 1

    def weigh(self, held: np.ndarray) -> None:
        """Set the terms' weights from the numbers of documents that hold them."""
        weight = [math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * int(n) + 1))) for n in held]
        self.asked *= np.array(weight, dtype=float)[:, None]

    def gain(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to the score of a document of that length."""
        measure = 50 + (50 * lengths * self.n_docs) // max(self.length, 1)
        return (1_000_000_000 * counts) // (1000 * counts + 20 * measure)

    def bounds(self, row) -> np.ndarray:
        """Upper bounds of the scores (documents x queries) of an index row's documents."""
        n = row.docs
        lengths = np.frombuffer(row.lengths, dtype=np.int64)
        bits = np.frombuffer(row.bits, dtype=np.uint8).reshape(row.slots, -1)
        gains = np.zeros((n, len(self.terms)))
        may = np.ones((len(self.terms), n), dtype=bool)
        for level, _ in enumerate(LEVELS):
            at = np.flatnonzero(may.any(axis=1))  # a term that can't occur n times can't occur more often
            if not len(at):
                break
            slices = bits[_slots(self.terms[at], np.full(len(at), level), row.slots)]
            held = np.unpackbits(np.bitwise_and.reduce(slices, axis=1), axis=1, count=n).astype(bool)
            may[at] &= held
            most = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else lengths
            gain = self.gain(np.minimum(most, lengths), lengths)
            term, doc = np.nonzero(may)
            gains[doc, term] = gain[doc]
        return gains @ self.asked

    def scores(self, texts: pd.Series) -> np.ndarray:
        """Exact scores (documents x queries)."""
        gains = np.zeros((len(texts), len(self.terms)))
        for k, text in enumerate(texts):
            terms, counts = term_counts(text)
            at = np.searchsorted(self.terms, terms)
            known = at < len(self.terms)
            known[known] = self.terms[at[known]] == terms[known]
            gains[k, at[known]] = self.gain(counts[known], counts.sum())
        return gains @ self.asked


def _held(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """The number of documents that hold each of ``terms``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for packed, held in zip(batch["terms"], batch["held"]):
                known = np.frombuffer(packed, dtype=np.uint64)
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                total += np.where(known[at] == terms, np.frombuffer(held, dtype=np.int64)[at], 0)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"term": used, "n": total[used]})

    out = np.zeros(len(terms), dtype=np.int64)
    # At most one row for each term of a block of queries reaches the Spark driver.
    for row in (index.select("terms", "held").mapInPandas(count, "term long, n long")
                .groupBy("term").agg(F.sum("n").alias("n")).collect()):
        out[row["term"]] = row["n"]
    return out


def _best_bounds(index: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    """(key) of the ``k`` documents of the highest bounds for each query."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                bounds = block.bounds(row)
                best = np.argsort(-bounds, axis=0, kind="stable")[:k]
                query = np.tile(np.arange(bounds.shape[1]), len(best))
                yield pd.DataFrame({"query": query, "bound": np.take_along_axis(bounds, best, 0).ravel(),
                                    "key": np.frombuffer(row.keys, dtype=np.int64)[best.ravel()]})

    found = (index.select("docs", "slots", "bits", "keys", "lengths")
             .mapInPandas(find, "query int, bound double, key long").where("bound > 0"))
    return top_k_per_group(found, ["query"], [F.col("bound").desc(), F.col("key")], k).select("key").distinct()


def _reachable(index: DataFrame, block: QueryBlock, least: np.ndarray) -> DataFrame:
    """(key) of every document whose bound is at least ``least`` for some query."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                near = (block.bounds(row) >= least).any(axis=1)
                yield pd.DataFrame({"key": np.frombuffer(row.keys, dtype=np.int64)[near]})

    return (index.select("docs", "slots", "bits", "keys", "lengths").mapInPandas(find, "key long").distinct())


def _score(texts: DataFrame, block: QueryBlock, least: np.ndarray, k: int) -> DataFrame:
    """(query, rank, doc_id, score): the ``k`` best of ``texts`` that reach ``least``."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), GROUP):
                part = batch.iloc[begin:begin + GROUP]
                scores = block.scores(part["text"])
                doc, query = np.nonzero(scores >= least)
                yield pd.DataFrame({"query": query, "doc_id": part["doc_id"].astype("Int64").array[doc],
                                    "score": scores[doc, query].astype(np.int64)})

    found = texts.select("doc_id", "text").mapInPandas(score, "query int, doc_id long, score long")
    return top_k_per_group(found, ["query"], [F.col("score").desc(), F.col("doc_id")], k)


def _search_block(docs: DataFrame, index: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    texts, some = _texts(docs), np.ones(len(block.ids))
    # At most k keys a query, so they can be sent to every task.
    first = texts.join(F.broadcast(_best_bounds(index, block, k)), "key", "left_semi")
    last = _score(first, block, some, k).where(F.col("rank") == k).select("query", "score").collect()
    for row in last:
        some[row["query"]] = row["score"]
    rest = broadcast_if_small(_reachable(index, block, some).checkpoint())
    return _score(texts.join(rest, "key", "left_semi"), block, some, k)


def search(docs: DataFrame, queries: DataFrame, index_path: str, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each (item_id, text).

    ``index_path`` holds the index of the same ``docs``.  Only scores above 0 count;
    equal ones go by ascending doc_id, null first.  Each row of ``queries`` is a query
    of its own; one without terms that occur gives no rows.
    """
    spark: SparkSession = docs.sparkSession
    ensure_checkpoint_dir(spark)
    index = spark.read.parquet(index_path)
    totals = index.agg(F.sum("docs"), F.sum("length")).first()
    found, block = None, []

    def answer() -> DataFrame:
        asked = QueryBlock(block, totals[0] or 0, totals[1] or 0)
        asked.weigh(_held(index, asked.terms))
        names = spark.createDataFrame([(n, item) for n, item in enumerate(asked.ids)], "query int, item_id long")
        part = _search_block(docs, index, asked, k).join(F.broadcast(names), "query")
        return part.select("item_id", "rank", "doc_id", "score")

    for row in queries.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append(tuple(row))
        if len(block) == QUERIES:
            found, block = answer() if found is None else found.unionByName(answer()), []
    if block or found is None:
        found = answer() if found is None else found.unionByName(answer())
    return found


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """Index ``docs`` in a fresh shared folder and search them."""
    path = f"{work_dir(docs.sparkSession, 'search')}/index"
    write_index(docs, path)
    return search(docs, queries, path, k)
