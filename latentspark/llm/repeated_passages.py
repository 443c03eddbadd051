"""Removes passages of twenty or more words that stand earlier in the collection.

Seeds: of the thirteen eight-word groups in every window of twenty words, the one
of the smallest hash is its anchor, so equal windows have equal anchors wherever
they stand.  Neighbouring windows mostly share one, which leaves a seed for about
seven words.  Only anchors that occur again are looked at further.

Extension: a seed stands for a run of windows around its anchor.  Equal runs match
as a whole, and only the earliest of them is extended window by window, and only
where its anchor also has other surroundings.  What matches an earlier place is
merged into maximal passages and cut.  Each window is compared with the earliest
of its kind alone, so a passage that very many documents share costs no more than
its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from latentspark.llm.tokens import BoundedMemory
from latentspark.session import ensure_checkpoint_dir, free_disk, work_dir

WINDOW, ANCHOR = 20, 8
BLOCK = 1 << 18  # words looked at together, unless one text has more
MIX, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

_word_hashes = BoundedMemory(lambda word: xxhash.xxh64_digest(word), limit=200_000, use="passages")


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of neighbours from their own; the order counts."""
    both = (left * MIX + right) * STEP
    both ^= both >> np.uint64(32)
    return both * MIX


def window_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each eight and of each twenty words in a row."""
    sums = [words]
    for width in (1, 2, 4, 8):
        sums.append(_pair(sums[-1][:-width], sums[-1][width:]))
    _, _, four, eight, sixteen = sums
    return eight, _pair(sixteen[:len(four) - 16], four[16:])


def _blocks(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """(rows, word counts, word hashes) of texts with a window, in blocks."""
    part, sizes, kept, held = [], [], [], 0
    for at, text in enumerate(batch["text"]):
        words = text.split()
        if len(words) >= WINDOW:
            part.append(b"".join(map(_word_hashes.__getitem__, words)))
            sizes.append(len(words))
            kept.append(at)
            held += len(words)
        if kept and (held >= BLOCK or at == len(batch) - 1):
            yield batch.iloc[kept], np.array(sizes), np.frombuffer(b"".join(part), dtype=np.uint64)
            part, sizes, kept, held = [], [], [], 0


def _windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start in the text, start in the block) of each window that lies in one text."""
    counts = sizes - WINDOW + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return row, start, start + (np.cumsum(sizes) - sizes)[row]


def _seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rows, sizes, words in _blocks(batch):
            eight, twenty = window_hashes(words)
            row, start, at = _windows(sizes)
            choices = np.lib.stride_tricks.sliding_window_view(eight, WINDOW - ANCHOR + 1)
            anchor = choices.argmin(axis=1)[at] + at  # the first of equal ones
            first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            size = np.diff(np.append(first, len(anchor)))
            run = _pair(_pair(twenty[at[first]], twenty[at[first + size - 1]]), size.astype(np.uint64))
            yield pd.DataFrame({
                "anchor": eight[anchor[first]].view(np.int64), "run": run.view(np.int64),
                "doc_id": rows["doc_id"].array[row[first]], "version": rows["version"].array[row[first]],
                "start": start[first].astype(np.int32), "size": size.astype(np.int32)})


def _extensions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rows, sizes, words in _blocks(batch):
            twenty = window_hashes(words)[1]
            begins = np.cumsum(sizes) - sizes
            for at, (doc_id, version, runs) in enumerate(zip(rows["doc_id"].array, rows["version"], rows["runs"])):
                start = _covered(runs)
                yield pd.DataFrame({
                    "window": twenty[begins[at] + start].view(np.int64),
                    "doc_id": pd.array([doc_id] * len(start), dtype="Int64"), "version": np.int32(version),
                    "start": start.astype(np.int32)})


def _covered(runs: np.ndarray) -> np.ndarray:
    """The starts in runs that are packed as start * 2^16 + size."""
    runs = np.asarray(runs, dtype=np.int64)
    first, size = runs >> 16, runs & 0xFFFF
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, runs in zip(batch["text"], batch["runs"]):
            words = text.split()
            total = len(words)
            if runs is not None and len(runs):
                edge = np.zeros(total + 1, dtype=np.int32)
                start = np.unique(_covered(runs))
                edge[start] += 1
                edge[start + WINDOW] -= 1
                words = [w for w, n in zip(words, np.cumsum(edge)) if not n]
            out.append((b" ".join(words), total, total - len(words)))
        kept, total, removed = zip(*out) if out else ((), (), ())
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text": kept,
                            "n_words": total, "n_removed": removed})


PLACE = "doc_id long, version int, start int"


def _place() -> Column:
    return F.struct("doc_id", "version", "start")


def _by_document(runs: DataFrame) -> DataFrame:
    """(doc, runs): a document's runs, which are no more than its words."""
    packed = F.col("start").cast("long") * 65536 + F.col("size")
    return runs.groupBy(F.struct("doc_id", "version").alias("doc")).agg(F.collect_list(packed).alias("runs"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for each row of (doc_id, text).

    Words are what white space of ASCII separates.  A word goes if any twenty words
    in a row that hold it also start earlier: in a document of a smaller id, or
    before in the same one.  The rest is joined by single spaces.  Null counts as
    an empty text, and a null id as the smallest.  Of rows that share an id, texts
    are ordered by hash, and equal rows count as one document.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    path = work_dir(spark, "passages")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.hash(text).alias("version"),
                        text.cast("binary").alias("text"))
    (texts.mapInPandas(_seeds, f"anchor long, run long, {PLACE}, size int")
     .write.parquet(f"{path}/seeds"))
    seeds = spark.read.parquet(f"{path}/seeds")
    # Grouped sides are checkpointed before they are joined: Spark only splits the rows of a
    # frequent key over several tasks where both sides of a join come straight from a shuffle.
    again = seeds.groupBy("anchor").count().where("count > 1").select("anchor").checkpoint()
    seeds.join(again, "anchor").write.parquet(f"{path}/repeated")
    free_disk(spark, f"{path}/seeds")
    seeds = spark.read.parquet(f"{path}/repeated")

    firsts = seeds.groupBy("run").agg(F.min(_place()).alias("first")).checkpoint()
    mixed = (seeds.groupBy("anchor").agg(F.min("run").alias("low"), F.max("run").alias("high"))
             .where("low <> high").select("anchor", F.lit(True).alias("mixed"))).checkpoint()
    marked = (seeds.join(firsts, "run").join(mixed, "anchor", "left")
              .withColumn("later", _place() > F.col("first")).where("later or mixed")
              .select("doc_id", "version", "start", "size", "later"))
    marked.write.parquet(f"{path}/marked")
    free_disk(spark, f"{path}/repeated")
    marked = spark.read.parquet(f"{path}/marked")

    keyed = texts.select(F.struct("doc_id", "version").alias("doc"), "text")
    windows = (keyed.join(_by_document(marked.where("not later")), "doc")
               .select("doc.*", "text", "runs").mapInPandas(_extensions, f"window long, {PLACE}"))
    windows.write.parquet(f"{path}/windows")
    free_disk(spark)
    windows = spark.read.parquet(f"{path}/windows")
    earliest = (windows.groupBy("window").agg(F.min(_place()).alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n").checkpoint())
    matches = (windows.join(earliest, "window").where(_place() > F.col("first"))
               .select("doc_id", "version", "start", F.lit(1).alias("size")))
    found = matches.unionByName(marked.where("later").drop("later"))
    return (keyed.join(_by_document(found), "doc", "left").select("doc.doc_id", "text", "runs")
            .mapInPandas(_cut, "doc_id long, text binary, n_words long, n_removed long")
            .withColumn("text", F.col("text").cast("string")))
