"""Near-duplicate documents by consistent weighted sampling.

A document is the set of its five-word shingles, the k-th repeat of one being
an element of its own, weighted by inverse document frequency.  Two documents'
samples agree with a probability equal to their weighted Jaccard similarity.
Bands of samples put likely pairs into one bucket; within a bucket, leaders are
compared with the other members, never all with all, and only a similarity of
at least ``SIMILARITY`` links.  Where a bucket stays in several classes, two bounds
tell which pairs can still reach the threshold: what a document has for itself, and
the shingles that only one of two bitmaps shows.  Only those pairs are compared.

Document frequencies are kept in a fixed number of hashed counters.  They tell
common passages from the rest at any corpus size, since both a passage's count
and the counters' background grow with the number of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from latentspark.llm.components import connected_components
from latentspark.llm.tokens import BoundedMemory
from latentspark.operators.broadcast import broadcast_if_small
from latentspark.session import ensure_checkpoint_dir, free_disk, work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 12, 4  # a pair at the threshold meets with a chance of 0.998
COUNTER_BITS = 18
RARE_BONUS = 0.25  # how much more the rarest shingle weighs than one that all documents have
FIRST_LEADERS, MORE_LEADERS = 16, 8
BLOCK = 1 << 16
BITMAP_LONGS = 32  # 2,048 bits; longer texts fill them, which makes the bound weaker, never wrong
WORD = re.compile(r"\w+")
MIX = np.uint64(0x9E3779B97F4A7C15)

_span_hashes = BoundedMemory(lambda span: np.array(
    [xxhash.xxh64_intdigest(w) for w in WORD.findall(span)], dtype=np.uint64).tobytes(),
    limit=40_000, use="shingles")


def shingle_set(text: str) -> np.ndarray:
    """Ascending 32-bit hashes of a text's shingles; a shorter text is one shingle."""
    words = np.frombuffer(b"".join(map(_span_hashes.__getitem__, text.lower().split())), np.uint64)
    n = max(1, len(words) - SHINGLE_WORDS + 1) if len(words) else 0
    out = np.zeros(n, dtype=np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        out = (out ^ words[k:k + n]) * MIX
        out ^= out >> np.uint64(31)
    out = np.sort((out >> np.uint64(32)).astype(np.uint32))
    again = np.flatnonzero(out[1:] == out[:-1]) + 1
    if len(again):
        first = np.searchsorted(out, out[again])
        repeat = (again - first).astype(np.uint64)
        out = out.copy()
        out[again] = ((out[again] + repeat) * MIX >> np.uint64(32)).astype(np.uint32)
        out = np.unique(out)
    return out


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, content, shingles): ``content`` is equal for equal shingle sets.

    Texts without a word are compared as they stand; null counts as empty.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch["text"]]
            packed = [s.tobytes() for s in sets]
            batch["content"] = np.array(
                [xxhash.xxh64_intdigest(p or "text" + t) for p, t in zip(packed, batch["text"])],
                dtype=np.uint64).view(np.int64)
            batch["shingles"] = packed
            batch["doc_id"] = batch["doc_id"].astype("Int64")
            yield batch.drop(columns="text")

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"),
                       text.alias("text"))
    return rows.mapInPandas(
        build, "doc_id long, text_hash long, content long, shingles binary")


def shingle_weights(prints: DataFrame) -> np.ndarray:
    """The weight by counter of a shingle's hash, from all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, docs = np.zeros(1 << COUNTER_BITS, dtype=np.int64), 0
        for batch in batches:
            docs += len(batch)
            found = np.frombuffer(b"".join(batch["shingles"]), dtype=np.uint32)
            total += np.bincount(found >> np.uint32(32 - COUNTER_BITS), minlength=len(total))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"counter": np.append(used, -1), "n": np.append(total[used], docs)})

    # At most one row a counter reaches the Spark driver.
    rows = (prints.select("shingles").mapInPandas(count, "counter int, n long")
            .groupBy("counter").agg(F.sum("n").alias("n")).collect())
    counts, docs = np.zeros(1 << COUNTER_BITS), 1
    for r in rows:
        if r["counter"] < 0:
            docs = r["n"]
        else:
            counts[r["counter"]] = r["n"]
    rarity = np.log((1 + docs) / (1 + np.minimum(counts, docs))) / np.log(1 + max(docs, 1))
    return (1 + RARE_BONUS * rarity).astype(np.float32)


def _gamma_quantiles() -> np.ndarray:
    """65,536 equally likely values of a Gamma(2, 1) variable."""
    x = np.concatenate([np.geomspace(1e-6, 1, 20_000), np.linspace(1, 30, 40_000)[1:]])
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x)


class WeightedSampler:
    """Improved consistent weighted sampling with draws looked up by hash."""

    def __init__(self, weights: np.ndarray):
        gamma = _gamma_quantiles()
        self.log_weights = np.log(weights)
        self.rate, self.log_c = gamma.astype(np.float32), np.log(gamma).astype(np.float32)
        self.keys = np.random.default_rng(7).integers(
            1, 1 << 63, BANDS * BAND_SAMPLES, dtype=np.uint64) | np.uint64(1)

    def samples(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each set, which begin at ``starts``, its samples as 32-bit values."""
        log_weight = self.log_weights[shingles >> np.uint32(32 - COUNTER_BITS)]
        mixed = shingles.astype(np.uint64) * MIX
        mixed ^= mixed >> np.uint64(32)
        out = np.empty((len(starts), len(self.keys)), dtype=np.float32)
        for k, key in enumerate(self.keys):
            draw = (mixed * key).view(np.uint16).reshape(-1, 4)
            rate = self.rate[draw[:, 3]]
            shift = draw[:, 1] * np.float32(1 / (1 << 16))
            level = np.floor(log_weight / rate + shift)
            # The smallest value names both the shingle and its weight's level.
            value = self.log_c[draw[:, 2]] - rate * (level - shift + 1)
            out[:, k] = np.minimum.reduceat(value, starts)
        return out.view(np.uint32)


def _blocks(nodes: pd.Series, shingles: pd.Series) -> Iterator[tuple[np.ndarray, list]]:
    """(nodes, sets) of a batch in runs of about ``BLOCK`` shingles, or one longer set."""
    nodes, begin, size, part = nodes.to_numpy(), 0, 0, []
    for end, packed in enumerate(shingles, 1):
        part.append(np.frombuffer(packed, dtype=np.uint32))
        size += len(part[-1])
        if size >= BLOCK or end == len(nodes):
            yield nodes[begin:end], part
            begin, size, part = end, 0, []


def buckets(prints: DataFrame, weights: np.ndarray) -> DataFrame:
    """(bucket, node): the content of each text with shingles, in each of its bands."""

    def band(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = WeightedSampler(weights)
        for batch in batches:
            for node, part in _blocks(batch["content"], batch["shingles"]):
                starts = np.cumsum([0] + [len(s) for s in part[:-1]])
                found = sampler.samples(np.concatenate(part), starts).astype(np.uint64)
                found = found.reshape(len(part), BANDS, BAND_SAMPLES)
                keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64) * MIX, (len(part), 1))
                for k in range(BAND_SAMPLES):
                    keys = (keys ^ found[:, :, k]) * MIX
                    keys ^= keys >> np.uint64(31)
                yield pd.DataFrame({"bucket": keys.ravel().view(np.int64),
                                    "node": np.repeat(node, BANDS)})

    return (prints.where(F.length("shingles") > 0).select("content", "shingles")
            .mapInPandas(band, "bucket long, node long"))


def similar(pairs: DataFrame, sets: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The pairs (a, b) whose weighted Jaccard similarity is at least ``least``."""

    @F.pandas_udf("double")
    def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
        def weigh(s):
            return weights[s >> np.uint32(32 - COUNTER_BITS)].sum(dtype=np.float64)

        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
            shared = weigh(np.intersect1d(a, b, assume_unique=True))
            out.append(shared / (weigh(a) + weigh(b) - shared))
        return pd.Series(out, dtype=float)

    named = [sets.select(F.col("node").alias(n), F.col("shingles").alias(f"{n}_set")) for n in "ab"]
    return (pairs.join(named[0], "a").join(named[1], "b")
            .where(jaccard("a_set", "b_set") >= least).select("a", "b"))


def shared_weights(sets: DataFrame, weights: np.ndarray) -> DataFrame:
    """(node, total, shared): a set's weight, and that of its shingles which other sets hold.

    Two sets can't have more in common than either one's ``shared``.
    """

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, part in _blocks(batch["node"], batch["shingles"]):
                found = np.concatenate(part)
                yield pd.DataFrame({
                    "node": np.repeat(node, [len(s) for s in part]), "shingle": found.astype(np.int64),
                    "weight": weights[found >> np.uint32(32 - COUNTER_BITS)].astype(np.float64)})

    rows = sets.select("node", "shingles").mapInPandas(
        explode, "node long, shingle long, weight double")
    own = (rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node"),
                                       F.min("weight").alias("weight"))
           .where("n = 1").groupBy("node").agg(F.sum("weight").alias("own")))
    return (rows.groupBy("node").agg(F.sum("weight").alias("total")).join(own, "node", "left")
            .select("node", "total", (F.col("total") - F.coalesce("own", F.lit(0.0))).alias("shared")))


def bitmaps(sets: DataFrame) -> DataFrame:
    """(node, bits): each set's shingles, hashed into a bitmap of longs."""

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.zeros((len(batch), BITMAP_LONGS * 64), dtype=np.uint8)
            for row, packed in enumerate(batch["shingles"]):
                bits[row, np.frombuffer(packed, np.uint32) % np.uint32(bits.shape[1])] = 1
            yield pd.DataFrame({"node": batch["node"], "bits": list(np.packbits(bits, axis=1).view(np.int64))})

    return sets.select("node", "shingles").mapInPandas(draw, "node long, bits array<long>")


def _can_reach(least: float) -> Column:
    """Whether two open members may have a similarity of ``least``.

    Each bit that one bitmap alone shows stands for a shingle that the other set
    lacks, and no shingle weighs less than 1.
    """

    def alone(one: str, other: str) -> Column:
        return sum((F.bit_count(F.col(one)[k].bitwiseAND(F.bitwise_not(F.col(other)[k])))
                    for k in range(BITMAP_LONGS)), F.lit(0))

    both = F.col("total") + F.col("its_total")
    most = F.least("shared", "its_shared")
    closest = F.least(F.col("total") - alone("bits", "its_bits"), F.col("its_total") - alone("its_bits", "bits"))
    return (most >= least * (both - most)) & (closest >= least * (both - closest))


def _in_mixed_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes, with ``component`` and the bucket's size."""
    labelled = (members.drop("size", "component").join(classes, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    mixed = (labelled.groupBy("bucket")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                  F.count("*").alias("size"))
             .where("low <> high").select("bucket", "size"))
    return labelled.join(mixed, "bucket")


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, text_hash, class_id, kept) for each row of (doc_id, text).

    ``class_id`` is the smallest doc_id that links reach, itself included.  ``kept``
    marks the row with that id; of several, the text of the smallest hash.  Rows
    without an id are never kept beside one that has an id.  Rows with equal id and
    text are marked alike.
    """
    spark = docs.sparkSession
    least = similarity - 1e-6  # sums in another order may differ in their last digits
    ensure_checkpoint_dir(spark)
    path = work_dir(spark, "fingerprints")
    fingerprints(docs).write.parquet(f"{path}/prints")
    prints = spark.read.parquet(f"{path}/prints")
    weights = shingle_weights(prints)

    # Copies collapse here: from now on a node is one distinct shingle set.
    members = buckets(prints, weights).distinct()
    sizes = (members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("first"))
             .where("size > 1"))
    members = members.join(sizes, "bucket").checkpoint()
    nodes = members.select("node").distinct()
    (prints.select(F.col("content").alias("node"), "shingles").join(nodes, "node", "left_semi")
     .dropDuplicates(["node"]).write.parquet(f"{path}/sets"))
    sets = spark.read.parquet(f"{path}/sets")

    pairs = members.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b"))
    classes = connected_components(similar(pairs.distinct(), sets, weights, similarity))
    free_disk(spark)
    leaders = FIRST_LEADERS
    # A bucket of several classes gets more leaders, until all its members have been one.
    open_members = _in_mixed_buckets(members.where("size > 2"), classes).checkpoint()
    open_sets = sets.join(open_members.select("node").distinct(), "node").checkpoint()
    shares = shared_weights(open_sets, weights)
    open_members = (open_members.join(shares.join(bitmaps(open_sets), "node"), "node")
                    .where(F.col("shared") >= least * F.col("total")))
    while True:
        labelled = _in_mixed_buckets(open_members, classes).checkpoint()
        if labelled.isEmpty():
            break
        chosen = labelled.where(
            (F.col("size") <= leaders)
            | (F.pmod(F.xxhash64("bucket", "node"), F.col("size")) < leaders)).select(
            "bucket", *(F.col(c).alias(f"its_{c}") for c in ("node", "component", "total", "shared", "bits")))
        pairs = (labelled.join(chosen, "bucket").where(
            (F.col("component") != F.col("its_component")) & _can_reach(least))
            .select(F.least("node", "its_node").alias("a"), F.greatest("node", "its_node").alias("b")))
        new = similar(pairs.distinct(), open_sets, weights, similarity)
        # The classes so far are links enough between their members.
        classes = connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                       .unionByName(new))
        free_disk(spark)
        open_members = labelled.where(F.col("size") > leaders)
        leaders *= MORE_LEADERS

    rows = prints.select("doc_id", "text_hash", "content")
    rows = (rows.join(classes.withColumnRenamed("node", "content"), "content", "left")
            .withColumn("component", F.coalesce("component", "content")))
    best = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    lowest = rows.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.min(best).alias("best"))
    return (rows.join(lowest, "component")
            .select("doc_id", "text_hash", "class_id", (best == F.col("best")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with one row left of each class.

    Only ids and hashes are shuffled, and the rows that occur again in full.
    """
    classes = duplicate_classes(docs, similarity).select(F.struct("doc_id", "text_hash").alias("row"), "kept")
    rows = (classes.groupBy("row").agg(F.first("kept").alias("kept"), F.count("*").alias("copies"))
            .where("not kept or copies > 1").checkpoint())
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.struct(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("row"), F.struct("*").alias("doc"))
    once = keyed.join(broadcast_if_small(rows.select("row")), "row", "left_anti")
    again = (keyed.join(broadcast_if_small(rows.where("kept").select("row")), "row", "left_semi")
             .groupBy("row").agg(F.first("doc").alias("doc")))
    return once.select("doc.*").unionByName(again.select("doc.*"))
