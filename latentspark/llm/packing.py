"""Best-fit packing of documents into sequences of a fixed length.

Documents are tokenized where they lie; only (document, piece, length) rows
travel on.  They are dealt at random into groups of about ``GROUP_PIECES``,
each packed by one task: best fit first, longest piece first, then a local
search over the sequences that still have room.  The search shifts tokens from
the emptiest sequence to fuller ones by moving a piece, exchanging one for one
or giving two for one.  Each step raises the sum of squared fills, so it ends,
and it empties sequences.  A group leaves at most a few sequences underfull,
whatever the size of the table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from latentspark.llm.tokens import default_tokenizer, encoder
from latentspark.session import ensure_checkpoint_dir

CAPACITY = 2048
SEPARATOR_ID = 0
GROUP_PIECES = 8192
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document of (doc_id, text).

    A document is its text's ids and one separator.  Only documents longer
    than ``capacity`` are cut.  A null text counts as empty; repeated rows and
    rows without an id each give their own pieces.
    """
    end = np.array([SEPARATOR_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence number of each piece, in as few sequences as the search finds."""
    bins = _best_fit(lengths, capacity)
    fills = np.bincount(bins, weights=lengths).astype(np.int64)
    _empty_bins(lengths, bins, fills, capacity)
    return bins


def _best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Longest piece first, each into the fullest sequence that has room for it."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0  # bit r of rooms: some sequence has room r
    out = np.empty(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, k, made = capacity, made, made + 1
        out[i] = k
        by_room[room - need].append(k)
        rooms |= 1 << (room - need)
    return out


def _empty_bins(lengths, bins, fills, capacity) -> None:
    """Local search over the underfull sequences, emptiest first, until none empties."""
    while True:
        open_bins = np.flatnonzero((fills > 0) & (fills < capacity))
        items = np.flatnonzero(np.isin(bins, open_bins))
        # A piece of length 0 in every sequence stands for "take nothing back".
        size = np.concatenate([lengths[items], np.zeros(len(open_bins), dtype=np.int64)])
        owner = np.concatenate([bins[items], open_bins])
        emptied = 0
        for giver in open_bins[np.argsort(fills[open_bins], kind="stable")]:
            while fills[giver]:
                step = _exchange(giver, size, owner, fills, capacity)
                if step is None:
                    break
                given, taken = step
                taker = owner[taken]
                gain = size[given].sum() - size[taken]
                owner[given] = taker
                if size[taken]:
                    owner[taken] = giver
                fills[taker] += gain
                fills[giver] -= gain
            emptied += not fills[giver]
        bins[items] = owner[:len(items)]
        if not emptied:
            return


def _exchange(giver, size, owner, fills, capacity):
    """The exchange that shifts most tokens out of ``giver``, or None.

    One piece is tried before two; what comes back is one piece or nothing.
    A fuller taker is asked for, so that squared fill rises.
    """
    own = np.flatnonzero((owner == giver) & (size > 0))
    limit = np.where((owner != giver) & (fills[owner] > 0), capacity - fills[owner] + size, -1)
    lead = fills[giver] - fills[owner]
    for count in (1, 2):
        best = None
        for given in combinations(own, count):
            total = size[list(given)].sum()
            gain = total - size
            fits = np.flatnonzero((total <= limit) & (gain > 0) & (gain > lead))
            if len(fits):
                taken = fits[np.argmax(gain[fits])]
                if best is None or gain[taken] > best[0]:
                    best = gain[taken], list(given), taken
        if best:
            return best[1:]
    return None


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY,
                group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    Offsets in a sequence run from 0 without gaps.  Full pieces fill a
    sequence alone.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = f"{PIECES}, sequence_id long, offset long"

    def pack(key, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="pack_group")
        bins = pack_lengths(group["length"].to_numpy(), capacity)
        group["sequence_id"] = (key[0] << 32) + bins
        group = group.sort_values(["sequence_id", "doc_id", "piece"])
        group["offset"] = (group.groupby("sequence_id")["length"].cumsum() - group["length"])
        group["doc_id"] = group["doc_id"].astype("Int64")
        return group

    # The rows' places in the checkpoint deal them out evenly, also repeated ones.
    dealt = pieces.withColumn(
        "pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None,
                   capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents of (doc_id, text) into sequences of at most ``capacity`` tokens."""
    tokenizer = tokenizer or default_tokenizer("word_bpe_49k.json")
    return pack_pieces(document_pieces(docs, tokenizer, capacity), capacity)
