"""Binary files of token ids that readers decompress in part.

A file is a sequence of independent zstandard frames of whole documents' ids
(little-endian unsigned 32-bit), a skippable frame with the directory (an Arrow
table of doc_id and n_tokens in order) and, last, a seek table in the seekable
zstandard format: each frame's compressed size, plain size and checksum.  A
reader fetches the file's tail, finds a document's frame and decompresses that
frame alone.  Any zstandard tool can decompress a whole file.

Spark's text writer commits the files, so a lost or repeated task leaves no
partial output, and any store that Spark can write to will do.  It puts a line
end after each value; that byte is set to the last byte of the seek table.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from latentspark.llm.tokens import default_tokenizer, encoder
from latentspark.session import ensure_checkpoint_dir, work_dir

END_ID = 2
FRAME_BYTES = 1 << 20
FILE_BYTES = 32 << 20  # plain ids in a file, unless one document has more
LEVEL = 3

SKIPPABLE = 0x184D2A50  # magic number of a frame that decoders pass over
SEEK_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1  # the last four bytes of a seekable file
HAS_CHECKSUMS = 0x80


def _directory(docs: list[tuple], part: int, number: int) -> bytes:
    table = pa.table({"doc_id": pa.array([d for d, _ in docs], pa.int64()),
                      "n_tokens": pa.array([n for _, n in docs], pa.int64())})
    table = table.replace_schema_metadata({"part": str(part), "number": str(number)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return zstandard.ZstdCompressor(level=LEVEL).compress(sink.getvalue().to_pybytes())


def build_file(docs: Iterable[tuple[int | None, bytes]], part: int = 0, number: int = 0) -> bytes:
    """One file of (doc_id, ids) rows; (part, number) gives its place among the files."""
    pack, body, table, listed = zstandard.ZstdCompressor(level=LEVEL), [], [], []

    def close(frame: list[bytes]) -> None:
        plain = b"".join(frame)
        body.append(pack.compress(plain))
        table.append(struct.pack("<III", len(body[-1]), len(plain),
                                 xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    frame, size = [], 0
    for doc_id, ids in docs:
        frame.append(ids)
        size += len(ids)
        listed.append((doc_id, len(ids) // 4))
        if size >= FRAME_BYTES:
            close(frame)
            frame, size = [], 0
    if frame:
        close(frame)
    listing = _directory(listed, part, number)
    body += [struct.pack("<II", SKIPPABLE, len(listing)), listing]
    foot = b"".join(table) + struct.pack("<IBI", len(table), HAS_CHECKSUMS, SEEKABLE)
    return b"".join(body) + struct.pack("<II", SEEK_TABLE, len(foot)) + foot


class TokenFile:
    """Reads one file through ``read(start, end)``, which returns those bytes of it."""

    def __init__(self, read, size: int):
        self._read = read
        n_frames, flags, magic = struct.unpack("<IBI", read(size - 9, size))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("not a seekable file of token ids")
        foot = size - 9 - 12 * n_frames
        self.frames = np.frombuffer(read(foot, size - 9), dtype="<u4").reshape(-1, 3)
        self.ends = np.cumsum(self.frames[:, 0], dtype=np.int64)
        begin = int(self.ends[-1]) if n_frames else 0
        with pa.ipc.open_stream(zstandard.decompress(read(begin + 8, foot - 8))) as listing:
            self.listing = listing.read_all()
        meta = self.listing.schema.metadata
        self.place = int(meta[b"part"]), int(meta[b"number"])
        self.lengths = self.listing["n_tokens"].to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        plain = np.cumsum(self.frames[:, 1], dtype=np.int64) // 4
        self.frame_starts = np.concatenate([[0], plain])
        self.frame_of = np.searchsorted(plain, self.starts, side="right")

    def frame(self, k: int) -> bytes:
        """The plain bytes of a frame, after its checksum holds."""
        size, plain_size, check = (int(x) for x in self.frames[k])
        end = int(self.ends[k])
        plain = zstandard.decompress(self._read(end - size, end), max_output_size=plain_size)
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != check:
            raise ValueError(f"checksum of frame {k} fails")
        return plain

    def documents(self, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """(doc_id, first id's place in the file, ids) of all or the wanted documents."""
        at, plain = -1, b""
        for i, doc_id in enumerate(self.listing["doc_id"].to_pylist()):
            if wanted is not None and doc_id not in wanted:
                continue
            k, start, n = int(self.frame_of[i]), int(self.starts[i]), int(self.lengths[i])
            if n and k != at:
                at, plain = k, self.frame(k)
            begin = 4 * (start - int(self.frame_starts[k]))
            yield doc_id, start, plain[begin:begin + 4 * n] if n else b""


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None,
                      end_id: int = END_ID) -> None:
    """Write the ids of (doc_id, text), each document closed by ``end_id``, by ascending doc_id.

    A null text counts as empty.  Rows without an id come first; repeated ids
    stand side by side, by a hash of their text.
    """
    tokenizer = tokenizer or default_tokenizer("byte_bpe_50k.json")
    end = np.array([end_id], dtype="<u4").tobytes()

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        held, size, number = [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                held.append((None if pd.isna(doc_id) else int(doc_id), encode(text or "") + end))
                size += len(held[-1][1])
                if size >= FILE_BYTES:
                    yield pd.DataFrame({"file": [build_file(held, part, number)[:-1]]})
                    held, size, number = [], 0, number + 1
        if held:
            yield pd.DataFrame({"file": [build_file(held, part, number)[:-1]]})

    # Ties go by hash, since Spark samples the columns of a range for its driver.
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    (rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .mapInPandas(build, "file binary")
     .select(F.col("file").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", chr(SEEKABLE >> 24)).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files.

    ``start`` counts the ids of all documents before it, over all files.
    """
    ensure_checkpoint_dir(spark)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                if not content:
                    continue
                file = TokenFile(lambda a, b, c=content: c[a:b], len(content))
                rows = [(doc_id, start, len(ids) // 4, zlib.crc32(ids))
                        for doc_id, start, ids in file.documents()]
                out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                out["doc_id"] = out["doc_id"].astype("Int64")
                yield out.assign(part=file.place[0], number=file.place[1])

    files = spark.read.format("binaryFile").load(path).select("content")
    rows = files.mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, part int, number int"
    ).checkpoint()
    sizes = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("size"))
    # One row a file of tens of megabytes, so a single task can add them up.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", "number", F.coalesce(F.sum("size").over(before), F.lit(0))
                         .alias("base"))
    return rows.join(bases, ["part", "number"]).select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def token_file_rows(docs: DataFrame, tokenizer: str | None = None,
                    end_id: int = END_ID) -> DataFrame:
    """Write the documents to a fresh shared folder and read their rows back."""
    path = work_dir(docs.sparkSession, "token-files")
    write_token_files(docs, f"{path}/files", tokenizer, end_id)
    return read_token_files(docs.sparkSession, f"{path}/files")
