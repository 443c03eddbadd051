"""Token ids of whole texts, equal to the tokenizers library's and several times as fast.

The vocabulary files split a text into words before any merge, and a word's
ids do not depend on its neighbours.  So each worker process splits texts
itself and asks the library's model only for words that it has not met lately.  Texts
that hold a special token's string, or characters on whose class Unicode
versions disagree, go to the library whole, as do all texts under a file whose
word rule is not one of the two known here.
"""

from __future__ import annotations

import ctypes
import json
import os
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

CACHED = 600_000
CACHED_LOWER = 250_000  # texts in lower case have fewer different words
LONGEST_CACHED = 48

# Words as byte-level files cut them: a leading space belongs to the word.
SPACED_WORDS = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Words as word-end files cut them: lower case, white space dropped, single digits.
BARE_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
WIDE_SPACE = re.compile(r"[\t-\r ][\t-\r ]")  # the white space that PLAIN admits
# Characters that Python and the library class alike and that normalization keeps.
PLAIN = re.compile(r"[\x00-\x1b\x20-\x7e\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-įı-ɏ"
                   r"‐-‧‰-⁞€]*")

# Byte-level vocabularies write a printable byte as itself, the others as U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SYMBOLS = {b: 0x100 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BoundedMemory(dict):
    """Results of ``make`` by string, in two generations so that it stays bounded.

    Worker processes outlive their tasks, so one ``use`` at a time has memories
    (see ``begin_use``).
    """

    known: list[BoundedMemory] = []
    in_use = ""

    def __init__(self, make, limit: int, use: str):
        super().__init__()
        self.make, self.limit, self.use = make, limit, use
        BoundedMemory.known.append(self)
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        begin_use(self.use)
        ids = self.older.get(key)
        if ids is None:
            ids = self.make(key)
            if len(key) > LONGEST_CACHED:
                return ids
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = ids
        return ids


def begin_use(use: str) -> None:
    """Empty the memories of the use before, if this worker process served another one."""
    if BoundedMemory.in_use != use:
        for memory in BoundedMemory.known:
            if memory.use != use:
                memory.clear()
                memory.older = {}
        BoundedMemory.in_use = use
        _return_memory()


def _return_memory() -> None:
    """Give freed memory back to the machine; libraries otherwise keep it for their next use."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim is not None:
        trim(0)


def id_bytes(ids) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


class TokenEncoder:
    """Encodes texts under one vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.split, self.lower = _word_rule(spec)
        limit = CACHED_LOWER if self.lower else CACHED
        self.words = BoundedMemory(self._word_ids, limit, "tokens")
        # Between single spaces lie a word and its punctuation, which also recur.
        self.spans = BoundedMemory(
            self._split_ids if self.lower else lambda s: self._split_ids(" " + s),
            limit, "tokens")

    def _word_ids(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        ids = [t.id for t in self.library.model.tokenize(symbols)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _split_ids(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers, no token added."""
        if (self.split is None or any(s in text for s in self.specials)
                or not PLAIN.fullmatch(text)):
            return id_bytes(self.library.encode(text, add_special_tokens=False).ids)
        if self.lower:
            return b"".join(map(self.spans.__getitem__, text.lower().split()))
        if text[:1].isspace() or text[-1:].isspace() or WIDE_SPACE.search(text):  # a run of spaces is cut with sight of what follows it
            return self._split_ids(text)
        first, *rest = text.split(" ")
        return self._split_ids(first) + b"".join(map(self.spans.__getitem__, rest))


def _word_rule(spec: dict):
    """(split function or None, lower case?) for a vocabulary file."""
    pre, kind = spec.get("pre_tokenizer") or {}, (spec.get("normalizer") or {}).get("type")
    if (pre.get("type") == "ByteLevel" and pre.get("use_regex") and kind is None
            and not pre.get("add_prefix_space")):
        return SPACED_WORDS.findall, False
    steps = pre.get("pretokenizers") or [{}]
    bare = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    steps_of = [n.get("type") for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    if (steps[0].get("pattern") == {"Regex": bare} and steps[0].get("invert")
            and steps_of == ["NFC", "Replace", "Lowercase"]):
        return BARE_WORDS.findall, True
    return None, False


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder a vocabulary file and worker process; its words outlive a task."""
    return TokenEncoder(path)
