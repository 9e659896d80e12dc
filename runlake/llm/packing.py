"""Packing tokenised documents into fixed-length training sequences by best fit.

Documents are tokenised and cut where they stand; only small rows that describe the pieces are
dealt out to the packing tasks. Each task keeps a fixed number of open sequences, found through a
bitset keyed by free space: a piece goes where it leaves the least room, and when no more
sequences may be open, the fullest one is closed.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.llm.common import limit_batches

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def _bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordIds(dict):
    """Token ids of space-separated chunks of text, as little-endian 32-bit integers.

    The tokenizer never joins text across white space, so a text's ids are those of its chunks.
    A closing punctuation mark after a letter or digit is a token of its own, so the word before
    it is looked up alone. Words of Latin letters, whose lower case doesn't depend on what stands
    around them, go straight to the tokenizer's word model.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, chunk: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if len(chunk) > 1 and chunk[-1] in ".,;:!?|" and chunk[-2].isalnum():
            found = self[chunk[:-1]] + self[chunk[-1]]
        elif chunk.isalpha() and max(chunk) < "\u0250" and "\u0130" not in chunk:
            low = chunk.lower()
            if low != chunk:
                found = self[low]
            else:
                word = low if low.isascii() else self.as_bytes(low)[0][0]
                found = _bytes([t.id for t in self.model.tokenize(word)])
        else:
            found = _bytes(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        self[chunk] = found
        return found


@lru_cache(maxsize=2)
def _word_ids(tokenizer_json: str) -> _WordIds:
    return _WordIds(tokenizer_json)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Each document's tokens, closed by ``end_id`` and cut into pieces of at most ``capacity``.

    ``tokenizer`` is the path of a tokenizer file that lower-cases and drops white space; the
    driver reads it and sends it to the executors. Returns doc_id, piece (from 0), start (tokens
    before it in its document), length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers) and with ``with_ids`` the ids. A null or empty text is the end token alone.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = _bytes([end_id])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = _word_ids(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = b"".join(map(ids_of.__getitem__, (text or "").replace("\n", " ").split(" "))) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row = (doc_id, k, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<u4").astype("int32")) if with_ids else row)
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids])
            yield out.astype({"doc_id": "Int64"})
        ids_of.clear()  # the worker lives on, and its memory is needed by other tasks

    limit_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInPandas(cut, PIECES + ", ids array<int>" * with_ids)


class _OpenSequences:
    """At most ``most`` open sequences; bit f of ``free`` is set while one has f tokens of room."""

    def __init__(self, capacity: int, most: int, first_id: int):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.free, self.by_free, self.n = 0, [[] for _ in range(capacity + 1)], 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free &= ~(1 << free)
        self.n -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset that a piece of ``length`` tokens gets."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence, self.next_id = self.capacity, self.next_id, self.next_id + 1
        left = free - length
        if left:
            if self.n == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.n += 1
        return sequence, self.capacity - free


def pack(parts: DataFrame, capacity: int = 4096, open_sequences: int = 512) -> DataFrame:
    """``parts`` (as from ``pieces``) with ``sequence_id`` and ``offset`` added.

    Pieces are dealt out by a hash of their document, in partitions that adaptive execution
    merges while they are small, and packed in the order of that hash, so that a repeated task
    gives the same sequences. A piece longer than ``capacity`` is an error.
    """
    fields = [f for f in parts.schema if f.name not in ("sequence_id", "offset")]
    names = [f.name for f in fields]

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences = _OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [sequences.place(int(n)) for n in batch["length"]]
            yield batch.assign(sequence_id=[p[0] for p in placed], offset=[p[1] for p in placed])

    key = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = parts.select(*names).repartition(key).sortWithinPartitions(key, "doc_id", "piece", "ids_crc32", "length")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return dealt.mapInPandas(fill, f"{kinds}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids themselves: ``sequence_id`` and ``ids``, for pieces cut ``with_ids``."""
    members = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(members, lambda m: m["ids"])).alias("ids"))
