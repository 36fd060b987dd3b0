"""Exact duplicates: texts that are equal once A-Z are lower-cased.

Each task indexes the digests it sees in a cuckoo filter whose hits are verified
against the full digests stored beside it. A later row with a larger id replaces
the live row of its digest: the old entry is deleted and the new one inserted.
Tasks combine their own copies first, so a text copied millions of times sends
one row per task to the task that owns its digest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SLOTS = 4
MAX_KICKS = 200
FLUSH_DIGESTS = 200_000


class Live(NamedTuple):
    digest: bytes
    keep_id: object
    copies: int


class CuckooIndex:
    """Cuckoo filter of 16-bit fingerprints over buckets of stored entries.

    Every digest has two possible buckets, the second derived from the first and
    the fingerprint alone. When an insertion finds no room after MAX_KICKS moves,
    the table doubles and is refilled from the stored digests."""

    def __init__(self, buckets: int = 1024):
        self.size = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints: list[list[int]] = [[] for _ in range(buckets)]
        self.stored: list[list[Live]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little")
        first = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark + 1) * 0x5BD1E995 & self.mask)

    def find(self, digest: bytes) -> Live | None:
        mark, *places = self._places(digest)
        for bucket in places:
            if mark in self.prints[bucket]:
                for entry in self.stored[bucket]:
                    if entry.digest == digest:
                        return entry
        return None

    def delete(self, digest: bytes) -> bool:
        mark, *places = self._places(digest)
        for bucket in places:
            for slot, entry in enumerate(self.stored[bucket]):
                if entry.digest == digest:
                    del self.prints[bucket][slot], self.stored[bucket][slot]
                    self.size -= 1
                    return True
        return False

    def insert(self, entry: Live) -> None:
        self.size += 1
        waiting = [entry]
        while waiting:
            left = self._place(waiting.pop())
            if left is not None:
                waiting += [left, *self.entries()]
                self._clear(2 * (self.mask + 1))

    def _place(self, entry: Live) -> Live | None:
        """Puts the entry in; returns the one left over when there is no room."""
        mark, first, second = self._places(entry.digest)
        for bucket in (first, second):
            if len(self.stored[bucket]) < SLOTS:
                self.prints[bucket].append(mark)
                self.stored[bucket].append(entry)
                return None
        bucket = second
        for kick in range(MAX_KICKS):
            slot = kick % SLOTS
            mark, self.prints[bucket][slot] = self.prints[bucket][slot], mark
            entry, self.stored[bucket][slot] = self.stored[bucket][slot], entry
            bucket = self._other(bucket, mark)
            if len(self.stored[bucket]) < SLOTS:
                self.prints[bucket].append(mark)
                self.stored[bucket].append(entry)
                return None
        return entry

    def entries(self) -> Iterator[Live]:
        for bucket in self.stored:
            yield from bucket


def find_copies(documents: DataFrame) -> DataFrame:
    """One row per row of `documents`: doc_id, keep_id, group_size, kept, digest.

    Of equal texts the row with the largest doc_id is kept; keep_id names it and
    group_size counts the group. A null text equals an empty one. A null doc_id is
    smaller than any other. Rows that repeat both id and text count towards the
    group and share the mark. digest is the SHA-256 of the lower-cased text. Other
    columns are ignored."""
    id_type = documents.schema["doc_id"].dataType.simpleString()
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    digests = texts.mapInArrow(_digests, f"doc_id {id_type}, digest binary")
    live = f"digest binary, keep_id {id_type}, group_size bigint"
    groups = (digests.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
              .mapInArrow(_index(FLUSH_DIGESTS), live)
              .repartition(partitions, "digest").mapInArrow(_index(None), live))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [sha256((t.as_py() or b"").lower()).digest() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.binary())], ["doc_id", "digest"])


def _index(flush: int | None) -> Callable:
    """Merges rows of equal digest through a cuckoo index, emptied whenever it
    holds `flush` digests, or at the end only."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            schema = batch.schema
            for digest, keep_id, copies in zip(*(batch.column(c).to_pylist() for c in ("digest", "keep_id", "group_size"))):
                live = index.find(digest)
                if live is not None:
                    index.delete(digest)
                    copies += live.copies
                    if keep_id is None or live.keep_id is not None and live.keep_id > keep_id:
                        keep_id = live.keep_id
                index.insert(Live(digest, keep_id, copies))
            if flush and index.size >= flush:
                yield from _rows(index, schema)
                index = CuckooIndex()
        if index.size:
            yield from _rows(index, schema)

    return merge


def _rows(index: CuckooIndex, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = list(index.entries())
    for i in range(0, len(rows), 10_000):
        columns = zip(*rows[i : i + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema.names)
