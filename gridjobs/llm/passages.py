"""Removes passages that a corpus holds more than once.

A window is `window` consecutive words. Every window whose word sequence also
starts anywhere else, in the same document or another, is removed; the first
occurrence is not spared.

Hashing every window would shuffle one hash per word. Instead only shorter
windows at the positions of a difference cover are hashed: a set of residues
modulo a period that holds, for any two starts i and j, some offset k below the
period with both i + k and j + k in the set. Two equal windows of `window` words
therefore always share an equal, aligned anchor of window - period + 1 words.
Only around anchors that repeat are full windows hashed and compared.

Hashes travel packed, one row per task and receiving partition, and so do the
positions found to repeat on their way back to their documents. A hash that occurs
several times within a task is settled there and sent once, so the most frequent
passage costs a partition no more than one entry per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridjobs.llm.words import find_words, mix, text_slices, window_hashes

# Period -> residues whose differences take every value modulo the period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
FLUSH_HASHES = 1 << 20
PACKET = "bucket int, hashes binary, keys binary, positions binary"


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of two fifths of the window."""
    period = max(p for p in COVERS if p == 1 or p <= 0.6 * window)
    return period, COVERS[period]


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """One row per row of `documents`: doc_id, n_words, n_removed, kept_text.

    kept_text joins the remaining words with one space. Null and empty texts
    have no words and keep an empty text; texts shorter than the window lose
    nothing. Repeated rows count as repetitions of each other. Other columns are
    ignored."""
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", F.col("text").cast("binary").alias("text"))
    period, residues = cover_for(window)

    anchors = texts.select("row_key", "text").mapInArrow(_anchor_packets(window, period, residues, partitions), PACKET)
    near = _repeated(anchors, partitions)
    windows = (texts.select("row_key", "doc_id", "text").join(near, "row_key")
               .mapInArrow(_window_packets(window, period, partitions), PACKET))
    repeated = _repeated(windows, partitions)
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return (texts.join(repeated, "row_key", "left")
            .mapInArrow(_without(window), f"doc_id {doc_type}, n_words bigint, n_removed bigint, kept_text string"))


def _repeated(packets: DataFrame, partitions: int) -> DataFrame:
    """(row_key, positions) of the hashes that occur more than once."""
    found = packets.repartitionById(partitions, "bucket").mapInArrow(_match(partitions), PACKET)
    return found.repartitionById(partitions, "bucket").mapInArrow(_gather, "row_key bigint, positions array<int>")


def _packed(buckets: int, by: np.ndarray, hashes: np.ndarray | None, keys: np.ndarray | None, positions: np.ndarray | None) -> Iterator[tuple]:
    """A row for each bucket that `by` assigns entries to."""
    bucket = (by % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for part in np.split(order, cuts[1:]) if len(order) else ():
        yield (int(bucket[part[0]]), None if hashes is None else hashes[part].tobytes(),
               # neighbours mostly share a document: differences compress well
               None if keys is None else np.diff(keys[part], prepend=0).tobytes(),
               None if keys is None else positions[part].tobytes())


def _packet_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["bucket", "hashes", "keys", "positions"])


class _Packer:
    """Collects (row key, position, hash) and packs them by bucket."""

    def __init__(self, buckets: int):
        self.buckets, self.held, self.size = buckets, [], 0

    def add(self, keys: np.ndarray, positions: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append((keys, positions.astype(np.int32), hashes))
        self.size += len(keys)
        if self.size >= FLUSH_HASHES:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.size:
            return
        keys, positions, hashes = (np.concatenate(x) for x in zip(*self.held))
        self.held, self.size = [], 0
        order = np.argsort(hashes)
        runs = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
        counts = np.diff(np.append(runs, len(hashes)))
        several = np.zeros(len(hashes), dtype=bool)
        several[order] = np.repeat(counts > 1, counts)
        once, told = ~several, hashes[order][runs[counts > 1]]
        yield _packet_batch([*_packed(self.buckets, hashes[once], hashes[once], keys[once], positions[once]),
                             *_packed(self.buckets, told, told, None, None),
                             *_packed(self.buckets, mix(keys[several].view(np.uint64)), None, keys[several], positions[several])])


def _unpacked(keys: bytes, positions: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(np.frombuffer(keys, dtype=np.int64)), np.frombuffer(positions, dtype=np.int32)


def _match(buckets: int) -> Callable:
    """Within one partition: positions whose hash another position or task also has,
    packed by document."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, told, found = [], [], []
        for batch in batches:
            for h, k, p in zip(*(batch.column(c).to_pylist() for c in ("hashes", "keys", "positions"))):
                hashes = None if h is None else np.frombuffer(h, dtype=np.uint64)
                if k is None:
                    told.append(hashes)
                else:
                    (found if h is None else asked).append(_unpacked(k, p) if h is None else (*_unpacked(k, p), hashes))
        if asked:
            keys, positions, hashes = (np.concatenate(x) for x in zip(*asked))
            everything = np.sort(np.concatenate([hashes, *told, *told]))
            again = np.unique(everything[1:][everything[1:] == everything[:-1]])
            if len(again):
                hit = again[np.minimum(np.searchsorted(again, hashes), len(again) - 1)] == hashes
                found.append((keys[hit], positions[hit]))
        if found:
            keys, positions = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(keys, kind="stable")
            keys, positions = keys[order], positions[order]
            if len(keys):
                yield _packet_batch(list(_packed(buckets, mix(keys.view(np.uint64)), None, keys, positions)))

    return match


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with all its positions."""
    found = [_unpacked(k, p) for batch in batches for k, p in zip(*(batch.column(c).to_pylist() for c in ("keys", "positions")))]
    if found:
        keys, positions = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(keys, kind="stable")
        keys, positions = keys[order], positions[order]
        runs = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends = np.append(runs[1:], len(keys))
        for i in range(0, len(runs), 5_000):
            first, last = runs[i : i + 5_000], ends[i : i + 5_000]
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, last[-1]) - first[0], pa.int32()), pa.array(positions[first[0] : last[-1]], pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(keys[first], pa.int64()), lists], ["row_key", "positions"])


def _anchor_packets(window: int, period: int, residues: tuple[int, ...], buckets: int) -> Callable:
    size = window - period + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, covered = _Packer(buckets), np.isin(np.arange(period), residues)
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            for i, _, data, offsets in text_slices(batch):
                words = find_words(data, offsets)
                doc = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
                position = np.arange(len(doc)) - words.first[doc]
                length = np.diff(words.first)[doc]
                at = np.flatnonzero(covered[position % period] & (position + size <= length) & (length >= window))
                doc, position, hashes = window_hashes(words, size, at)
                yield from packer.add(keys[i + doc], position, hashes)
        yield from packer.flush()

    return pack


def _list_column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and values of a column of integer lists; null counts as empty."""
    column = batch.column(name)
    sizes = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False).astype(float)).astype(np.int64)
    return np.concatenate([[0], np.cumsum(sizes)]), column.flatten().to_numpy()


def _window_packets(window: int, period: int, buckets: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(buckets)
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            cuts, anchors = _list_column(batch, "positions")
            for i, j, data, offsets in text_slices(batch):
                words = find_words(data, offsets)
                doc = np.repeat(np.arange(j - i), np.diff(cuts[i : j + 1]))
                anchor = words.first[doc] + anchors[cuts[i] : cuts[j]]
                # starts that an anchor allows: itself and the period - 1 words before
                marks = np.zeros(len(words.hash) + 1, dtype=np.int32)
                np.add.at(marks, np.maximum(anchor - period + 1, words.first[doc]), 1)
                np.add.at(marks, anchor + 1, -1)
                at = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
                ends = words.first[np.searchsorted(words.first, at, side="right")]
                doc, position, hashes = window_hashes(words, window, at[at + window <= ends])
                yield from packer.add(keys[i + doc], position, hashes)
        yield from packer.flush()

    return pack


def _without(window: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts, starts = _list_column(batch, "positions")
            texts, ids = batch.column("text"), batch.column("doc_id")
            for i in range(0, len(texts), 500):
                n_words, n_removed, kept = [], [], []
                for k, text in enumerate(texts.slice(i, 500).to_pylist(), i):
                    words, removed = text.split(), 0
                    n_words.append(len(words))
                    if cuts[k] < cuts[k + 1]:
                        marks = np.zeros(len(words) + 1, dtype=np.int32)
                        at = np.unique(starts[cuts[k] : cuts[k + 1]])
                        marks[at] += 1
                        marks[at + window] -= 1
                        keep = np.cumsum(marks[:-1]) == 0
                        removed = len(words) - int(keep.sum())
                        words = compress(words, keep.tolist())
                    n_removed.append(removed)
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(i, 500), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text"])

    return remove
