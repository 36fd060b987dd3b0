"""Links documents whose sets of word shingles are similar, and names the groups.

The join finds every pair with |A & B| / |A | B| >= threshold:

1. Documents with equal sets form one group; one of them stands for it.
2. All shingles are put into one order, rarest first, by a count table of fixed
   size that covers the whole corpus. Two similar sets must share two shingles that
   are neighbours in the order of either set, near its beginning (see first_pairs).
   One shared shingle is no such sign: the larger the corpus, the more unrelated
   documents share one. Within the documents that share such a pair, those whose sizes
   allow a link, directly or through others, are tied to the smallest of them, so a
   pair with n documents costs n rows and never all combinations. Connected ties are
   the blocks outside which no document has a link.
3. Within a block, a T-occurrence search over its inverted lists finds the links:
   a partner must occur in T of a document's lists. DivideSkip merges the short
   lists, in which it must occur T - L times, and probes the L longest ones by
   binary search. Partners that are already connected are not looked at again.
   A block beyond BLOCK_SHINGLES is dealt into parts of that size, and every pair of parts is
   searched by a task of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from gridjobs.llm.components import connected_components
from gridjobs.llm.words import find_words, sequence_hashes, text_slices, window_hashes
from gridjobs.session import broadcast_if_few, checkpoint_root

COUNT_BITS = 22
COUNT_PARTS = 64
BLOCK_SHINGLES = 4_000_000
# From this threshold on (in hundredths of a percent), similar sets share neighbours.
PAIRS_FROM = 7_500


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, in ascending order, and where each
    document's begin. A text of fewer than `size` words is one shingle, one
    without words has none."""
    words = find_words(data, offsets, lower=True)
    doc, _, hashes = window_hashes(words, size)
    cuts = np.searchsorted(doc, np.arange(len(offsets)))
    n_words, whole = np.diff(words.first), sequence_hashes(words)
    sets = [np.unique(hashes[a:b]) if b > a else whole[i : i + (n_words[i] > 0)]
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def link_near_copies(documents: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per row of `documents`: doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that links lead to, itself included. Only
    A-Z are lower-cased; words are separated by blanks. A text of fewer than
    `shingle` words counts as one shingle. Null and empty texts have no shingles
    and no links; a row without doc_id takes part through equal sets only. Rows that repeat a doc_id share one component. doc_id is an
    integer; other columns are ignored."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    percent = round(threshold * 10_000)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    summaries = texts.mapInArrow(_summaries(shingle), "doc_id bigint, n_shingles bigint, set_hash binary, part int, counts binary").checkpoint()
    sets = summaries.where("part is null").select("doc_id", "n_shingles", "set_hash")
    counts = spark.sparkContext.broadcast(_count_table(summaries.where("part is not null").select("part", "counts")))

    equal = sets.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("stands_id"))
    members = sets.join(equal, "set_hash", "left").select("doc_id", "n_shingles", F.coalesce("stands_id", "doc_id").alias("stands_id"))

    texts = texts.where("doc_id is not null")
    first = texts.mapInArrow(_first_shingles(shingle, percent, counts), "shingle bigint, doc_id bigint, n int")
    by_size = Window.partitionBy("shingle").orderBy("n", "doc_id")
    apart = F.coalesce(F.lag("n").over(by_size) * 10_000 < F.col("n") * percent, F.lit(True))
    ties = (first.withColumn("apart", apart).select(F.col("doc_id").alias("a"), F.last(F.when(F.col("apart"), F.col("doc_id")), ignorenulls=True).over(by_size).alias("b"))
            .where("a <> b"))
    # The documents that stand for others take their place before blocks are formed.
    standing = equal.select(F.col("stands_id").alias("doc_id"))
    blocks = connected_components(ties).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))
    blocks = blocks.join(standing, "doc_id", "left_semi").join(sets.select("doc_id", "n_shingles"), "doc_id").distinct()
    sizes = blocks.groupBy("block").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    dealt = (blocks.join(sizes, "block").withColumn("parts", parts)
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
             .select("doc_id", "block", "part", "parts").checkpoint())

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    searched = (texts.join(broadcast_if_few(dealt), "doc_id").mapInArrow(_sets(shingle), "doc_id bigint, block bigint, part int, parts int, shingles binary")
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .select("block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "doc_id", "shingles")
                .repartition(partitions, "block", "low", "high").sortWithinPartitions("block", "low", "high", "doc_id"))
    links = searched.mapInArrow(_search(percent), "a bigint, b bigint")
    components = connected_components(links).select(F.col("node").alias("stands_id"), "component")
    return (members.join(components, "stands_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "stands_id").alias("component_id")))


def _summaries(shingle: int) -> Callable:
    """A row per document, and the task's shingle counts in COUNT_PARTS rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, names = np.zeros(1 << COUNT_BITS, dtype=np.int64), ["doc_id", "n_shingles", "set_hash", "part", "counts"]
        for batch in batches:
            sizes, marks = [], []
            for _, _, data, offsets in text_slices(batch):
                hashes, cuts = shingle_sets(data, offsets, shingle)
                np.add.at(table, (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
                # two sums of independent values tell sets apart
                pair = np.stack([hashes, (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)], axis=1)
                sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(pair, axis=0, dtype=np.uint64)])
                marks += [m.tobytes() for m in sums[cuts[1:]] - sums[cuts[:-1]]]
                sizes.append(np.diff(cuts))
            n = len(marks)
            if n:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.concatenate(sizes), pa.int64()), pa.array(marks, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
        parts = [zlib.compress(p.astype(np.uint32).tobytes(), 1) for p in np.split(table, COUNT_PARTS)]
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(COUNT_PARTS, pa.int64()), pa.nulls(COUNT_PARTS, pa.int64()), pa.nulls(COUNT_PARTS, pa.binary()), pa.array(range(COUNT_PARTS), pa.int32()), pa.array(parts, pa.binary())], names)

    return summarise


def _count_table(parts: DataFrame) -> np.ndarray:
    """The summed counts: always 2 ** COUNT_BITS values of one byte, on a logarithmic scale."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(zlib.decompress(counts.as_buffer()), dtype=np.uint32)
                sums[part] = sums[part] + counts if part in sums else counts.astype(np.int64)
        # steps of about one in twelve keep a byte enough for any count
        levels = [np.minimum(np.log2(s + 1.0) * 8, 255).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())], ["part", "levels"])

    rows = parts.repartition(COUNT_PARTS, "part").mapInArrow(add, "part int, levels binary").collect()
    table = np.zeros((COUNT_PARTS, (1 << COUNT_BITS) // COUNT_PARTS), dtype=np.uint8)
    for part, levels in rows:
        table[part] = np.frombuffer(levels, dtype=np.uint8)
    return table.reshape(-1)


def _needed(n, percent: int):
    """ceil(n * threshold) in whole numbers."""
    return -(-n * percent // 10_000)


def first_single(order: np.ndarray, cuts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each set of which similar sets share one, and their places in `order`."""
    sizes = np.diff(cuts)
    rank = np.arange(len(order)) - np.repeat(cuts[:-1], sizes)
    take = np.flatnonzero(rank <= np.repeat(sizes - _needed(sizes, percent), sizes))
    return order[take], take


def first_pairs(order: np.ndarray, cuts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A value for each pair of neighbours of which similar, unequal sets share one, and
    the places of the pairs in `order`, which holds each set in ascending order.

    Let x shingles be in set A alone and y in B alone. They part the common ones into
    x + y + 1 runs at most, so of the first x + y + 2 common ones two are neighbours in
    both sets. In A that pair begins at place 2x + y or before. From |A & B| >= threshold
    * |A | B| follows 2x + y <= 2 * (|A| - ceil(threshold * |A|)) + 1, and, from a
    threshold of 3/4 on, that there are so many common ones."""
    sizes = np.diff(cuts)
    rank = np.arange(len(order)) - np.repeat(cuts[:-1], sizes)
    last = np.minimum(2 * (sizes - _needed(sizes, percent)) + 1, sizes - 2)
    take = np.flatnonzero(rank <= np.repeat(last, sizes))
    return order[take] * np.uint64(0x9E3779B97F4A7C15) + (order[take + 1] ^ (order[take + 1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9), take


def _first_shingles(shingle: int, percent: int, counts) -> Callable:
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = counts.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for i, j, data, offsets in text_slices(batch):
                hashes, cuts = shingle_sets(data, offsets, shingle)
                sizes = np.diff(cuts)
                order = (levels[hashes >> np.uint64(64 - COUNT_BITS)].astype(np.uint64) << np.uint64(56)) | (hashes >> np.uint64(8))
                doc = np.repeat(np.arange(j - i), sizes)
                for k in range(j - i):
                    order[cuts[k] : cuts[k + 1]].sort()
                keys, take = first_pairs(order, cuts, percent) if percent >= PAIRS_FROM else first_single(order, cuts, percent)
                # 48 bits tell the keys apart well enough, and fewer bytes are shuffled
                yield pa.RecordBatch.from_arrays(
                    [pa.array((keys >> np.uint64(16)).view(np.int64)), pa.array(ids[i + doc[take]]), pa.array(sizes[doc[take]].astype(np.int32))], ["shingle", "doc_id", "n"])

    return first


def _sets(shingle: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "block", "part", "parts"]
        for batch in batches:
            for i, j, data, offsets in text_slices(batch):
                hashes, cuts = shingle_sets(data, offsets, shingle)
                packed = [hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(i, j - i) for c in names), pa.array(packed, pa.binary())], [*names, "shingles"])

    return pack


def _search(percent: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []
        for batch in batches:
            for *now, doc, shingles in zip(*(batch.column(c).to_pylist() for c in ("block", "low", "high", "doc_id", "shingles"))):
                if now != key:
                    yield from _links(ids, sets, percent)
                    key, ids, sets = now, [], []
                ids.append(doc)
                sets.append(np.frombuffer(shingles, dtype=np.uint64))
        yield from _links(ids, sets, percent)

    return search


def _links(ids: list[int], sets: list[np.ndarray], percent: int) -> Iterator[pa.RecordBatch]:
    pairs = spanning_links(sets, percent) if len(ids) > 1 else []
    if pairs:
        a, b = (np.array(ids)[list(x)] for x in zip(*pairs))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which links connect, fewer than there are sets.

    The sets are non-empty sorted arrays of distinct values; percent is the
    threshold in hundredths of a percent."""
    n_sets, sizes = len(sets), np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(n_sets, dtype=np.int32), sizes)[order]
    del order
    # A value of one set alone links nothing and gets no list.
    same = np.concatenate([[False], values[1:] == values[:-1], [False]])
    shared = same[1:] | same[:-1]
    starts = np.flatnonzero(~same[:-1][shared])
    if not len(starts):
        return []
    values, owner = values[shared], owner[shared]
    lengths, keys = np.diff(np.append(starts, len(values))), values[starts]
    del values, same, shared
    postings = np.repeat(np.arange(len(starts)) * n_sets, lengths)
    postings += owner
    group, links = np.arange(n_sets), []

    def lists_of(query: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, sets[query]), len(keys) - 1)
        return at[keys[at] == sets[query]]

    def probe(lists: np.ndarray, others: np.ndarray) -> np.ndarray:
        """In how many of the lists each set occurs: by binary search, or by merging
        the lists where that is less work."""
        if len(lists) * len(others) * 4 > lengths[lists].sum():
            merged = [owner[starts[k] : starts[k] + lengths[k]] for k in lists]
            return np.bincount(np.concatenate([*merged, owner[:0]]), minlength=n_sets)[others]
        probes = lists[None, :] * n_sets + others[:, None]
        at = np.minimum(np.searchsorted(postings, probes), len(postings) - 1)
        return np.count_nonzero(postings[at] == probes, axis=1)

    def link(query: int, others: np.ndarray, shared: np.ndarray) -> None:
        for other in others[shared * 10_000 >= percent * (sizes[query] + sizes[others] - shared)]:
            if group[other] != group[query]:
                links.append((int(query), int(other)))
                group[group == group[other]] = group[query]

    by_size = np.argsort(sizes, kind="stable")
    # Copies of one text are neighbours by size more often than not.
    for other, query in zip(by_size, by_size[1:]):
        link(query, np.array([other]), probe(lists_of(query), np.array([other])))
    # A link between two groups shows from either side: the largest need not search.
    largest = np.bincount(group).argmax()
    for query in by_size:
        if group[query] == group[largest]:
            continue
        lists = lists_of(query)
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        # Whatever its size, a partner shares at least this much.
        least = int(_needed(sizes[query], percent))
        if len(lists) < least:
            continue
        short, long = lists[: len(lists) - least + 1], lists[len(lists) - least + 1 :]
        merged = np.concatenate([owner[starts[k] : starts[k] + lengths[k]] for k in short])
        merged = merged[group[merged] != group[query]]
        merged = merged[(sizes[merged] >= least) & (_needed(sizes[merged], percent) <= sizes[query])]
        times = np.bincount(merged, minlength=n_sets)
        found = np.flatnonzero(times)
        if len(found):
            link(query, found, times[found] + probe(long, found))
    return links
