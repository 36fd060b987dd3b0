"""Scores texts with a probabilistic suffix tree over words, and with plain word
frequencies.

The tree (Ron, Singer and Tishby, The Power of Amnesia, 1996) predicts each word, and
the end of the text, from the longest retained run of words before it. A context is
retained when it was seen often enough and its next-word distribution diverges from
what the shorter contexts predict. Each context's distribution is smoothed with that
of the next shorter one, the shortest with the plain word frequencies, so every text
has a probability above zero. Words that training never saw count as one word.

log P of a word is its plain frequency plus a sum over the retained contexts before
it: each adds its back-off weight, and a gain if the word was seen after it. These
summands are the nodes of the tree, and can be looked up apart from each other. Nodes
and words that make up a fixed share of the corpus are sent to every task, which
bounds their number; the others stay distributed, in buckets by their hash. Tasks send
each bucket packets of the hashes that their documents ask for, and get sums back.

While the tree grows, runs of words are counted in buckets too. Nearly all runs consist
of two shorter ones that are common, which every task knows: packets hold their places
in that list instead of their hashes, so they take a fraction of the disk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from gridjobs.llm.words import Words, find_words, mix, text_slices
from gridjobs.session import released_shuffles, work_dir

BOUNDARY = np.uint64(0x5BD1E9955BD1E995)
# A task holds so many runs of words, or requests, at once, and several times their size while it sorts them.
TALLY_ROWS = 500_000
PACKED_REQUESTS = 300_000
MARKS_PER_ENTRY = 16
MOST_MARK_BITS = 28

# Rare summands, and runs while they are counted, are divided into buckets, each held by one task; they travel packed.
BUCKET_ENTRIES = 4_000_000
LEAST_BUCKETS = 16
BUCKET_SHIFT = 40
SUMMAND, DOCUMENT, PACKET = range(3)
PACKED_RUNS = "bucket int, common boolean, context binary, shorter binary, n binary"
KEPT = ["row_key", "doc_id", "rows", "n_tokens", "known", "base", "value"]
SUM_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())


class LanguageModel(NamedTuple):
    """Summands by hash: those sent to every task as arrays, the others as a table.

    A summand has `known` (1 for a word), `base` (log10 of a word's count and one) and
    `value` (what a node adds to the natural logarithm)."""

    rare: DataFrame
    sent: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    marks: np.ndarray
    n_tokens: int
    n_types: int
    depth: int


def text_tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the texts' words with a boundary before and after each text, the place
    of each in its text, and the index of the text."""
    sizes = np.diff(words.first) + 2
    first = np.cumsum(sizes) - sizes
    tokens, own = np.full(sizes.sum(), BOUNDARY), np.ones(sizes.sum(), dtype=bool)
    own[first] = own[first + sizes - 1] = False
    tokens[own] = words.hash
    return tokens, np.arange(len(tokens)) - np.repeat(first, sizes), np.repeat(np.arange(len(sizes)), sizes)


def joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Hash of a run of words, from those of the run without its last and without its first word."""
    return mix(context * np.uint64(0xD6E8FEB86659FD93) + shorter)


def context_node(context: np.ndarray) -> np.ndarray:
    return mix(context ^ np.uint64(0xA0761D6478BD642F))


def _before(runs: np.ndarray) -> np.ndarray:
    """The run that ends one word earlier."""
    return np.concatenate([runs[:1], runs[:-1]])


def find_marks(hashes: DataFrame) -> np.ndarray:
    """A filter of bounded size that holds all of the hashes and few others."""
    bits = min(max(int(np.log2(MARKS_PER_ENTRY * hashes.count() + 1)) + 1, 12), MOST_MARK_BITS) - 6
    own = F.expr("shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftrightunsigned(hash, 6) & 63))")
    rows = hashes.groupBy(F.shiftrightunsigned("hash", 64 - bits).alias("at")).agg(F.bit_or(own).alias("marks")).toArrow()
    marks = np.zeros(1 << bits, dtype=np.uint64)
    marks[rows.column("at").to_numpy()] = rows.column("marks").to_numpy().view(np.uint64)
    return marks


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    own = marks[hashes >> np.uint64(65 - len(marks).bit_length())]
    return (own >> (hashes & np.uint64(63)) & own >> (hashes >> np.uint64(6) & np.uint64(63)) & np.uint64(1)).astype(bool)


def find_entries(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the hashes in a sorted table, and which of them it has."""
    if not len(table):
        return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return at, table[at] == hashes


def _added(context: np.ndarray, shorter: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Each distinct run's context, shorter run, count and hash; without `n`, each counts once."""
    keys = joined(context, shorter)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    at = order[starts]
    n = np.diff(np.append(starts, len(keys))) if n is None else np.add.reduceat(n[order], starts)
    return context[at], shorter[at], n, keys[at]


def _rows(context: np.ndarray, shorter: np.ndarray, n: np.ndarray, _: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(n), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[i : i + 100_000].view(np.int64)) for c in (context, shorter, n)], ["context", "shorter", "n"])


def _tally(runs_of: Callable, send: Callable = _rows) -> Callable:
    """Counts the (context, shorter) pairs that `runs_of` finds in each slice of texts;
    whenever TALLY_ROWS wait, they are added up and leave the task as `send` writes them."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch):
                waiting.append(runs_of(*text_tokens(find_words(data, offsets, lower=True))[:2]))
                size += len(waiting[-1][0])
                if size >= TALLY_ROWS:
                    yield from send(*_added(*(np.concatenate(x) for x in zip(*waiting))))
                    waiting, size = [], 0
        if size:
            yield from send(*_added(*(np.concatenate(x) for x in zip(*waiting))))

    return tally


def _pack(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones: high bytes of small values are zeros side by side, which compress well."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _run_packets(common: np.ndarray, buckets: int) -> Callable:
    """Writes counted runs as packets for each bucket, apart for runs of two `common` parts."""

    def packets(context: np.ndarray, shorter: np.ndarray, n: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        by_context = np.argsort(context)
        context, shorter, n, keys = (c[by_context] for c in (context, shorter, n, keys))
        (context_at, known), (shorter_at, also) = (find_entries(common, c) for c in (context, shorter))
        known &= also
        context, shorter = (np.where(known, at.view(np.uint64), c) for at, c in ((context_at, context), (shorter_at, shorter)))
        # Short integers are sorted much faster; a bucket's runs stay in the order of their contexts.
        group = ((keys >> np.uint64(BUCKET_SHIFT)) % np.uint64(buckets) * np.uint64(2) + known).astype(np.min_scalar_type(2 * buckets))
        order = np.argsort(group, kind="stable")
        group = group[order].astype(np.int64)
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        parts = np.split(order, starts[1:])
        yield pa.RecordBatch.from_arrays(
            [pa.array((group[starts] // 2).astype(np.int32)), pa.array(group[starts] % 2 == 1),
             pa.array([_pack(np.diff(context[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
             *(pa.array([_pack(c[p]) for p in parts], pa.binary()) for c in (shorter, n))], ["bucket", "common", "context", "shorter", "n"])

    return packets


def _add_packets(common: np.ndarray, least_seen: int) -> Callable:
    """Adds up a bucket's runs, and keeps those seen often enough."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for known, *packed in zip(*(batch.column(c) for c in ("common", "context", "shorter", "n"))):
                context, shorter, n = map(_unpack, packed)
                context = np.cumsum(context, dtype=np.uint64)
                held.append((common[context], common[shorter], n) if known.as_py() else (context, shorter, n))
        if not held:
            return
        runs = _added(*(np.concatenate(c) for c in zip(*held)))
        yield from _rows(*(c[runs[2] >= least_seen] for c in runs))

    return add


def _words(tokens: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    own = tokens[place > 0]
    return np.zeros(len(own), dtype=np.uint64), own


def _runs(length: int, often: np.ndarray, seen: np.ndarray) -> Callable:
    """Runs of one word more than `length` whose parts are frequent enough."""

    def runs(tokens: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(length - 1):
            tokens = joined(_before(tokens), tokens)
        context, fits = _before(tokens), place >= length
        fits[fits] = is_marked(often, context[fits])
        fits[fits] = is_marked(seen, tokens[fits])
        return context[fits], tokens[fits]

    return runs


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the hash of the whole run, and that of its context's node, in the place of the run's parts."""
    for batch in batches:
        context, shorter = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "shorter"))
        yield pa.RecordBatch.from_arrays([pa.array(joined(context, shorter).view(np.int64)), pa.array(context_node(context).view(np.int64)), *batch.columns[2:]],
                                         ["hash", "node", *batch.schema.names[2:]])


def _grow(runs: DataFrame, shorter: DataFrame, least_count: int, price: float, discount: float) -> DataFrame:
    """The runs (context, shorter, n) with the probability p of their last word, and for
    retained contexts their total, back-off weight (rest) and the word's gain (value).

    `shorter` has hash, n and p of the runs that are one word shorter."""
    context = shorter.where(F.col("n") >= least_count).select(F.col("hash").alias("context"), F.col("n").alias("total"))
    # The context comes last: its sums then need no further shuffle of the runs.
    rows = runs.join(shorter.select(F.col("hash").alias("shorter"), F.col("p").alias("before")), "shorter").join(context, "context")
    n, total, before, rest = (F.col(c) for c in ("n", "total", "before", "rest"))
    own = Window.partitionBy("context")
    rows = rows.select("context", "shorter", "n", "total", "before", F.count("*").over(own).alias("followers"), F.sum("n").over(own).alias("held"),
                       F.sum("before").over(own).alias("expected"), F.sum(n * F.ln(n / total / before)).over(own).alias("gain"))
    # The words not seen often enough after the context count as one in the divergence.
    others = total - F.col("held")
    unseen = F.when(others > 0, others * F.ln(others / total / F.greatest(1 - F.col("expected"), F.lit(1e-12)))).otherwise(0.0)
    retained = F.col("gain") + unseen >= price * (F.col("followers") + 1)
    rows = rows.withColumn("rest", F.when(retained, (others + discount * F.col("followers")) / total))
    share = (n - discount) / total
    return rows.select("context", "shorter", "n", "total", "rest", F.log1p(share / rest / before).alias("value"),
                       F.coalesce(share + rest * before, before).alias("p")).mapInArrow(
        _hashed, "hash bigint, node bigint, n bigint, total bigint, rest double, value double, p double")


def train_language_model(documents: DataFrame, depth: int = 2, least_count: int = 100, least_seen: int = 5, price: float = 3.0,
                         sent_share: float = 1e-7) -> LanguageModel:
    """Learns from every text; only A-Z are lower-cased. Null texts count as empty,
    repeated rows each count. Without documents all words are unknown.

    Contexts are up to `depth` words long and seen `least_count` times or more; they
    store the words that follow them `least_seen` times or more, and are retained when
    they save `price` nats for each. What makes up `sent_share` of all words or more is
    sent to every task; scores do not depend on it."""
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    with released_shuffles(spark):
        words = texts.mapInArrow(_tally(_words), "context bigint, shorter bigint, n bigint").select(F.col("shorter").alias("hash"), "n")
        words = stored(words.groupBy("hash").agg(F.sum("n").alias("n")), "word-counts")
        n_types, n_tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        buckets = max(LEAST_BUCKETS, -(-n_tokens // BUCKET_ENTRIES))
        none = F.lit(0.0)
        summands = words.select("hash", "n", F.lit(1).alias("known"), F.log10(F.col("n") + 1.0).alias("base"), none.alias("value"))
        shorter = words.where(F.col("n") >= least_seen).select("hash", "n", ((F.col("n") + 1) / F.lit(float(n_tokens + n_types + 1))).alias("p"))
        for length in range(1, depth + 1):
            often, seen = find_marks(shorter.where(F.col("n") >= least_count)), find_marks(shorter)
            if not often.any():
                break
            common = np.sort(shorter.where(F.col("n") >= sent_share * n_tokens).select("hash").toArrow().column("hash").to_numpy().view(np.uint64))
            packets = texts.mapInArrow(_tally(_runs(length, often, seen), _run_packets(common, buckets)), PACKED_RUNS)
            runs = packets.repartitionById(buckets, "bucket").mapInArrow(
                _add_packets(common, least_seen), "context bigint, shorter bigint, n bigint")
            shorter = stored(_grow(stored(runs, "word-runs"), shorter, least_count, price, least_seen / 2), "suffix-tree")
            held = shorter.where("rest is not null")
            contexts = held.groupBy(F.col("node").alias("hash")).agg(F.max("total").alias("n"), F.ln(F.max("rest")).alias("value"))
            for nodes in (contexts, held):
                summands = summands.union(nodes.select("hash", "n", F.lit(0), none, "value"))

        summands = stored(summands, "summands")
        often = F.col("n") >= F.lit(sent_share * n_tokens)
        sent = summands.where(often).toArrow()
        columns = [sent.column(c).to_numpy() for c in ("hash", "known", "base", "value")]
        columns[0] = columns[0].view(np.uint64)
        order = np.argsort(columns[0])
        return LanguageModel(summands.where(~often).drop("n"), tuple(c[order] for c in columns), find_marks(summands), n_tokens, n_types, depth)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of `documents`: doc_id, n_tokens, n_known, base_score, score.

    Tokens are the words and one end. base_score sums their log10 frequencies with one
    added to each count; score is the log10 probability of the text under the tree.
    Null texts count as empty, repeated rows are each reported, other columns are
    ignored."""
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    sums = ("rows", "n_tokens", "known", "base", "value")
    buckets = max(LEAST_BUCKETS, -(-model.rare.count() // BUCKET_ENTRIES))
    kept = f"row_key bigint, doc_id {id_type}, rows bigint, n_tokens bigint, known bigint, base double, value double"
    # A row per document carries what its task found; packets ask for rare summands.
    parts = texts.mapInArrow(_score(model, buckets), f"bucket int, kind int, hashes binary, keys binary, {kept}")
    rare = model.rare.select((F.shiftrightunsigned("hash", BUCKET_SHIFT) % buckets).cast("int").alias("bucket"), F.lit(SUMMAND).alias("kind"),
                             F.col("hash").alias("row_key"), F.col("known").cast("bigint").alias("known"), "base", "value")
    found = (parts.unionByName(rare, allowMissingColumns=True).repartitionById(buckets, "bucket").sortWithinPartitions("kind")
             .mapInArrow(_answer, kept))
    summed = found.groupBy("row_key").agg(F.max("doc_id").alias("doc_id"), *(F.sum(c).alias(c) for c in sums))
    each = summed.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    n_tokens = (F.col("n_tokens") / F.col("rows")).cast("bigint")
    base = F.col("base") / F.col("rows") - n_tokens * F.lit(float(np.log10(model.n_tokens + model.n_types + 1)))
    return each.select("doc_id", n_tokens.alias("n_tokens"), (F.col("known") / F.col("rows")).cast("bigint").alias("n_known"),
                       base.alias("base_score"), (base + F.col("value") / F.col("rows") / F.lit(float(np.log(10)))).alias("score"))


def _requests(waiting: list, buckets: int, id_type: pa.DataType) -> pa.RecordBatch:
    """A packet for each bucket: the hashes asked for, and the documents that ask, in their order."""
    keys, hashes = (np.concatenate(x) for x in zip(*waiting))
    bucket = ((hashes >> np.uint64(BUCKET_SHIFT)) % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((keys, bucket))
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    packets = np.split(order, starts[1:]) if len(order) else []
    n = len(packets)
    # Equal neighbours leave zeros behind, which compress well.
    columns = [pa.array(bucket[order[starts]]), pa.array(np.full(n, PACKET, np.int32)), pa.array([hashes[p].tobytes() for p in packets], pa.binary()),
               pa.array([np.diff(keys[p], prepend=0).tobytes() for p in packets], pa.binary()),
               *(pa.nulls(n, t) for t in (pa.int64(), id_type, *SUM_TYPES))]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "kind", "hashes", "keys", *KEPT])


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passes the rows of documents on, and adds a row for each document of a packet with
    the sums of the summands that it asked for. A partition begins with its summands."""
    held, table = [], None
    for batch in batches:
        documents, packets = np.searchsorted(batch.column("kind").to_numpy(), [DOCUMENT, PACKET])
        if documents:
            held.append([batch.column(c).slice(0, documents).to_numpy() for c in ("row_key", "known", "base", "value")])
        if packets > documents:
            yield batch.slice(documents, packets - documents).select(KEPT)
        if packets == len(batch) or not held:
            continue
        if table is None:
            table, *summands = (np.concatenate(c) for c in zip(*held))
            order = np.argsort(table.view(np.uint64))
            table, summands = table.view(np.uint64)[order], [c[order] for c in summands]
        for hashes, keys in zip(*(batch.column(c).slice(packets) for c in ("hashes", "keys"))):
            hashes, keys = np.frombuffer(hashes.as_buffer(), np.uint64), np.cumsum(np.frombuffer(keys.as_buffer(), np.int64))
            at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
            hit = table[at] == hashes
            at, keys = at[hit], keys[hit]
            if len(at):
                starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                none = pa.array(np.zeros(len(starts), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[starts]), pa.nulls(len(starts), batch.schema.field("doc_id").type), none, none,
                     *(pa.array(np.add.reduceat(c[at], starts)) for c in summands)], KEPT)


def _score(model: LanguageModel, buckets: int) -> Callable:
    (table, known, base, value), marks, depth = model.sent, model.marks, model.depth

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, id_type = [], 0, None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            keys, ids = batch.column("row_key").to_numpy(), batch.column("doc_id")
            for i, j, data, offsets in text_slices(batch):
                n = j - i
                tokens, place, doc = text_tokens(find_words(data, offsets, lower=True))
                sums, asked = np.zeros((3, n)), []

                def look_up(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
                    """Adds up the summands of these places; returns those that may have one."""
                    may = is_marked(marks, hashes)
                    hashes, at = hashes[may], at[may]
                    entry, found = find_entries(table, hashes)
                    for total, summand in zip(sums, (known, base, value)):
                        total += np.bincount(doc[at[found]], summand[entry[found]], n)
                    asked.append((doc[at[~found]], hashes[~found]))
                    return at

                runs = tokens
                look_up(runs[place > 0], np.flatnonzero(place > 0))
                for length in range(1, depth + 1):
                    context = _before(runs)
                    runs = joined(context, runs)
                    at = np.flatnonzero(place >= length)
                    at = look_up(context_node(context[at]), at)
                    look_up(runs[at], at)
                sizes = np.bincount(doc, minlength=n) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array((keys[i:j] % buckets).astype(np.int32)), pa.array(np.full(n, DOCUMENT, np.int32)), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary()),
                     pa.array(keys[i:j]), ids.slice(i, n), pa.array(np.ones(n, np.int64)), pa.array(sizes), pa.array(sums[0].astype(np.int64)),
                     pa.array(sums[1]), pa.array(sums[2])], ["bucket", "kind", "hashes", "keys", *KEPT])
                waiting += [(keys[i + owner], hashes) for owner, hashes in asked]
                size += sum(len(hashes) for _, hashes in asked)
                if size >= PACKED_REQUESTS:
                    yield _requests(waiting, buckets, id_type)
                    waiting, size = [], 0
        if size:
            yield _requests(waiting, buckets, id_type)

    return score
