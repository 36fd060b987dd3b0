"""Divides documents into equal shards that keep linked documents together.

Balanced label propagation: every document starts in some shard, and in each round
groups of linked documents move to the shard where most of them already are, as
far as that shard has room. At the end the documents without links, and those that
found no room, fill the shards up to exactly equal numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridjobs.session import checkpoint_root

ROWS_PER_BUCKET = 5_000
# Moves into one shard are let in by buckets of groups, so that no task ranks them all.
GATES = 256
# During the rounds a shard may hold so many times its share of linked documents.
LEEWAY = 1.1


def shard_documents(documents: DataFrame, shards: int = 40, links: Sequence[Column] | None = None, rounds: int = 8) -> DataFrame:
    """One row per row of `documents`: doc_id, size, text_crc32, shard, slot.

    Numbers of rows differ by one at most between shards; slots count from 0 within
    each. Documents are linked when they agree in one of `links`, hashes of type
    bigint over columns of `documents` (null links with nothing); by default when
    their texts are equal. More than half a shard of documents linked by one value
    are divided into parts of about that size first. Links are wishes: a document
    may part from its group where room is short.

    size is the text's UTF-8 bytes plus 16, text_crc32 their checksum; a null text is
    empty. Null and repeated ids and repeated rows are placed like any others. An
    empty table gives no rows. The stored tables hold hashes only, no texts."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit("")).cast("binary")
    links = links or [F.xxhash64(text, F.octet_length(text))]
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.array_compact(F.array(*links)).alias("links")).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    share = max(rows.count() // shards, 1)
    state = _linked(rows, max(share // 2, 2), shards).checkpoint()
    for turn in range(rounds):
        moves = _moves(state, share, shards, turn).checkpoint()
        if moves.isEmpty():
            break
        state = state.join(moves, "row", "left").select("row", "link", F.coalesce("target", "shard").alias("shard")).checkpoint()
    return _fill(rows, state, shards)


def _spread(*columns: str | Column) -> Column:
    """A hash of the columns between 0 and 2^31 - 1."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 31))


def _linked(rows: DataFrame, limit: int, shards: int) -> DataFrame:
    """(row, link, shard) of the documents that share a link, with their first shard.

    Fewer than rows / limit links can exceed the limit, so their table is broadcast."""
    links = rows.select("row", F.explode(F.array_distinct("links")).alias("link"))
    large = links.groupBy("link").agg(F.count("*").alias("n")).where(F.col("n") > limit)
    part = F.when(F.col("n") > limit, F.pmod(F.xxhash64("row"), F.ceil(F.col("n") / limit)))
    parts = links.join(F.broadcast(large), "link", "left").select("row", F.xxhash64("link", F.coalesce(part, F.lit(-1))).alias("link"))
    shared = parts.groupBy("link").agg(F.count("*").alias("n")).where("n > 1").select("link")
    return parts.join(shared, "link").select("row", "link", (_spread("row") % shards).cast("int").alias("shard"))


def _moves(state: DataFrame, share: int, shards: int, turn: int) -> DataFrame:
    """(row, target) of the documents that change their shard in this round."""
    room = F.greatest(F.lit(0), F.lit(int(share * LEEWAY) + 1) - F.count_distinct("row"))
    every_shard = state.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    rooms = every_shard.join(state.groupBy("shard").agg(room.alias("room")), "shard", "left").na.fill(int(share * LEEWAY) + 1, ["room"])
    rooms = F.broadcast(rooms)

    # Each scattered link proposes the shard that holds most of it, weighed by free room.
    held = state.groupBy("link", "shard").agg(F.count("*").alias("n")).join(rooms, "shard")
    wish = F.struct((F.col("n") * F.col("room")).alias("weight"), _spread("link", "shard", F.lit(turn)).alias("tie"), "shard")
    proposals = held.groupBy("link").agg(F.max(wish).alias("wish"), F.count("*").alias("places")).where("places > 1 and wish.weight > 0")
    chosen = state.join(proposals, "link").groupBy("row").agg(
        F.max(F.struct("wish.weight", "link", F.col("wish.shard").alias("target"))).alias("best"), F.first("shard").alias("shard"))
    movers = chosen.where("best.target <> shard").select(
        "row", "best.target", (_spread("best.link", F.lit(turn)) % GATES).alias("gate"))

    # A shard lets movers in gate by gate while they fit; the table of gates is small.
    upto = Window.partitionBy("target").orderBy("gate")
    gates = (movers.groupBy("target", "gate").count().withColumn("entering", F.sum("count").over(upto))
             .join(rooms, F.col("target") == F.col("shard")).where("entering <= room").select("target", "gate"))
    return movers.join(F.broadcast(gates), ["target", "gate"]).select("row", "target")


def _fill(rows: DataFrame, state: DataFrame, shards: int) -> DataFrame:
    """Gives every row a shard and a slot, each shard exactly its number of rows."""
    n = rows.count()
    sizes = [n // shards + (shard < n % shards) for shard in range(shards)]
    settled = state.groupBy("row").agg(F.first("shard").alias("wanted"), F.min("link").alias("link"))
    placed = rows.drop("links").join(settled, "row", "left").withColumn("wanted", F.coalesce("wanted", F.lit(-1)))

    # Linked documents are numbered group by group, so that those beyond a shard's size stay together.
    numbered = _numbered(placed, "wanted", n).checkpoint()
    held = {r.wanted: r["count"] for r in numbered.groupBy("wanted").count().collect()}
    kept = [min(held.get(shard, 0), size) for shard, size in enumerate(sizes)]
    size_of = F.array(*(F.lit(k) for k in kept))
    stays = (F.col("wanted") >= 0) & (F.col("number") < F.get(size_of, F.col("wanted")))
    stay = numbered.where(stays).select("doc_id", "size", "text_crc32", F.col("wanted").alias("shard"), F.col("number").alias("slot"))

    # The others go where room is left: shard s takes the numbers from starts[s] on.
    starts = [0]
    for size, taken in zip(sizes, kept):
        starts.append(starts[-1] + size - taken)
    others = _numbered(numbered.where(~stays).drop("number").withColumn("all", F.lit(0)), "all", n)
    shard = F.size(F.filter(F.array(*(F.lit(s) for s in starts[:-1])), lambda s: s <= F.col("number"))) - 1
    first = F.array(*(F.lit(k - s) for k, s in zip(kept, starts)))
    filled = others.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") + F.get(first, F.col("shard"))).alias("slot"))
    return stay.unionByName(filled)


def _numbered(rows: DataFrame, within: str, n: int) -> DataFrame:
    """Numbers the rows of each value of `within` from 0, linked ones together: first
    inside buckets of links, then by the sizes of the buckets before."""
    buckets = n // ROWS_PER_BUCKET + 1
    rows = rows.withColumn("bucket", _spread(F.coalesce("link", "row")) % buckets)
    before = Window.partitionBy(within).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(within, "bucket").count().select(within, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(within, "bucket").orderBy("link", "row")
    return (rows.withColumn("place", F.row_number().over(inside) - 1).join(offsets, [within, "bucket"])
            .withColumn("number", F.col("offset") + F.col("place")).drop("bucket", "offset", "place"))
