"""A prefix trie over branched conversations, built from fingerprints.

A branched conversation starts like another one and then goes its own way. Its
text is never put together: a run of turns has the fingerprint (sum, length) with
sum = t0 + t1 x + t2 x^2 ... modulo a prime, and two runs combine to
(sum1 + x^length1 sum2, length1 + length2). The fingerprint of every prefix of a
branched conversation follows from the prefixes of the two conversations it joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridjobs.llm.digests import joined_digests
from gridjobs.session import checkpoint_root

# Two primes below 2^31, so that products fit into a long.
PRIMES = (2147483647, 2147483629)
EXPONENT_BITS = 31
IDS_PER_PIECE = 4096
MOST_SEEDS = 8


class FingerprintClash(RuntimeError):
    """Different turns got equal fingerprints under every seed."""


def prefix_trie(conversations: DataFrame, branches: DataFrame, seed: int = 1) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    `conversations` has the columns conv_id, turn, role and text. `branches` has one
    row per conversation to build: conv_id, base_id, head. It consists of the first
    `head` turns of base_id (all if there are fewer, none if base_id is missing or
    null), then of its own turns after its first `head`. Turns are read in the order
    of turn (null first), then role, then text; a null role or text counts as empty.
    Repeated turns stay. Rows with a null conv_id are no conversation. Of repeated
    branches of a conversation the smallest counts.

    Columns: conv_id, the smallest member, a conversation that starts with the
    sequence; depth, its number of turns; parent_conv_id, the smallest member of the
    sequence without its last turn; n_convs, members; n_children; n_leaves, ends of
    the trie at or below the node; saved_tokens, characters of turns that need not
    be read again if every shared sequence is read once, at or below the node;
    ends_sha256, digest of the members that end here, ascending, joined by commas.
    Without branches there are no rows.

    Members of a node are checked to have equal last turns and the same parent by
    SHA-256 digests of the stored turns. Should fingerprints clash, all is built again
    with another seed."""
    checkpoint_root(conversations.sparkSession)
    turns = _numbered(conversations).checkpoint()
    head = F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)).cast("bigint").alias("head")
    branches = (branches.where("conv_id is not null").groupBy("conv_id").agg(F.min(F.struct("base_id", head)).alias("branch"))
                .select("conv_id", "branch.*"))
    for attempt in range(seed, seed + MOST_SEEDS):
        members = _members(_prefixes(turns, attempt), branches, attempt).checkpoint()
        nodes = members.groupBy("depth", "print").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("n_chars").alias("n_chars"),
            F.min("parent").alias("parent"), F.max("parent").alias("other_parent"),
            F.min("digest").alias("digest"), F.max("digest").alias("other_digest")).checkpoint()
        if nodes.where("parent <> other_parent or digest <> other_digest").isEmpty():
            return _describe(members, nodes)
    raise FingerprintClash(f"{MOST_SEEDS} seeds tried")


def _numbered(conversations: DataFrame) -> DataFrame:
    """Turns by number from 1, with digests in place of their texts."""
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return turns.select(
        "conv_id", F.row_number().over(in_order).cast("bigint").alias("no"), F.length("text").cast("bigint").alias("n_chars"),
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).alias("digest"))


def _power(base: int, exponent: Column, prime: int) -> Column:
    """base ** exponent modulo the prime, by squares of the base."""
    bits = (F.when(F.getbit(exponent, F.lit(bit)) == 1, pow(base, 1 << bit, prime)).otherwise(1) for bit in range(EXPONENT_BITS))
    return reduce(lambda product, factor: product * factor % prime, bits, F.lit(1).cast("bigint"))


def _base(seed: int, prime: int) -> int:
    return pow(7, 1_000_003 * seed + 12_345, prime)


def _prefixes(turns: DataFrame, seed: int) -> DataFrame:
    """Each turn with the sums of its conversation up to it (sum0, sum1) and before it."""
    so_far = Window.partitionBy("conv_id").orderBy("no").rowsBetween(Window.unboundedPreceding, 0)
    columns = []
    for lane, prime in enumerate(PRIMES):
        value = F.pmod(F.xxhash64("digest", F.lit(seed), F.lit(lane)), F.lit(prime))
        term = value * _power(_base(seed, prime), F.col("no") - 1, prime) % prime
        total = F.sum(term).over(so_far)
        columns += [(total % prime).alias(f"sum{lane}"), ((total - term) % prime).alias(f"before{lane}")]
    return turns.select("conv_id", "no", "n_chars", "digest", *columns)


def _print(sums: list[Column]) -> Column:
    return F.shiftleft(sums[0], EXPONENT_BITS) + sums[1]


def _members(prefixes: DataFrame, branches: DataFrame, seed: int) -> DataFrame:
    """(conv_id, size, depth, print, parent, n_chars, digest) for every prefix of every
    branched conversation of `size` turns; depth 0 is the empty one."""
    lengths = prefixes.groupBy("conv_id").agg(F.max("no").alias("length"))
    plans = (branches.join(lengths.toDF("conv_id", "own_length"), "conv_id", "left")
             .join(lengths.toDF("base_id", "base_length"), "base_id", "left")
             .withColumn("taken", F.least("head", F.coalesce("base_length", F.lit(0))))
             .withColumn("rest", F.greatest(F.coalesce("own_length", F.lit(0)) - F.col("head"), F.lit(0)))
             .select("conv_id", "base_id", "head", "taken", "rest", (F.col("taken") + F.col("rest")).alias("size")))
    nothing = F.lit(None)
    roots = plans.select(
        "conv_id", "size", F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("print"),
        nothing.cast("bigint").alias("parent"), F.lit(0).cast("bigint").alias("n_chars"), nothing.cast("binary").alias("digest"))

    # Turns taken from the base keep their place, and so their sums.
    places = plans.where("taken > 0").select("conv_id", "size", F.col("base_id").alias("of"), F.explode(F.sequence(F.lit(1).cast("bigint"), "taken")).alias("no"))
    heads = places.join(prefixes.withColumnRenamed("conv_id", "of"), ["of", "no"]).select(
        "conv_id", "size", F.col("no").alias("depth"), _print([F.col("sum0"), F.col("sum1")]).alias("print"),
        _print([F.col("before0"), F.col("before1")]).alias("parent"), "n_chars", "digest")

    # For its own turns, a conversation's own head leaves the sum, what is left moves
    # to its new place, and the base's head comes in front.
    def sums_at(conv_id: str, no: str, name: str) -> DataFrame:
        return prefixes.select(F.col("conv_id").alias(conv_id), F.col("no").alias(no), *(F.col(f"sum{lane}").alias(f"{name}{lane}") for lane in range(len(PRIMES))))

    joints = (plans.where("rest > 0").join(sums_at("base_id", "taken", "front"), ["base_id", "taken"], "left")
              .join(sums_at("conv_id", "head", "cut"), ["conv_id", "head"], "left").na.fill(0, ["front0", "front1", "cut0", "cut1"]))

    def joined(name: str) -> Column:
        lanes = []
        for lane, prime in enumerate(PRIMES):
            own = F.pmod(F.col(f"{name}{lane}") - F.col(f"cut{lane}"), F.lit(prime))
            shift = _power(_base(seed, prime), F.pmod(F.col("taken") - F.col("head"), F.lit(prime - 1)), prime)
            lanes.append((F.col(f"front{lane}") + own * shift) % prime)
        return _print(lanes)

    tails = prefixes.join(joints, "conv_id").where("no > head").select(
        "conv_id", "size", (F.col("no") - F.col("head") + F.col("taken")).alias("depth"),
        joined("sum").alias("print"), joined("before").alias("parent"), "n_chars", "digest")
    return roots.unionByName(heads).unionByName(tails)


def _describe(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Adds what depends on other nodes.

    Sums over subtrees need no walk down the trie: every node hands its value to its
    smallest member, and that conversation passes exactly the nodes above it."""
    node = ["depth", "print"]
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (nodes.select(*node, "conv_id", "n_convs", "n_chars", "parent").join(children, node, "left").na.fill(0, ["n_children"])
             .join(parents, ["depth", "parent"], "left"))

    values = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"), (F.col("n_children") == 0).cast("bigint").alias("leaf"))
    from_here = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    passed = members.join(values, ["conv_id", "depth"], "left").select(
        *node, F.coalesce(F.sum("saved").over(from_here), F.lit(0)).alias("saved"), F.coalesce(F.sum("leaf").over(from_here), F.lit(0)).alias("leaves"))
    below = passed.groupBy(*node).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    key = F.concat_ws(":", *node)
    ends = joined_digests(
        members.where("depth = size").groupBy(key.alias("key"), F.expr(f"floor(conv_id / {IDS_PER_PIECE})").alias("place"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("piece")), ",")
    return (nodes.join(below, node).withColumn("key", key).join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
