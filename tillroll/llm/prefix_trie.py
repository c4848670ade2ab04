"""The prefix trie of a table of conversations, in balanced parentheses.

A node of the trie is a sequence of turns with which some conversation starts. What a
training run saves by computing shared openings once follows from totals over subtrees.

Equal conversations are collapsed first, and a node below which only one sequence is left
needs no trie: its totals are sums along that sequence. The other nodes are dealt into
shards of whole subtrees. Each shard is written as one string of parentheses, in which a
subtree is what lies between a parenthesis and its close; totals are differences of
cumulative sums at the two. Nodes with too many sequences for a shard form the shared
spine: the totals of the shards below them are merged, and the spine is encoded in turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.operators.ranking import with_positions

SHARD_SEQUENCES = 100_000
CHUNK_BITS = 12  # turns of one conversation that one task sums up
ID_BITS = 16  # ids that are joined into one text
KEY = ["key_a", "key_b"]


def turns_in_order(turns: DataFrame) -> DataFrame:
    """Adds ``place``, from 1 in each conversation, and ``last``, its number of turns; conversations may be longer than a task can hold.

    Turns are ordered by ``turn``, null first, and equal ones by a hash of role and text.
    """
    tie = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    placed = with_positions(turns.withColumn("tie", tie), "conv_id", F.col("turn").asc_nulls_first(), "tie", name="place")
    starts = placed.groupBy("conv_id").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("last"))
    return placed.join(starts, "conv_id").withColumn("place", F.col("place") - F.col("start") + 1).drop("start", "tie")


class Parentheses:
    """A trie as balanced parentheses. ``opens`` is where each node opens, in the order of ``parents``.

    ``parents`` has the number of each node's parent, or -1.
    """

    def __init__(self, parents: np.ndarray):
        children: list[list[int]] = [[] for _ in parents]
        stack = []
        for node, parent in enumerate(parents.tolist()):
            (children[parent] if parent >= 0 else stack).append(node)
        self.opens = np.zeros(len(parents), dtype=np.int64)
        steps = np.full(2 * len(parents), -1, dtype=np.int64)
        at = 0
        while stack:
            node = stack.pop()
            if node >= 0:
                self.opens[node], steps[at] = at, 1
                stack.append(-1)
                stack.extend(children[node])
            at += 1
        self.excess = np.cumsum(steps)
        self.is_leaf = np.r_[(steps[:-1] == 1) & (steps[1:] == -1), False] if len(steps) else np.zeros(0, dtype=bool)

    def closes(self) -> np.ndarray:
        """Where each node closes: the first place after its opening with a smaller excess.

        Blocks of doubling size hold their least excess. A search climbs until the block to its
        right goes low enough, and descends there; all nodes are searched at once.
        """
        size = 1 << max(0, len(self.excess) - 1).bit_length()
        least = [np.r_[self.excess, np.full(size - len(self.excess), -1)]]
        while len(least[-1]) > 1:
            least.append(np.minimum(least[-1][::2], least[-1][1::2]))
        at, level, bound = self.opens.copy(), np.zeros(len(self.opens), dtype=np.int64), self.excess[self.opens]
        climbing = np.arange(len(at))
        for k, low in enumerate(least[:-1]):
            here = at[climbing]
            found = (here % 2 == 0) & (low[here | 1] < bound[climbing])
            at[climbing[found]] += 1
            level[climbing[found]] = k
            climbing = climbing[~found]
            at[climbing] >>= 1
        for k in range(len(least) - 2, -1, -1):
            down = np.flatnonzero(level > k)
            left = 2 * at[down]
            at[down] = left + (least[k][left] >= bound[down])
        return at


def subtree_totals(frame: pd.DataFrame) -> pd.DataFrame:
    """``n_children``, ``n_leaves`` and ``saved_tokens`` of the nodes of a shard.

    Rows are nodes (``is_node``, ``key_a``, ``key_b``, ``parent_a``, ``parent_b``, ``saved``) or
    what hangs below the parent: ``hanging`` subtrees with ``leaves`` leaves. The root is its own parent.
    """
    inner = frame["is_node"].to_numpy()
    number = {key: n for n, key in zip(np.flatnonzero(inner).tolist(), zip(frame.loc[inner, "key_a"], frame.loc[inner, "key_b"], strict=True), strict=True)}
    parents = np.array([number.get(key, -1) for key in zip(frame["parent_a"], frame["parent_b"], strict=True)], dtype=np.int64)
    parents[parents == np.arange(len(parents))] = -1
    trie = Parentheses(parents)
    by_place = lambda values, where: np.r_[0, np.cumsum(np.bincount(trie.opens[where], values[where], len(trie.excess)).astype(np.int64))]
    saved = by_place(frame["saved"].to_numpy(), slice(None))
    leaf_weights = np.r_[0, np.cumsum(frame["leaves"].to_numpy()[np.argsort(trie.opens)][trie.is_leaf[np.sort(trie.opens)]])]
    rank = np.r_[0, np.cumsum(trie.is_leaf)]
    begin, end = trie.opens[inner], trie.closes()[inner]
    below = np.bincount(parents[parents >= 0], frame["hanging"].to_numpy()[parents >= 0], len(frame)).astype(np.int64)
    return frame.loc[inner, [*KEY, "parent_a", "parent_b"]].assign(
        n_children=below[inner], n_leaves=leaf_weights[rank[end]] - leaf_weights[rank[begin]],
        saved_tokens=saved[end] - saved[begin], is_root=parents[inner] < 0)


TOTALS = "key_a long, key_b long, parent_a long, parent_b long, n_children long, n_leaves long, saved_tokens long, is_root boolean"


def _sequences(turns: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The conversations with the key of their whole sequence, and the nodes on the path of each distinct sequence."""
    text = F.coalesce("text", F.lit(""))
    placed = turns_in_order(turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.xxhash64(text, F.lit(1)).cast("string").alias("text"),
        F.xxhash64(F.lit(2), text).alias("other"), F.char_length(text).cast("long").alias("chars")))
    # a sequence is known by the sum without carry of hashes of its turns and their places
    hashed = stored(placed.select("conv_id", "place", "chars", F.xxhash64("place", "role", "text", "other").alias("turn_a"),
                                  F.xxhash64("other", "text", "role", "place").alias("turn_b")), "turns")
    whole = hashed.groupBy("conv_id").agg(F.bit_xor("turn_a").alias("key_a"), F.bit_xor("turn_b").alias("key_b"),
                                          F.count(F.lit(1)).alias("turns"), F.sum("chars").alias("all_chars"))
    whole = stored(members.join(whole, "conv_id", "left").na.fill(0), "conversations")
    distinct = whole.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"),
                                       F.max("turns").alias("turns"), F.max("all_chars").alias("all_chars")).drop(*KEY)
    distinct = stored(distinct, "sequences")
    path = hashed.join(distinct, "conv_id").withColumn("chunk", F.shiftright("place", CHUNK_BITS))
    sums = {"key_a": F.bit_xor("turn_a"), "key_b": F.bit_xor("turn_b"), "to_here": F.sum("chars")}
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = path.groupBy("conv_id", "chunk").agg(*[total.alias(f"of_{name}") for name, total in sums.items()]).select(
        "conv_id", "chunk", F.bit_xor("of_key_a").over(earlier).alias("before_a"), F.bit_xor("of_key_b").over(earlier).alias("before_b"),
        F.sum("of_to_here").over(earlier).alias("before")).filter("chunk > 0")
    zero = F.lit(0).cast("long")
    nodes = path.select("*", *[total.over(so_far).alias(name) for name, total in sums.items()]).join(chunks, ["conv_id", "chunk"], "left").select(
        "conv_id", "copies", "turns", "all_chars", "place", "chars",
        F.col("key_a").bitwiseXOR(F.coalesce("before_a", zero)).alias("key_a"),
        F.col("key_b").bitwiseXOR(F.coalesce("before_b", zero)).alias("key_b"), "turn_a", "turn_b",
        (F.col("to_here") + F.coalesce("before", zero)).alias("to_here"))
    root = distinct.select("conv_id", "copies", "turns", "all_chars", *[zero.alias(name) for name in (
        "place", "chars", "key_a", "key_b", "turn_a", "turn_b", "to_here")])
    return whole, stored(nodes.unionByName(root), "paths")


def _end_digests(whole: DataFrame) -> DataFrame:
    """``ends_sha256`` of each sequence: of the ascending ids of its conversations, joined by commas.

    Ids are sorted and joined in bounded runs. A digest has to read them in order, so the runs
    of one sequence then pass one task, which holds one run at a time.
    """
    runs = whole.groupBy(*KEY, F.shiftright("conv_id", ID_BITS).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for frame in frames:
            done = []
            for a, b, ids in zip(frame["key_a"], frame["key_b"], frame["ids"], strict=True):
                if (a, b) == key:
                    state.update(b"," + ids.encode())
                else:
                    if state:
                        done.append((*key, state.hexdigest()))
                    key, state = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if state:
            yield pd.DataFrame([(*key, state.hexdigest())], columns=[*KEY, "ends_sha256"])

    return runs.repartition(*KEY).sortWithinPartitions(*KEY, "run").mapInPandas(digest, "key_a long, key_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``members`` (``conv_id``, distinct) may add conversations without turns, which only the root
    holds. Null roles and texts are empty; rows without ``conv_id`` belong to no conversation.
    Columns: ``conv_id``, the smallest that starts with the node; ``depth``; ``parent_conv_id``;
    ``n_convs``; ``n_children``; ``n_leaves`` and ``saved_tokens`` of its subtree, each node
    saving the characters of its last text once for every conversation but one; and
    ``ends_sha256`` of the ids that end there. Without conversations there is no node.
    """
    turns = turns.filter("conv_id IS NOT NULL")
    members = (turns if members is None else members.filter("conv_id IS NOT NULL")).select("conv_id").distinct()
    whole, paths = _sequences(turns, members)
    nodes = stored(paths.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.first("place").alias("depth"), F.sum("copies").alias("n_convs"), F.count(F.lit(1)).alias("sequences"),
        F.first("chars").alias("chars"), F.first("turn_a").alias("turn_a"), F.first("turn_b").alias("turn_b"),
        # what counts where a single sequence is left
        F.max((F.col("turns") > F.col("place")).cast("long")).alias("goes_on"),
        F.max((F.col("copies") - 1) * (F.col("all_chars") - F.col("to_here") + F.col("chars"))).alias("saved_on")), "nodes")
    parent = lambda side: F.col(f"key_{side}").bitwiseXOR(F.col(f"turn_{side}")).alias(f"parent_{side}")
    nodes = nodes.select("*", parent("a"), parent("b"))

    shared = nodes.filter("sequences > 1").select(*KEY, "sequences", "n_convs", "parent_a", "parent_b")
    per_sequence = Window.partitionBy("conv_id")
    fits = F.col("sequences") <= shard_sequences
    on_path = stored(paths.join(shared, KEY).select(
        "*", F.min_by(F.struct(*KEY), F.when(fits, F.col("place"))).over(per_sequence).alias("shard"),
        F.max("place").over(per_sequence).alias("deepest")), "shared-paths")
    inner = on_path.groupBy(*KEY).agg(
        F.lit(True).alias("is_node"),
        F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"),
        F.max((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), F.lit(0).cast("long").alias("leaves"), F.lit(1).cast("long").alias("hanging"),
        F.max(F.when(fits, F.col("shard"))).alias("shard"))
    # a sequence that goes on alone below its last shared node is one leaf
    alone = on_path.filter("place = deepest AND turns > place").select(
        F.lit(0).cast("long").alias("key_a"), F.lit(0).cast("long").alias("key_b"), F.lit(False).alias("is_node"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"),
        ((F.col("copies") - 1) * (F.col("all_chars") - F.col("to_here"))).alias("saved"), F.lit(1).cast("long").alias("leaves"),
        F.lit(1).cast("long").alias("hanging"), F.when(fits, F.col("shard")).alias("shard"))
    parts = stored(inner.unionByName(alone), "trie-parts")
    buckets = max(1, -(-parts.count() // (4 * shard_sequences)))
    in_shards = stored(parts.filter("shard IS NOT NULL").withColumn("bucket", F.pmod(F.xxhash64("shard"), F.lit(buckets))).groupBy("bucket").applyInPandas(
        subtree_totals, TOTALS), "shard-totals")
    below_spine = in_shards.filter("is_root").select("parent_a", "parent_b", F.col("saved_tokens").alias("saved"), F.col("n_leaves").alias("leaves"), F.lit(1).cast("long").alias("hanging"))
    spine = parts.filter("shard IS NULL")
    merged = spine.filter("NOT is_node").select("parent_a", "parent_b", "saved", "leaves", "hanging").unionByName(below_spine).groupBy(
        "parent_a", "parent_b").agg(*[F.sum(name).alias(name) for name in ("saved", "leaves", "hanging")])
    in_spine = spine.filter("is_node").drop("shard").unionByName(merged.select(
        F.lit(False).alias("is_node"), F.lit(0).cast("long").alias("key_a"), F.lit(0).cast("long").alias("key_b"), "*")).withColumn("bucket", F.lit(0)).groupBy(
        "bucket").applyInPandas(subtree_totals, TOTALS)
    totals = in_shards.unionByName(in_spine).select(*KEY, "n_children", "n_leaves", "saved_tokens")

    parents = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    full = nodes.join(totals, KEY, "left").join(_end_digests(whole), KEY, "left").join(parents, ["parent_a", "parent_b"])
    return full.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", "goes_on").alias("n_children"), F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", "saved_on").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
