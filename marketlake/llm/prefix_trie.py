"""The prefix trie of a set of conversations: which openings they share, and what caching
them would save.

A node stands for a sequence of first turns, and its members are the conversations that
start with it. Turns are hashed first, so the trie is built without moving any text.

Subtree totals are found by time-forward processing. Nodes are sorted deepest first; each
sends its totals to its parent through a priority queue, where they wait until the parent's
turn comes. A queue that outgrows memory writes sorted runs to disk. The nodes that very many
conversations share form the top of the trie; every subtree below it lies whole in one shard.
Shards run side by side, and what their roots send up is added to the top in a last pass.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import stored
from marketlake.operators.windows import number_rows

SHARDS = 1000
QUEUE_ITEMS = 1_000_000
# Turns whose hashes one task combines; longer conversations are hashed in blocks.
BLOCK_TURNS = 10_000

NODE = ["depth", "a", "b"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """A priority queue of ``(key, value)``. Beyond ``max_items`` its items are written to a
    temporary file as one sorted run, of which only the first item stays in memory."""

    def __init__(self, max_items: int = QUEUE_ITEMS):
        self.max_items = max_items
        self.heap: list[tuple] = []
        self.runs: list[Iterator[tuple]] = []
        self.new_items = 0

    def push(self, key: tuple, value: tuple) -> None:
        if self.new_items >= self.max_items:
            self._spill()
        heappush(self.heap, (key, -1, value))
        self.new_items += 1

    def pop(self, key: tuple) -> Iterator[tuple]:
        """Take out the values of ``key``, which must be the smallest key if it is there."""
        while self.heap and self.heap[0][0] == key:
            _, run, value = heappop(self.heap)
            if run < 0:
                self.new_items -= 1
            else:
                self._advance(run)
            yield value

    def _spill(self) -> None:
        items = sorted((key, value) for key, run, value in self.heap if run < 0)
        self.heap = sorted(item for item in self.heap if item[1] >= 0)
        self.runs.append(self._stored_run(items))
        self.new_items = 0
        self._advance(len(self.runs) - 1)

    def _advance(self, run: int) -> None:
        item = next(self.runs[run], None)
        if item:
            heappush(self.heap, (item[0], run, item[1]))

    @staticmethod
    def _stored_run(items: list[tuple]) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()  # has no name, so it is gone when the task ends
        for start in range(0, len(items), 10_000):
            pickle.dump(items[start:start + 10_000], file)
        end = file.tell()
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                while file.tell() < end:
                    yield from pickle.load(file)
        return read()


def send_totals_up(batches: Iterator[pa.RecordBatch], max_items: int) -> Iterator[pa.RecordBatch]:
    """Complete the totals of nodes that come deepest first, then by hash.

    A node ``is_root`` when its parent is not among the nodes of this task.
    """
    queue = SpillingQueue(max_items)
    for batch in batches:
        totals = []
        columns = [batch.column(name).to_pylist()
                   for name in (*NODE, "up_a", "up_b", "is_root", *TOTALS)]
        for depth, a, b, up_a, up_b, is_root, children, leaves, saved in zip(*columns, strict=True):
            for more_leaves, more_saved in queue.pop((-depth, a, b)):
                children += 1
                leaves += more_leaves
                saved += more_saved
            leaves = leaves or 1
            if not is_root:
                queue.push((1 - depth, up_a, up_b), (leaves, saved))
            totals.append((children, leaves, saved))
        for name, values in zip(TOTALS, zip(*totals, strict=True), strict=True):
            batch = batch.set_column(batch.schema.get_field_index(name), name,
                                     pa.array(values, pa.int64()))
        yield batch


def _passed_up(nodes: DataFrame, max_items: int) -> DataFrame:
    """``nodes``, each task's sorted in reverse level order, with their totals."""
    return nodes.sortWithinPartitions(F.desc("depth"), "a", "b").mapInArrow(
        lambda batches: send_totals_up((b for b in batches if b.num_rows), max_items), nodes.schema)


def hashed_prefixes(turns: DataFrame, size: Column) -> DataFrame:
    """Per turn: its conversation, its place ``depth`` from 1, the 128-bit hash ``a, b`` of all
    turns up to it, that of the turns before it (``up_a, up_b``), and its ``size``."""
    content = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(F.lit(1), *content).alias("a"),
        F.xxhash64(F.lit(2), *content).alias("b"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    rows = number_rows(rows, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], "depth")
    # A prefix's hash combines those of its turns, each hashed with its place.
    rows = rows.select("conv_id", "depth", "size", F.expr(f"depth div {BLOCK_TURNS}").alias("block"),
                       *[F.xxhash64("depth", c).alias(c) for c in ("a", "b")])
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    rows = stored(rows.select("*", *[F.bit_xor(c).over(so_far).alias(f"to_{c}") for c in ("a", "b")]),
                  "trie-turns")
    blocks_before = (Window.partitionBy("conv_id").orderBy("block")
                     .rowsBetween(Window.unboundedPreceding, -1))
    long_ones = rows.where(f"depth = {BLOCK_TURNS}").select("conv_id")
    blocks = (rows.join(long_ones, "conv_id", "left_semi").groupBy("conv_id", "block")
              .agg(F.bit_xor("a").alias("block_a"), F.bit_xor("b").alias("block_b"))
              .select("conv_id", "block", *[F.bit_xor(f"block_{c}").over(blocks_before).alias(f"before_{c}")
                                            for c in ("a", "b")]))
    to = {c: F.col(f"to_{c}").bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))) for c in ("a", "b")}
    return rows.join(stored(blocks, "trie-blocks"), ["conv_id", "block"], "left").select(
        "conv_id", "depth", to["a"].alias("a"), to["b"].alias("b"),
        to["a"].bitwiseXOR(F.col("a")).alias("up_a"), to["b"].bitwiseXOR(F.col("b")).alias("up_b"), "size")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None,
                shards: int = SHARDS, queue_items: int = QUEUE_ITEMS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie over ``turns(conv_id, turn, role, text)``, and where each
    conversation ends.

    Nodes: ``conv_id`` (the smallest member) and ``depth``, which name a node;
    ``parent_conv_id`` (null for the root); ``n_convs`` members; ``n_children``; ``n_leaves``,
    childless nodes in its subtree, itself included; ``saved_tokens``, what its subtree would
    save if each node's last turn were read once instead of once per member. The ``size`` of a
    turn is its text's UTF-8 bytes unless given. Ends: ``member``, and the ``conv_id`` and
    ``depth`` of the node with all of its turns.

    Turns are ordered by ``turn``, nulls first; ties come in an order that their content fixes,
    and repeated rows are turns of their own. A null role or text counts as empty. Turns
    without a conv_id belong to no conversation. ``conversations(conv_id)`` may add
    conversations without turns, which end at the root. No conversations give no nodes.

    A subtree shared by at most one in ``shards`` conversations is worked on by one task, which
    reads it as a stream; the top of the trie has fewer than ``shards`` nodes per depth.
    """
    size = F.octet_length("text") if size is None else size
    prefixes = hashed_prefixes(turns, size)
    ids = prefixes.select("conv_id").distinct()
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select("conv_id")).distinct()
    none = F.lit(0).cast("long")
    roots = ids.select("conv_id", F.lit(0).alias("depth"), none.alias("a"), none.alias("b"),
                       none.alias("up_a"), none.alias("up_b"), none.alias("size"))
    paths = stored(prefixes.unionByName(roots), "trie-paths")
    nodes = stored(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"),
        F.count(F.lit(1)).alias("n_convs"), F.min("size").alias("size"))
        .select("*", none.alias("n_children"), none.alias("n_leaves"),
                ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), "trie-nodes")

    n_conversations = nodes.where("depth = 0").agg(F.sum("n_convs")).first()[0] or 0
    in_top = F.col("n_convs") > n_conversations // shards
    top, below = nodes.where(in_top), nodes.where(~in_top)
    # Each conversation leaves the top of the trie at the root of one shard's subtree.
    subtrees = stored(paths.join(top.select(*NODE), NODE, "left_anti").groupBy("conv_id")
                      .agg(F.min(F.struct("depth", "a", "b")).alias("subtree")), "trie-subtrees")
    below = (below.join(subtrees, "conv_id")
             .withColumn("is_root", F.col("depth") == F.col("subtree.depth"))
             .repartition("subtree").drop("subtree"))
    below = stored(_passed_up(below, queue_items), "trie-shards")
    sent = (below.where("is_root")
            .groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b"))
            .agg(F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"),
                 F.sum("saved_tokens").alias("saved")))
    top = top.join(sent, NODE, "left").select(
        *[c for c in top.columns if c not in TOTALS], F.coalesce("children", none).alias("n_children"),
        F.coalesce("leaves", none).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("saved", none)).alias("saved_tokens"),
        (F.col("depth") == 0).alias("is_root"))
    complete = stored(below.unionByName(_passed_up(top.repartition(1), queue_items)), "trie-totals")

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"),
                           F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    found = complete.join(parents, ["depth", "up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS)
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last"))
    ends = stored(last.select(F.col("conv_id").alias("member"), "last.*"), "trie-ends").join(
        nodes.select(*NODE, "conv_id"), NODE).select("member", "conv_id", "depth")
    return found, ends
