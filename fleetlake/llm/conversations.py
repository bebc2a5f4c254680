"""The tree of conversation beginnings: which conversations share their first turns, and what that saves.

Each distinct sequence of first turns is a node, named by a digest of its turns. A node must know the
totals of everything below it, but conversations can be long, so the tree is cut into bands of a fixed
height. Within a band, every node sends its own values straight to all nodes above it. The nodes at the
top of bands then form a tree of their own that is lower by that height, which is summed in the same
way. Last, the finished totals of these nodes go to the nodes of the band above them. So a node sends
at most as many rows as a band is high, and the number of rounds grows with the logarithm of the
longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import map_texts
from fleetlake.session import fresh_workspace

BAND_HEIGHT = 32
WORD = r"[^ \t-\r]+"
_ROOT = bytes(16)
_PATH = "conv_id long, depth long, node binary, n_words long, above array<array<binary>>, ends boolean"


def _ancestors(path: list[bytes], height: int) -> list[list[bytes]]:
    """The nodes that the last node of a path sends to, nearest first, for each level it belongs to.

    Level 0 has all nodes, and each further level those at multiples of ``height`` of the one before.
    On its last level a node reaches up to the top of its band, on others to just below the next one.
    """
    depth, step, out = len(path) - 1, 1, []
    while depth:
        count = depth // step % height
        out.append([path[depth - i * step] for i in range(1, (count or height - 1) + 1)])
        if count:
            break
        step *= height
    return out


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None, height: int = BAND_HEIGHT) -> DataFrame:
    """One row for the root and for each turn of every conversation: the node it leads to.

    Only digests and word counts of texts are sorted. A conversation passes through one task row by
    row, so its length is not bound by memory.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.unhex(F.md5(F.concat_ws(":", F.octet_length(role), role, text).cast("binary"))).alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    order = ("conv_id", F.col("turn").asc_nulls_first(), "content")
    rows = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions(*order)

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, found = [], []
        for batch in batches:
            for conv_id, content, n_words in zip(*(batch[n].to_pylist() for n in ("conv_id", "content", "n_words"))):
                if not found or found[-1][0] != conv_id:
                    if found:
                        found[-1][-1] = True
                    path = [_ROOT]
                    found.append([conv_id, 0, _ROOT, 0, [], False])
                if content is not None:
                    path.append(hashlib.blake2b(path[-1] + content, digest_size=len(_ROOT)).digest())
                    found.append([conv_id, len(path) - 1, path[-1], n_words, _ancestors(path, height), False])
            # Whether a conversation goes on after the last row is not known yet.
            yield _batch(found[:-1])
            del found[:-1]
        if found:
            found[-1][-1] = True
            yield _batch(found)

    return map_texts(rows, walk, _PATH)


def _batch(rows: list[list]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.list_(pa.binary())), pa.bool_()]
    columns = zip(*rows) if rows else [()] * len(kinds)
    names = [field.split()[0] for field in _PATH.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, height: int = BAND_HEIGHT
) -> tuple[DataFrame, DataFrame]:
    """All nodes of the tree, and the node at which each conversation ends.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` names
    further ones by ``conv_id``, which may have no turns. Turns are ordered by ``turn``, null first, and
    equal ones by content, so repeated rows count as repeated turns. Null roles and texts are empty;
    rows without a ``conv_id`` belong to no conversation. Without conversations there are no nodes.

    Nodes have ``node`` and ``parent`` (digests), ``depth``, ``conv_id`` and ``parent_conv_id`` (the
    smallest conversation through the node and through its parent), ``n_convs``, ``n_children``, and for
    the node with everything below it ``n_leaves`` and ``saved_tokens``, the words that need not be read
    again when shared turns are read once.
    """
    spark = turns.sparkSession
    folder = fresh_workspace(spark, "conversations")
    turn_paths(turns, conversations, height).write.parquet(f"{folder}/paths")
    paths = spark.read.schema(_PATH).parquet(f"{folder}/paths")
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if("ends").alias("n_ends"),
        F.first(F.struct("depth", "n_words", "above")).alias("own"),
    )
    # If every conversation ends at a node, nothing is below it.
    nodes = nodes.select(
        "node",
        F.struct("conv_id", "n_convs", "own.depth", "own.above").alias("own"),
        F.lit(0).cast("long").alias("n_children"),
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("own.n_words")).alias("saved_tokens"),
    )
    nodes = _with_totals(nodes, paths.agg(F.max("depth")).first()[0] or 0, height)
    parent = F.get(F.get("own.above", F.lit(0)), F.lit(0)).alias("parent")
    nodes = nodes.select("node", parent, "own.depth", "own.conv_id", "own.n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema(nodes.schema).parquet(f"{folder}/nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left"), paths.where("ends").select("node", "conv_id")


def _with_totals(nodes: DataFrame, deepest: int, height: int) -> DataFrame:
    """Add the values of all nodes below to each node's own."""
    top = 0
    while height ** (top + 1) <= deepest:
        top += 1
    levels = F.size("own.above")
    above = [F.get("own.above", F.lit(level)) for level in range(top + 1)]
    # Tops of bands send nothing yet, but their parents count them as children.
    nodes = _send(nodes, F.when(levels > 1, F.slice(above[0], 1, 1)).otherwise(above[0]), levels == 1, True)
    for level in range(1, top + 1):
        nodes = _send(nodes, F.when(levels == level + 1, above[level]))
    for level in reversed(range(top)):
        nodes = _send(nodes, F.when(levels > level + 1, above[level]))
    return nodes


def _send(nodes: DataFrame, targets: Column, full: Column | None = None, to_parent: bool = False) -> DataFrame:
    """Add each node's values to those of its ``targets``, or none of them unless ``full``."""
    targets = F.concat(F.array("node"), F.coalesce(targets, F.array().cast("array<binary>")))
    full = F.lit(True) if full is None else full
    sent = nodes.select(F.posexplode(targets).alias("place", "to"), full.alias("full"), *nodes.columns[1:])
    own, zero = F.col("place") == 0, F.lit(0).cast("long")
    children = F.when(own, F.col("n_children")).when(F.lit(to_parent) & (F.col("place") == 1), 1).otherwise(zero)
    return sent.groupBy(F.col("to").alias("node")).agg(
        F.first(F.when(own, F.col("own")), ignorenulls=True).alias("own"),
        F.sum(children).alias("n_children"),
        *(F.sum(F.when(own | F.col("full"), F.col(n)).otherwise(zero)).alias(n) for n in ("n_leaves", "saved_tokens")),
    )


def ending_digests(ends: DataFrame) -> DataFrame:
    """For each node a digest of the conversations that end there: their ids in ascending order, joined
    by commas. Ids are digested one by one in sorted order, so any number may end at one node."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            nodes, digests = [], []
            for own, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if own == node:
                    state.update(b",%d" % conv_id)
                    continue
                if node is not None:
                    nodes.append(node)
                    digests.append(state.hexdigest())
                node, state = own, hashlib.sha256(b"%d" % conv_id)
            yield _digests(nodes, digests)
        if node is not None:
            yield _digests([node], [state.hexdigest()])

    ordered = ends.repartition("node").sortWithinPartitions("node", "conv_id")
    return map_texts(ordered, digest, "node binary, ends_sha256 string")


def _digests(nodes: list[bytes], digests: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_tree`, named by depth and smallest conversation, with a digest of the
    conversations that end at each."""
    nodes, ends = prefix_tree(turns, conversations)
    none = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(ending_digests(ends), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
