"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for a distinct sequence of first turns. Its id is the exclusive or of one 128-bit hash
per turn and depth, so ids of long conversations are running totals that many tasks compute together,
and a node's parent is its own id without the last turn.

Totals over subtrees come from a centroid decomposition, since a trie can be as deep as its longest
conversation. A component too large for one task is split at its centroid, the deepest node holding
more than half of the component's weight. What the centroid's side adds up to is added to the nodes
on the path from the centroid to the component's top, which are exactly those holding more than half.
Each split halves the weight, so few are needed, and the small components left are summed in tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import in_ranges, running, stored

COMPONENT_TURNS = 100_000  # turns, repeats included, below the top of a component that one task sums


def _node_id(a: str, b: str) -> Column:
    return F.unhex(F.concat(*[F.lpad(F.hex(F.col(half)), 16, "0") for half in (a, b)]))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's way through the trie: ``conv_id, depth, length, n_chars, node, parent``.

    Depth 0 is the root, which every conversation starts at, also those that only ``conversations`` names.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("a").asc(), F.col("b").asc()]
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.where("conv_id is not null")
    hashed = turns.select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
        F.char_length(text).cast("long").alias("n_chars"),
    )
    ranges = in_ranges(hashed, ["conv_id"], order)
    placed = running(ranges, ["conv_id"], order, depth=("sum", F.lit(1))).withColumnRenamed("depth_all", "length")
    placed = placed.withColumns({"a": F.xxhash64("depth", "a"), "b": F.xxhash64("b", "depth")})
    met = running(placed, ["conv_id"], [F.col("depth").asc()], node_a=("xor", F.col("a")), node_b=("xor", F.col("b")))
    met = met.withColumns({"parent_a": F.col("node_a").bitwiseXOR(F.col("a")), "parent_b": F.col("node_b").bitwiseXOR(F.col("b"))})
    below = met.select(
        "conv_id", "depth", "length", "n_chars", _node_id("node_a", "node_b").alias("node"), _node_id("parent_a", "parent_b").alias("parent")
    )
    known = turns.select("conv_id", F.lit(1).alias("n"))
    if conversations is not None:
        known = known.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(0).alias("n")))
    lengths = known.groupBy("conv_id").agg(F.sum("n").alias("length"))
    zero = F.lit(0).cast("long")
    roots = lengths.select(
        "conv_id", zero.alias("depth"), "length", zero.alias("n_chars"), F.unhex(F.lit("0" * 32)).alias("node"), F.lit(None).cast("binary").alias("parent")
    )
    return stored(below.unionByName(roots), "paths")


def _sum_components(values: Sequence[str]):
    """Sums over subtrees within whole components, for rows that come sorted by ``top``."""

    def totals(part: pa.Table) -> pa.RecordBatch:
        place = {node: i for i, node in enumerate(part["node"].to_pylist())}
        parents = [place.get(parent) for parent in part["parent"].to_pylist()]
        tops = part["top"].to_pylist()
        depths = part["depth"].to_pylist()
        deepest_first = sorted(range(len(depths)), key=depths.__getitem__, reverse=True)
        columns = [part["node"].combine_chunks()]
        for name in values:
            total = part[name].to_pylist()
            for i in deepest_first:
                parent = parents[i]
                if parent is not None and tops[parent] == tops[i]:
                    total[parent] += total[i]
            columns.append(pa.array([x + y for x, y in zip(total, part[f"{name}_below"].to_pylist())], pa.int64()))
        return pa.record_batch(columns, names=["node", *values])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # the component not read to its end yet
        for batch in batches:
            if not batch.num_rows:
                continue
            tops = batch["top"].to_pylist()
            first = len(tops)
            while first and tops[first - 1] == tops[-1]:
                first -= 1
            if first or (waiting and waiting[-1]["top"][-1].as_py() != tops[-1]):
                yield totals(pa.Table.from_batches([*waiting, batch.slice(0, first)]))
                waiting = []
            waiting.append(batch.slice(first))
        if waiting:
            yield totals(pa.Table.from_batches(waiting))

    return run


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: Sequence[str], component_turns: int = COMPONENT_TURNS) -> DataFrame:
    """For each node the sums of ``values`` over its subtree, itself included: ``node`` and the sums.

    ``nodes`` has ``node, parent, conv_id, depth, weight`` and the values, all long. ``conv_id`` is any
    conversation through the node, ``weight`` the sum over the subtree of some positive number per node.
    """
    state = nodes.withColumns({"top": F.unhex(F.lit("0" * 32)), **{f"{v}_below": F.lit(0).cast("long") for v in values}})
    while True:
        large = state.groupBy("top").agg(F.max("weight").alias("total")).where(F.col("total") > component_turns)
        holds_half = F.col("weight") * 2 > F.col("total")
        centroid = F.max_by(F.struct("node", "depth", "weight"), "depth").alias("c")
        cuts = stored(
            state.join(large, "top").where(holds_half).groupBy("top", "total").agg(centroid).select(
                "top", "total", F.col("c.node").alias("centroid"), F.col("c.depth").alias("c_depth"), F.col("c.weight").alias("c_weight")
            ),
            "centroids",
        )
        if cuts.isEmpty():
            break
        # Where each conversation goes on from the centroid names the component that its later turns fall in.
        onward = paths.select("conv_id", F.col("node").alias("branch"), F.col("parent").alias("centroid"))
        onward = onward.join(cuts.select("top", "centroid"), "centroid").select("conv_id", "top", "branch")
        is_centroid = F.coalesce(F.col("node") == F.col("centroid"), F.lit(False))
        is_under = F.coalesce(F.col("branch").isNotNull() & (F.col("depth") > F.col("c_depth")), F.lit(False))
        marked = state.join(cuts, "top", "left").join(onward, ["conv_id", "top"], "left")
        marked = stored(marked.withColumns({"is_centroid": is_centroid, "is_under": is_under, "on_path": F.coalesce(holds_half, F.lit(False))}), "split")
        sums = marked.where("is_centroid or is_under").groupBy("top").agg(*[F.sum(v).alias(f"{v}_sum") for v in values])
        state = marked.join(sums, "top", "left").select(
            "node", "parent", "conv_id", "depth",
            F.when(F.col("is_centroid"), 0).when(F.col("on_path"), F.col("weight") - F.col("c_weight")).otherwise(F.col("weight")).alias("weight"),
            F.when(F.col("is_centroid"), F.col("node")).when(F.col("is_under"), F.col("branch")).otherwise(F.col("top")).alias("top"),
            *[F.when(F.col("is_centroid"), 0).otherwise(F.col(v)).alias(v) for v in values],
            *[(F.col(f"{v}_below") + F.when(F.col("on_path"), F.col(f"{v}_sum")).otherwise(0)).alias(f"{v}_below") for v in values],
        )
    fields = ", ".join(["node binary", *[f"{v} long" for v in values]])
    return state.repartition("top").sortWithinPartitions("top").mapInArrow(_sum_components(values), fields)


@dataclass
class PrefixTrie:
    """``nodes`` of the trie, and the conversations that end at them: ``ends`` holds ``node, conv_id``."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, component_turns: int = COMPONENT_TURNS) -> PrefixTrie:
    """The trie of all conversations' first turns.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored. Turns are ordered by ``turn``,
    null first, and equal ones by role and a hash of the text; repeated rows are turns of their own. A null
    role or text counts as empty. Rows without ``conv_id`` are left out. ``conversations`` may name
    conversations that have no turns; they end at the root. Without any conversation the trie is empty.

    Nodes have ``node`` (its id), ``conv_id`` (the smallest conversation through it), ``depth``,
    ``parent_conv_id`` (that of the parent; null for the root), ``n_convs`` (conversations through it),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree) and ``saved_tokens``: over its subtree, the
    characters of each node's last turn times the conversations that need not store it again.
    """
    paths = conversation_paths(turns, conversations)
    found = paths.groupBy("node", "parent").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.min("n_chars").alias("n_chars"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    found = stored(found, "nodes")
    children = found.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = found.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)).cast("long"),
        "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_chars"),
    })
    values = ["n_leaves", "saved_tokens"]
    sums = subtree_totals(nodes.select("node", "parent", "conv_id", "depth", "weight", *values), paths, values, component_turns)
    parents = found.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.drop(*values).join(sums, "node").join(parents, "parent", "left")
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *values]
    return PrefixTrie(out.select(*columns), paths.where("depth = length").select("node", "conv_id"))


def listed_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, ascending and joined by commas: ``node, sha256``.

    The ids of a crowded node are joined to blocks by many tasks; one task then only runs the digest over
    the blocks in turn, holding one at a time.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
            starts = [i for i in range(len(ids)) if not i or nodes[i] != nodes[i - 1]]
            blocks = [",".join(map(str, ids[i:j])) for i, j in zip(starts, [*starts[1:], len(ids)])]
            yield pa.record_batch(
                [pa.array([nodes[i] for i in starts], pa.binary()), pa.array([ids[i] for i in starts], pa.int64()), pa.array(blocks, pa.string())],
                names=["node", "first", "ids"],
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running_digest = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"], batch["ids"]):
                node = node.as_py()
                if node != current:
                    if current is not None:
                        done.append((current, running_digest.hexdigest()))
                    current, running_digest = node, hashlib.sha256()
                else:
                    running_digest.update(b",")
                running_digest.update(ids.as_py().encode())
            yield pa.record_batch([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], names=["node", "sha256"])
        if current is not None:
            yield pa.record_batch([pa.array([current], pa.binary()), pa.array([running_digest.hexdigest()])], names=["node", "sha256"])

    ranged = members.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    blocks = ranged.mapInArrow(join_ids, "node binary, first long, ids string")
    return blocks.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, sha256 string")
