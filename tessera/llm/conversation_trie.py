"""Prefix trie of conversations: how many start alike, and what sharing their beginnings saves."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tessera.llm.texts import map_batches, saved

HOT_SHARE = 1000

_PATHS = "conv_id long, end binary, path array<binary>, bytes array<long>"


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """Compacted trie of sequences, each given by the digests of all its prefixes.

    An edge covers the prefix lengths (top, bottom] of a sequence that runs
    through it. It is found in a hash table by its handle, the prefix whose
    length is the fattest on the edge, so that a binary search over lengths
    reaches the place where a new sequence leaves the trie.
    """

    def __init__(self):
        self.handles: dict[bytes, tuple[list[bytes], int, int]] = {}
        self.below: dict[bytes, tuple[list[bytes], int, int]] = {}

    def _link(self, path: list[bytes], top: int, bottom: int) -> None:
        self.handles[path[fattest(top, bottom) - 1]] = self.below[path[top]] = path, top, bottom

    def insert(self, path: list[bytes]) -> int:
        """Adds a sequence and returns how many of its prefixes were there before."""
        low, high = 0, len(path)
        while low < high:
            middle = fattest(low, high)
            edge = self.handles.get(path[middle - 1])
            if edge is None:
                high = middle - 1
            elif edge[2] <= len(path) and edge[0][edge[2] - 1] == path[edge[2] - 1]:
                low = edge[2]
            else:
                low = edge[1]
                break
        edge = self.below.get(path[low]) if low < len(path) else None
        if edge:
            other, top, bottom = edge
            high = min(bottom, len(path))
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if other[middle - 1] == path[middle - 1] else (low, middle - 1)
            if low < bottom:
                del self.handles[other[fattest(top, bottom) - 1]]
                self._link(other, top, low)
                self._link(other, low, bottom)
        if low < len(path):
            self._link(path, low, len(path))
        return low


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all prefixes of each conversation, from the empty one, and the bytes of text in each."""
    for batch in batches:
        paths, sums = [], []
        for turns in batch.column("turns").to_pylist():
            state = blake2b(digest_size=16)
            path, total = [state.digest()], [0]
            for turn in turns:
                state.update(turn["digest"])
                path.append(state.digest())
                total.append(total[-1] + turn["bytes"])
            paths.append(path)
            sums.append(total)
        yield pa.record_batch({"conv_id": batch.column("conv_id"), "end": pa.array([p[-1] for p in paths], pa.binary()),
                               "path": pa.array(paths, pa.list_(pa.binary())),
                               "bytes": pa.array(sums, pa.list_(pa.int64()))})


def _new_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Inserts a batch of conversations by rising id and gives each the nodes that it adds."""
    for batch in batches:
        trie, ids, depths, nodes = ZFastTrie(), [], [], []
        batch = batch.take(pc.sort_indices(batch.column("conv_id")))
        for conv_id, path in zip(batch.column("conv_id").to_pylist(), batch.column("path").to_pylist()):
            shared = trie.insert(path)
            nodes += path[shared:]
            depths += range(shared, len(path))
            ids += [conv_id] * (len(path) - shared)
        yield pa.record_batch({"node": pa.array(nodes, pa.binary()), "depth": pa.array(depths, pa.int64()),
                               "conv_id": pa.array(ids, pa.int64())})


def _id_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of every node; rows come sorted by node and id."""
    node, state = None, None
    for batch in batches:
        done = []
        for own, conv_id in zip(batch.column("end").to_pylist(), batch.column("conv_id").to_pylist()):
            if own != node:
                if state:
                    done.append((node, state.hexdigest()))
                node, state = own, sha256(b"%d" % conv_id)
            else:
                state.update(b",%d" % conv_id)
        yield pa.record_batch([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))],
                              ["node", "ends_sha256"])
    if state:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


def _with_owner(convs: DataFrame, owners: DataFrame) -> DataFrame:
    """Adds the owner of each conversation's ``exit`` node.

    A node where more than one in ``HOT_SHARE`` conversations leave is looked
    up by broadcast; there are fewer than ``HOT_SHARE`` of these.
    """
    used = saved(convs.groupBy(F.col("exit").alias("node")).agg(F.count("*").alias("n")).join(owners, "node"), "exits")
    most = (used.agg(F.sum("n")).first()[0] or 0) / HOT_SHARE
    hot = F.broadcast(used.filter(F.col("n") > most).select(F.col("node").alias("exit"), "owner"))
    cold = used.filter(F.col("n") <= most).select(F.col("node").alias("exit"), "owner")
    return convs.join(hot, "exit").unionByName(convs.join(hot, "exit", "left_anti").join(cold, "exit"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct beginnings of conversations, as nodes of one trie.

    ``turns`` has conv_id (integer), turn, role and text; other columns are
    ignored. Turns go by ``turn``, null first, ties by role and then in a fixed
    order. A null role or text counts as empty, rows without conv_id are left
    out, repeated rows are turns of their own. ``conversations`` may list more
    conv_ids, which have no turns. Without any conversation there is no node.

    A node is a distinct sequence of the first ``depth`` turns, from the empty
    root; its members are the conversations that start with it. Returns
    conv_id (smallest member), depth, parent_conv_id (that of the parent, null
    for the root), n_convs (members), n_children, n_leaves (childless nodes in
    its subtree), saved_tokens (over its subtree, UTF-8 bytes of each node's
    last text times its members but one) and ends_sha256 (of the decimal ids of
    members that end here, rising, joined by commas).

    Equal conversations are one sequence from the start. Batches of sequences
    go into compacted tries by rising id, and each sequence adds the nodes
    below the place where it leaves its trie. The smallest id that adds a node
    owns it, over all batches; owned nodes are the lower end of a sequence. All
    figures are then sums over sequences, reduced before they are shuffled.
    One row holds 24 bytes for each turn of a conversation, and no text.
    """
    said = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256))
    turn = F.struct("turn", "role", digest.alias("digest"), F.octet_length("text").cast("long").alias("bytes"))
    convs = said.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        ids = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        convs = convs.join(ids, "conv_id", "full")
    convs = convs.select("conv_id", F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(t.digest, t.bytes))
                         .alias("turns"))
    paths = saved(map_batches(convs, _paths, _PATHS), "paths")

    copies = paths.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    sequences = saved(paths.drop("end").join(copies, "conv_id"), "sequences")
    owners = saved(map_batches(sequences.select("conv_id", "path"), _new_nodes, "node binary, depth long, conv_id long")
                   .groupBy("node").agg(F.min("conv_id").alias("owner"), F.min("depth").alias("depth")), "owners")
    first = owners.groupBy(F.col("owner").alias("conv_id")).agg(F.min("depth").alias("first"))
    length = F.size("path") - 1
    sequences = saved(sequences.join(first, "conv_id", "left").withColumn("first", F.coalesce("first", length + 1))
                      .withColumn("exit", F.expr("if(first > 0, path[int(first) - 1], null)")), "sequences")

    parents = _with_owner(sequences.filter(F.col("first").between(1, length)).select("conv_id", "exit"),
                          owners.select("node", "owner"))
    inner = sequences.select(F.col("exit").alias("end")).distinct().withColumn("inner", F.lit(True))
    known = (sequences.join(parents.select("conv_id", F.col("owner").alias("parent")), "conv_id", "left")
             .join(inner, "end", "left"))
    steps = known.select("conv_id", "copies", "first", "parent", "bytes", length.alias("length"),
                         (F.col("inner").isNull() & (F.col("first") <= length)).cast("long").alias("leaf"),
                         F.posexplode("path").alias("depth", "node"))
    before = "bytes[greatest(depth - 1, 0)]"
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").cast("long").alias("depth"),
        F.max(F.expr("case when depth > first then conv_id when depth = first then parent end")).alias("parent_conv_id"),
        F.sum("copies").alias("n_convs"),
        F.sum(F.expr("bigint(depth < length and first <= depth + 1)")).alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.expr(f"greatest(bytes[int(greatest(first - 1, 0))] - {before}, 0) + (copies - 1) * (bytes[length] - {before})"))
        .alias("saved_tokens"))
    ends = map_batches(paths.select("end", "conv_id").repartition("end").sortWithinPartitions("end", "conv_id"), _id_hashes,
                       "node binary, ends_sha256 string")
    return nodes.join(ends, "node", "left").drop("node").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
