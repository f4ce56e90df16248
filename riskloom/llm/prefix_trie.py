"""The trie of conversation beginnings: which turns many conversations start with.

A node is a distinct sequence of first turns, and its members are the conversations that
start with it. Texts are hashed once; from then on a conversation is a row of turn ids.
These rows are sorted and cut into range shards, and each shard finds its nodes with numpy:

* turn ids are padded to matrices of a few columns, which ``lexsort`` orders;
* a row that differs from the row above in some column starts a new node there and in every
  later column: the change masks, OR-accumulated along the columns, mark all node starts;
* with the depth that each row shares with the row above, every figure of a node is a sum
  or a minimum over its rows, which ``reduceat`` takes for all nodes of a depth at once.

Only nodes on the path of a shard's first or last row can reach into another shard. Their
figures are summed up over the shards, and each border between two shards adds a correction
for the turns that the rows on both sides share.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.tables import sized, stored

#: A shard holds about this many turns, or one conversation that is longer.
TURNS_PER_SHARD = 1_000_000
#: Columns of a padded matrix.
COLUMNS = 16

FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary())]
    + [(c, pa.int64()) for c in ("conv_id", "parent_conv_id", *FIGURES)]
    + [("ends", pa.list_(pa.int64()))]
    + [("first_path", pa.list_(pa.binary())), ("last_path", pa.list_(pa.binary())), ("first_chars", pa.list_(pa.int64()))]
)
PART_SCHEMA = (
    "shard int, depth long, node binary, parent binary, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends array<long>, "
    "first_path array<binary>, last_path array<binary>, first_chars array<long>"
)


def turn_hashes(chats: DataFrame) -> DataFrame:
    """``conv_id, path, chars``: a 128-bit hash and the number of code points of every turn."""
    turn = lambda t: (F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit("")))

    def hashed(t: F.Column) -> F.Column:
        role, text = turn(t)
        return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))

    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    return chats.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(turns, hashed).alias("path"),
        F.transform(turns, lambda t: F.length(turn(t)[1]).cast("long")).alias("chars"),
    )


def _ranks(hashes: np.ndarray) -> np.ndarray:
    """Small ids from 1 up in the order of the hashes; 0 is left for padding."""
    order = np.lexsort((hashes[:, 1], hashes[:, 0]))
    ids = np.zeros(len(hashes), dtype=np.int64)
    if len(ids):
        same = np.all(hashes[order[1:]] == hashes[order[:-1]], axis=1)
        ids[order] = np.cumsum(np.concatenate(([True], ~same)))
    return ids


def sorted_rows(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of ids, and find how many leading ids each shares with the row above.

    Row ``i`` is ``ids[starts[i] : starts[i] + sizes[i]]``. Equal rows stay in the given
    ``order``. The first row shares -1 ids. Rows go through in matrices of ``COLUMNS``
    columns; each later matrix has only the rows that are long enough.
    """
    order, shared = order.copy(), np.zeros(len(order), dtype=np.int64)
    shared[:1] = -1
    for column in range(0, int(sizes.max(initial=0)), COLUMNS):
        at = np.flatnonzero(sizes[order] >= max(column, 1))
        rows = order[at]
        inside = column + np.arange(COLUMNS) < sizes[rows][:, None]
        matrix = np.zeros(inside.shape, dtype=np.int64)
        matrix[inside] = ids[(starts[rows][:, None] + column + np.arange(COLUMNS))[inside]]
        joined = np.concatenate(([False], np.diff(at) == 1)) & (shared[at] == column)
        by = np.lexsort((*matrix.T[::-1], np.cumsum(~joined)))
        order[at], matrix = rows[by], matrix[by]
        changed = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        equal = np.concatenate(([0], COLUMNS - changed.sum(axis=1)))
        shared[at] += np.where(joined, equal, 0)
    shorter = np.minimum(sizes[order[1:]], sizes[order[:-1]])
    shared[1:] = np.minimum(shared[1:], shorter)
    return order, shared


def _path(hashes: np.ndarray) -> list[bytes]:
    """Names of the nodes from the root down to a row's end: each hashes its parent's name and its turn."""
    names = [bytes(16)]
    for turn in hashes:
        names.append(hashlib.md5(names[-1] + turn.tobytes()).digest())
    return names


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of a shard, depth by depth, then one row that describes the shard's borders."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    path, chars = table.column("path").combine_chunks(), table.column("chars").combine_chunks()
    convs = table.column("conv_id").to_numpy()
    sizes = path.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    hashes = np.frombuffer(b"".join(path.flatten().to_pylist()), dtype=">u8").reshape(-1, 2)
    order, shared = sorted_rows(_ranks(hashes), starts, sizes, np.argsort(convs, kind="stable"))

    sums = np.concatenate(([0], np.cumsum(chars.flatten().to_numpy())))
    convs, sizes, starts = convs[order], sizes[order], starts[order]
    below = np.concatenate((shared[1:], [-1]))
    is_leaf = (below < sizes).astype(np.int64)
    first, last = (_path(hashes[starts[i] : starts[i] + sizes[i]]) for i in (0, -1))

    shard, live = TaskContext.get().partitionId(), np.arange(len(order))
    above_ids = above_node = None
    for depth in range(int(sizes.max()) + 1):
        live = live[sizes[live] >= depth]
        # The row above may have ended; it then shares fewer turns, so this test holds among live rows too.
        begins = shared[live] < depth
        begins[0] = True
        at, size, common = np.flatnonzero(begins), sizes[live], shared[live]
        repeated = np.where(common >= max(depth, 1), sums[starts[live] + common.clip(0)] - sums[starts[live] + max(depth - 1, 0)], 0)
        ended = size == depth
        n = len(at)
        node, parent, parent_ids = np.full(n, None), np.full(n, None), None
        ids = np.minimum.reduceat(convs[live], at)
        own = np.zeros(len(order), dtype=np.int64)
        own[live] = np.cumsum(begins) - 1
        if depth:
            above = above_node[live[at]]
            parent_ids = above_ids[above]
            if len(first) >= depth:
                parent[above == 0] = first[depth - 1]
            if len(last) >= depth:
                parent[above == len(above_ids) - 1] = last[depth - 1]
        if len(first) > depth:
            node[0] = first[depth]
        if len(last) > depth:
            node[-1] = last[depth]
        ends = np.concatenate(([0], np.cumsum(np.add.reduceat(ended.astype(np.int64), at))))
        figures = [
            np.diff(np.append(at, len(live))),
            np.add.reduceat(((common <= depth) & (size > depth)).astype(np.int64), at),
            np.add.reduceat(is_leaf[live], at),
            np.add.reduceat(repeated, at),
        ]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(n, shard, dtype=np.int32)),
                pa.array(np.full(n, depth)),
                pa.array(node, pa.binary()),
                pa.array(parent, pa.binary()),
                pa.array(ids),
                pa.nulls(n, pa.int64()) if parent_ids is None else pa.array(parent_ids),
                *map(pa.array, figures),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(convs[live[ended]])),
                *[pa.nulls(n, t) for t in _SCHEMA.types[-3:]],
            ],
            schema=_SCHEMA,
        )
        above_ids, above_node = ids, own
    turns = (sums[starts[0] : starts[0] + sizes[0] + 1] - sums[starts[0]]).tolist()
    border = {"shard": shard, "depth": -1, "first_path": first, "last_path": last, "first_chars": turns}
    yield pa.RecordBatch.from_pylist([border], schema=_SCHEMA)


def _corrections(parts: DataFrame) -> DataFrame:
    """What the shards count twice or miss at their borders, for each node that lies across one.

    A shard takes its first row for the start of new nodes, and its last row for the end of
    a leaf. Where the row before the border shares turns with the row after it, the shared
    nodes are no new children, their turns are repeated ones, and a row that the next one
    continues is no leaf. One row per shard goes through the window.
    """
    above = F.lag("last_path").over(Window.orderBy("shard"))
    borders = parts.where("depth = -1").select("first_path", "first_chars", above.alias("above")).where("above is not null")
    common = F.aggregate(F.zip_with("above", "first_path", lambda a, b: a.eqNullSafe(b).cast("int")), F.lit(0), lambda n, x: n + x) - 1
    borders = borders.withColumn("common", common)
    nodes = borders.select("*", F.posexplode(F.slice("first_path", 1, F.col("common") + 1)).alias("at", "node"))
    continued = F.size("above") - 1 == F.col("common")
    chars = F.col("first_chars")[F.col("common")] - F.col("first_chars")[F.greatest(F.col("at") - 1, F.lit(0))]
    return nodes.select(
        "node",
        F.when(F.col("at") < F.col("common"), -1).otherwise(0).cast("long").alias("n_children"),
        F.when(continued, -1).otherwise(0).cast("long").alias("n_leaves"),
        chars.alias("saved_tokens"),
    )


def prefix_trie(chats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the members that end at nodes shared by several shards.

    ``chats`` has ``conv_id`` and ``turns``, an array of ``role, text``; null roles and texts
    are empty, and null turns are no turns. Rows without a ``conv_id`` are left out; an empty
    table gives no nodes. The first table has one row per node:

    * ``conv_id``, the smallest member, which with ``depth`` names the node, and
      ``parent_conv_id``, which with ``depth - 1`` names its parent;
    * ``n_convs`` members, ``n_children``, and ``n_leaves``, the childless nodes below or at it;
    * ``saved_tokens``: code points that need no second processing if the turns of this node
      and those below it are processed once for all conversations that share them;
    * ``ends``: the members that have no further turn, ascending; null for the few nodes
      that can lie in several shards. Their ends may be too many for one row.

    The second table has those: ``conv_id, depth, block, ends``, ascending over the blocks.
    """
    hashed = stored(turn_hashes(chats), "turn-hashes")
    turns = hashed.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = max(int(hashed.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(turns / TURNS_PER_SHARD))
    parts = hashed.repartitionByRange(shards, "path", "conv_id").mapInArrow(_shard_nodes, PART_SCHEMA)
    parts = stored(parts, "trie-shards")

    across = parts.where("node is not null")
    sums = across.unionByName(_corrections(parts), allowMissingColumns=True).groupBy("node").agg(
        F.max("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.max("parent").alias("parent"),
        *[F.sum(c).alias(c) for c in FIGURES],
    )
    sums = stored(sums, "trie-borders")
    inside = parts.where("node is null and depth >= 0")
    names = sized(sums.select(F.col("node").alias("parent"), F.col("conv_id").alias("known_id")))
    nodes = inside.unionByName(sums, allowMissingColumns=True).join(names, "parent", "left")
    parent_id = F.coalesce("known_id", "parent_conv_id").alias("parent_conv_id")
    blocks = across.where("size(ends) > 0").select("node", F.col("shard").alias("block"), "ends")
    return (
        nodes.select("conv_id", "depth", parent_id, *FIGURES, "ends"),
        blocks.join(sized(sums.select("node", "conv_id", "depth")), "node").select("conv_id", "depth", "block", "ends"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ends, from blocks in order; holds one block at a time."""
    name, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"conv_id": name[0], "depth": name[1], "sha256": digest.hexdigest()}])

    for batch in batches:
        for row in batch.to_pylist():
            if name != (row["conv_id"], row["depth"]):
                if name:
                    yield done()
                name, digest = (row["conv_id"], row["depth"]), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, row["ends"])).encode())
    if name:
        yield done()


def trie_with_end_digests(chats: DataFrame) -> DataFrame:
    """The nodes of :func:`prefix_trie` with ``ends_sha256``, a hash of the comma-joined ends, in place of ``ends``."""
    nodes, blocks = prefix_trie(chats)
    ordered = blocks.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "block")
    digests = sized(stored(ordered.mapInArrow(_digests, "conv_id long, depth long, sha256 string"), "trie-ends"))
    listed = F.sha2(F.array_join(F.col("ends").cast("array<string>"), ","), 256)
    nothing = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", *FIGURES, F.coalesce(listed, "sha256", nothing).alias("ends_sha256")
    )
