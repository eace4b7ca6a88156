"""The prefix trie of conversations: what they share, turn by turn.

Every distinct sequence of first turns is a node. Conversations are cut into blocks
of 32 turns; a block is a row of 16-byte turn ids and knows the digest of
all turns before it, so a conversation of any length makes rows of bounded width.

1. Spark deals the blocks into shards by ranges of ``(turns before, turn ids,
   conversation)``, so that copies of one conversation spread over several shards.
   Each shard sorts its padded matrix of turn ids with ``lexsort`` and accumulates the
   masks of changed columns: a row begins a node at every depth from the first change on.
2. The first row of a shard is compared with the last row of the shard before it.
   After that each node is begun by exactly one row, and all figures are sums over
   the node's rows.
3. ``reduceat`` sums up each depth. Nodes that reach over batches or shards come in
   parts, which are added up by the digest of their turns. What a long conversation
   adds in later blocks is passed to the nodes of its earlier ones.

Defined results: turns are taken in the order of ``turn`` (null first), repeated numbers
by digest; null roles and texts count as empty; rows without a conversation id are left
out; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelscope.llm.common import saved
from fuelscope.session import ship_package

BLOCK_TURNS = 32
# Blocks a shard holds in memory, about. Ranges end between conversations, not between texts.
SHARD_BLOCKS = 20_000
ROOT = bytes(16)
_BLOCKS = "conv_id long, block int, before binary, ids binary, sizes array<long>, more boolean"


def node_key(before: bytes, ids: bytes) -> bytes:
    """Digest of a sequence of turns: those before the block, then those of the block."""
    return hashlib.blake2b(before + ids, digest_size=16).digest() if ids else before


def _blocks(turns: DataFrame, conversations: DataFrame | None, block_turns: int) -> DataFrame:
    """The conversations cut into blocks; ``more`` says that another block follows."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ids = F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text)))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), ids.alias("id"),
                        F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:  # some may have no turns
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    names = ["conv_id", "block", "before", "ids", "sizes", "more"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        current, block, before, ids, sizes = None, 0, ROOT, [], []
        for batch in batches:
            for conv_id, turn_id, size in zip(*[batch.column(i).to_pylist() for i in (0, 2, 3)]):
                if conv_id != current:
                    if current is not None:
                        out.append((current, block, before, b"".join(ids), sizes, False))
                    current, block, before, ids, sizes = conv_id, 0, ROOT, [], []
                if turn_id is None:
                    continue
                if len(ids) == block_turns:
                    packed = b"".join(ids)
                    out.append((current, block, before, packed, sizes, True))
                    block, before, ids, sizes = block + 1, node_key(before, packed), [], []
                ids.append(turn_id)
                sizes.append(size)
            yield packed_rows(out)
            out = []
        if current is not None:
            out.append((current, block, before, b"".join(ids), sizes, False))
        yield packed_rows(out)

    def packed_rows(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return (rows.where("conv_id IS NOT NULL").repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "id").mapInArrow(run, _BLOCKS))


def _matrix(before: list[bytes], ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Padded matrix of 64-bit halves, the digest of earlier turns first, and the turns of each row."""
    lengths = np.array([len(i) // 16 for i in ids], np.int64)
    width = 16 * (int(lengths.max(initial=0)) + 1)
    joined = b"".join((b + i).ljust(width, b"\0") for b, i in zip(before, ids))
    return np.frombuffer(joined, ">u8").reshape(len(ids), width // 8).astype(np.uint64), lengths


def _begun(matrix: np.ndarray) -> np.ndarray:
    """Per row after the first and depth: whether anything up to that depth differs from the row before."""
    changed = matrix[1:] != matrix[:-1]
    return np.logical_or.accumulate(changed[:, ::2] | changed[:, 1::2], axis=1)


def _shared_with_previous(matrix: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows after the first: depth shared with the row before, and that row's own depth.

    The first block below a node follows the node itself, a row without turns.
    """
    begun = _begun(matrix)
    shared = np.minimum((~begun).sum(1) - 1, np.minimum(lengths[1:], lengths[:-1]))
    fresh = begun[:, 0]
    return np.where(fresh, 0, shared), np.where(fresh, 0, lengths[:-1])


def _sorted_shards(blocks: DataFrame) -> DataFrame:
    """The blocks in order, each with ``shared`` and ``previous`` (null in a shard's first row)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table or not table.num_rows:
            return
        table = table.combine_chunks()
        matrix, lengths = _matrix(table["before"].to_pylist(), table["ids"].to_pylist())
        order = np.lexsort([table["conv_id"].to_numpy(), lengths, *matrix.T[::-1]])
        shared, previous = _shared_with_previous(matrix[order], lengths[order])
        n, unknown = len(order), np.arange(len(order)) == 0
        table = table.take(pa.array(order))
        for name, values in (("shared", shared), ("previous", previous)):
            table = table.append_column(name, pa.array(np.append(0, values), pa.int64(), mask=unknown))
        table = table.append_column("shard", pa.array(np.full(n, TaskContext.get().partitionId()), pa.int32()))
        table = table.append_column("is_last", pa.array(np.arange(n) == n - 1))
        yield from table.to_batches(max_chunksize=10_000)

    spark = blocks.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks.count() // SHARD_BLOCKS + 1)
    return saved(blocks.repartitionByRange(shards, "before", "ids", "conv_id").mapInArrow(
        run, _BLOCKS + ", shared long, previous long, shard int, is_last boolean"), "trie-shards")


def _with_shard_edges(shards: DataFrame) -> DataFrame:
    """Fill in what the first row of each shard shares with the last row of the shard before."""
    # Two rows a shard, each of bounded width.
    edges = shards.where("shared IS NULL OR is_last").select("shard", "before", "ids", "shared").collect()
    edges.sort(key=lambda r: (r.shard, r.shared is not None))
    filled, last = [], None
    for row in edges:
        if row.shared is None:
            if last is None:
                filled.append((row.shard, -1, 0))  # the root begins here
            else:
                matrix, lengths = _matrix([last.before, row.before], [last.ids, row.ids])
                filled.append((row.shard, *(int(x[0]) for x in _shared_with_previous(matrix, lengths))))
        last = row
    first = shards.sparkSession.createDataFrame(filled, "shard int, first_shared long, first_previous long")
    return shards.join(F.broadcast(first), "shard", "left").select(
        "conv_id", "block", "before", "ids", "sizes", "more",
        F.coalesce("shared", "first_shared").alias("shared"), F.coalesce("previous", "first_previous").alias("previous"))


_PARTS = ("key binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, first_end long, ends string")


def _node_parts(batch: pa.RecordBatch, block_turns: int) -> Iterator[pa.RecordBatch]:
    """What the rows of one batch add to the nodes they belong to, depth by depth."""
    conv_id, block, shared, previous = (batch.column(batch.schema.get_field_index(n)).to_numpy()
                                        for n in ("conv_id", "block", "shared", "previous"))
    before, ids, sizes, more = (batch.column(batch.schema.get_field_index(n)).to_pylist()
                                for n in ("before", "ids", "sizes", "more"))
    matrix, lengths = _matrix(before, ids)
    begun = np.vstack([np.ones((1, matrix.shape[1] // 2), bool), _begun(matrix)])
    bytes_to = np.zeros((len(ids), begun.shape[1]), np.int64)
    for i, row in enumerate(sizes):
        bytes_to[i, 1:len(row) + 1] = row
    bytes_to = bytes_to.cumsum(1)
    ends_here = ~np.array(more, bool)
    saved_to = bytes_to[np.arange(len(ids)), np.maximum(shared, 0)]
    for depth in range(begun.shape[1]):
        rows = np.flatnonzero(lengths >= depth)
        starts = np.flatnonzero(begun[rows, depth])
        known = shared[rows] >= depth
        counts = np.diff(np.append(starts, len(rows)))
        children = np.add.reduceat((lengths[rows] > depth) & (shared[rows] <= depth), starts, dtype=np.int64)
        leaves = np.add.reduceat(np.where(known, previous[rows] != shared[rows], True), starts, dtype=np.int64)
        saved_bytes = np.add.reduceat(np.where(known, saved_to[rows] - bytes_to[rows, max(depth - 1, 0)], 0), starts)
        smallest = np.minimum.reduceat(conv_id[rows], starts)
        first = rows[starts]
        # At depth 0 of a later block stands a node that the block before has counted: only its children are new.
        repeated = (block[first] > 0) & (depth == 0)
        done = np.flatnonzero(ends_here[rows] & (lengths[rows] == depth) & ~((depth == 0) & (block[rows] > 0)))
        cuts = np.searchsorted(done, np.append(starts, len(rows)))
        ends = [done[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays([
            pa.array([node_key(before[i], ids[i][:16 * depth]) for i in first], pa.binary()),
            pa.array([node_key(before[i], ids[i][:16 * (depth - 1)]) if depth else None for i in first], pa.binary()),
            pa.array(block[first].astype(np.int64) * block_turns + depth),
            pa.array(smallest, mask=repeated), pa.array(np.where(repeated, 0, counts)), pa.array(children),
            pa.array(np.where(repeated, 0, leaves)), pa.array(np.where(repeated, 0, saved_bytes)),
            pa.array([int(conv_id[rows[e[0]]]) if len(e) else None for e in ends], pa.int64()),
            pa.array([",".join(map(str, conv_id[rows[e]])) if len(e) else None for e in ends], pa.string()),
        ], [c.split()[0] for c in _PARTS.split(", ")])


def _later_parts(rows: DataFrame, block_turns: int) -> DataFrame:
    """What long conversations add, in later blocks, to the nodes of each earlier block."""
    long = rows.where("more OR block > 0")
    # Of a block: leaves it adds, and bytes of the turns it shares with the row before.
    own = long.withColumn("leaves", (F.col("previous") != F.col("shared")).cast("long")).withColumn(
        "bytes", F.aggregate(F.slice("sizes", F.lit(1), F.greatest("shared", F.lit(0)).cast("int")), F.lit(0).cast("long"), lambda s, x: s + x))
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    added = own.select("block", "before", "ids", "more", F.sum("leaves").over(later).alias("leaves"),
                       F.sum("bytes").over(later).alias("bytes")).where("more AND (leaves <> 0 OR bytes <> 0)")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, before, ids, _, leaves, added_bytes in zip(*[c.to_pylist() for c in batch.columns]):
                keys = [node_key(before, ids[:16 * d]) for d in range(1 if block else 0, block_turns + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.binary()), pa.array([leaves] * len(keys), pa.int64()),
                     pa.array([added_bytes] * len(keys), pa.int64())], ["key", "n_leaves", "saved_tokens"])

    return added.mapInArrow(run, "key binary, n_leaves long, saved_tokens long")


def _end_digests(parts: DataFrame) -> DataFrame:
    """``end_key, ends_sha256``: digest of the ids of all conversations that end at a node, in order."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for next_key, _, ends in zip(*[c.to_pylist() for c in batch.columns]):
                if next_key == key:
                    digest.update(b"," + ends.encode())
                    continue
                done += [(key, digest.hexdigest())] if digest else []
                key, digest = next_key, hashlib.sha256(ends.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                             ["end_key", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["end_key", "ends_sha256"])

    # A part lists up to a batch of conversations; the parts of a node follow each other by id.
    return (parts.where("ends IS NOT NULL").select("key", "first_end", "ends").repartition("key")
            .sortWithinPartitions("key", "first_end").mapInArrow(run, "end_key binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` (``conv_id``) may name conversations without turns. Returns
    ``key`` and ``parent`` (digests of the node's turns and of its parent's), ``depth``,
    ``conv_id`` and ``parent_conv_id`` (smallest members), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in the subtree), ``saved_tokens``
    (bytes of text that the subtree stores once instead of once per member) and
    ``ends_sha256`` (of the ids of the conversations that end here, comma-joined).
    """
    ship_package(turns.sparkSession)
    shards = _with_shard_edges(_sorted_shards(saved(_blocks(turns, conversations, block_turns), "trie-blocks")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from _node_parts(batch, block_turns)

    parts = saved(shards.mapInArrow(run, _PARTS), "trie-parts")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = saved(parts.drop("first_end", "ends").unionByName(_later_parts(shards, block_turns), allowMissingColumns=True).groupBy("key").agg(
        *[F.max(c).alias(c) for c in ("parent", "depth")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in sums]), "trie-nodes")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(_end_digests(parts), F.col("key") == F.col("end_key"), "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", *sums,
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"), "key", "parent"))
