"""The tree of shared beginnings of conversations, built from bitmaps.

A shard holds a few thousand conversations that follow each other by id. For
every position and turn it has a bitmap of the conversations with that turn at
that position. Going down the tree, the members of a node that share the next
turn are the node's bitmap intersected with that turn's one, so counts and lists of
ended conversations are read off the bitmaps. A node lies in all shards
that have members of it; its figures are put together from theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged

#: Bytes of the digests that name a turn (role and text) and a node (all turns up to it).
_NAME = 16


def _shard_tree(ids: list, turns: list[list[bytes]], sizes: list[list[int]]) -> Iterator[tuple]:
    """Nodes of one shard, each before its subtree: (up, depth, node, members, smallest, size, ended).

    ``up`` is the parent's place in this order, ``size`` that of the node's last text.
    """
    holds: list[dict[bytes, int]] = []
    longer: list[int] = []
    for c, mine in enumerate(turns):
        bit = 1 << c
        while len(holds) < len(mine):
            holds.append({})
            longer.append(0)
        for position, turn in enumerate(mine):
            at = holds[position]
            at[turn] = at.get(turn, 0) | bit
            longer[position] |= bit
    longer.append(0)
    width, place = -(-len(ids) // 8), 0
    open_ = [(-1, 0, bytes(_NAME), (1 << len(ids)) - 1, 0)]
    while open_:
        up, depth, node, members, size = open_.pop()
        rest = members & longer[depth]
        ended = members ^ rest
        bits = np.frombuffer(ended.to_bytes(width, "little"), np.uint8) if ended else np.empty(0, np.uint8)
        stay = [ids[c] for c in np.flatnonzero(np.unpackbits(bits, bitorder="little"))] if ended else []
        yield up, depth, node, members.bit_count(), ids[(members & -members).bit_length() - 1], size, stay
        while rest:
            c = (rest & -rest).bit_length() - 1
            turn = turns[c][depth]
            child = rest & holds[depth][turn]
            name = hashlib.sha256(node + turn).digest()[:_NAME]
            open_.append((place, depth + 1, name, child, sizes[c][depth]))
            rest ^= child
        place += 1


def _shards(rows: DataFrame, kind: str, conversations: int, turns: int) -> DataFrame:
    """Trees of all shards. ``rows`` has id, turn and size, all turns of a conversation following each other."""

    def tree(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids: list = []
        keys: list[list[bytes]] = []
        sizes: list[list[int]] = []
        for c, turn, size in zip(*(table[name].to_pylist() for name in ("id", "turn", "size")), strict=True):
            if not ids or c != ids[-1]:
                ids.append(c)
                keys.append([])
                sizes.append([])
            if turn is not None:
                keys[-1].append(turn)
                sizes[-1].append(size)
        nodes = list(zip(*_shard_tree(ids, keys, sizes), strict=True))
        types = [pa.int32(), pa.int32(), pa.binary(), pa.int64(), table["id"].type, pa.int64(), pa.list_(table["id"].type)]
        columns = [pa.array(values, t) for values, t in zip(nodes, types, strict=True)]
        places = pa.array(np.arange(len(nodes[0]), dtype=np.int32))
        shard = pa.repeat(pa.scalar(ids[0], table["id"].type), len(places))
        names = ["shard", "place", "up", "depth", "node", "members", "smallest", "size", "ended"]
        yield pa.RecordBatch.from_arrays([shard, places, *columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while held.num_rows:
                ids = held["id"].combine_chunks()
                begins = np.append(0, np.flatnonzero(pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)) + 1)
                whole = int(min(np.searchsorted(begins, turns), conversations))
                if whole == 0 or whole >= len(begins):  # the last conversation may go on in the next batch
                    break
                yield from tree(held.slice(0, int(begins[whole])))
                held = held.slice(int(begins[whole]))
        if held is not None and held.num_rows:
            yield from tree(held)

    made = "place int, up int, depth int, node binary, members bigint"
    return rows.mapInArrow(run, f"shard {kind}, {made}, smallest {kind}, size bigint, ended array<{kind}>")


def _whole_tree(shards: DataFrame, kind: str) -> DataFrame:
    """Figures of the nodes over all shards.

    Of the shards that have a node, the one with its smallest member counts it,
    so a subtree's nodes are each counted once.
    """
    own = F.min(F.struct("smallest", "shard")).alias("own")
    inner = shards.where("up >= 0").select("shard", F.col("up").alias("place")).distinct().withColumn("inner", F.lit(True))
    nodes = shards.join(inner, ["shard", "place"], "left").groupBy("node").agg(
        F.sum("members").alias("members"), own, F.max(F.coalesce("inner", F.lit(False))).alias("inner")
    )
    parts = shards.select("shard", "place", "up", "depth", "node", "size").join(nodes, "node").select(
        "shard", "place", "up", "depth", "node", "members", F.col("own.smallest").alias("smallest"),
        (F.col("own.shard") == F.col("shard")).cast("long").alias("counts"),
        (~F.col("inner")).cast("long").alias("leaf"),
        ((F.col("members") - 1) * F.col("size")).alias("saved"),
    )

    def subtrees(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        up, counts = table["up"].to_numpy(), table["counts"].to_numpy()
        leaves, saved = (table[c].to_numpy() * counts for c in ("leaf", "saved"))
        children = np.bincount(up[1:], counts[1:], len(up)).astype(np.int64)
        for place in range(len(up) - 1, 0, -1):
            leaves[up[place]] += leaves[place]
            saved[up[place]] += saved[place]
        above = table["smallest"].combine_chunks().take(pa.array(up, mask=up < 0))
        kept = table.select(["node", "depth", "members", "smallest"])
        for name, column in (("parent", above), ("children", children), ("leaves", leaves), ("saved", saved)):
            kept = kept.append_column(name, pa.array(column))
        return kept

    made = f"node binary, depth int, members bigint, smallest {kind}, parent {kind}, children bigint, leaves bigint, saved bigint"
    same = [F.first(c).alias(c) for c in ("depth", "members", "smallest", "parent")]
    return parts.groupBy("shard").applyInArrow(subtrees, made).groupBy("node").agg(
        *same, *[F.sum(c).alias(c) for c in ("children", "leaves", "saved")]
    )


def shared_beginnings(
    turns: DataFrame,
    id_col: str,
    order_by: list[str],
    role_col: str,
    text_col: str,
    everyone: DataFrame | None = None,
    conversations: int = 4096,
    most_turns: int = 1 << 17,
) -> tuple[DataFrame, DataFrame]:
    """The tree of all conversations' beginnings, and the conversations that end at each node.

    Turns are in the order of ``order_by``, nulls first; turns that tie there are put in a
    fixed order. Two turns are the same if role and text are; null counts as
    empty. ``everyone`` may hold ids of conversations without any turn. Rows with
    a null id belong to no conversation and are left out. A shard holds up to
    ``conversations`` of them, and about ``most_turns`` turns or one longer conversation.

    Returns the nodes (``node`` names it, ``depth``, ``members``, ``smallest``
    id, its ``parent``'s smallest id, ``children``, ``leaves`` in its subtree, ``saved``: bytes
    of text in the subtree that need no second copy) and the ends (``node``,
    ``shard``, ``ended``: ascending ids; shards follow each other by id).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    turn = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256), 1, 2 * _NAME))
    order = [f"_order{i}" for i in range(len(order_by))]
    rows = turns.select(
        F.col(id_col).alias("id"), *[F.col(c).alias(o) for c, o in zip(order_by, order, strict=True)],
        turn.alias("turn"), F.octet_length(text).cast("long").alias("size"),
    )
    if everyone is not None:
        rows = rows.unionByName(everyone.select(F.col(id_col).alias("id")).distinct(), allowMissingColumns=True)
    kind = rows.schema["id"].dataType.simpleString()
    rows = staged(rows.where(F.col("id").isNotNull()), "turns")
    dealt = rows.repartitionByRange("id").sortWithinPartitions("id", *order, "turn")
    shards = staged(_shards(dealt.select("id", "turn", "size"), kind, conversations, most_turns), "shards")
    return _whole_tree(shards, kind), shards.where(F.size("ended") > 0).select("node", "shard", "ended")


def ends_digest(ends: DataFrame) -> DataFrame:
    """(``node``, ``ends_sha256``): SHA-256 of the ids that end at a node, ascending and joined by commas.

    The ids pass by shard after shard, so a node may have any number of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            nodes, digests = [], []
            for node, ended in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                text = ",".join(map(str, ended)).encode()
                if node == last:
                    digest.update(b"," + text)
                    continue
                if last is not None:
                    nodes.append(last)
                    digests.append(digest.hexdigest())
                last, digest = node, hashlib.sha256(text)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    dealt = ends.repartition("node").sortWithinPartitions("node", "shard").select("node", "ended")
    return dealt.mapInArrow(run, "node binary, ends_sha256 string")


def beginnings_report(
    turns: DataFrame, id_col: str, order_by: list[str], role_col: str, text_col: str, everyone: DataFrame | None = None
) -> DataFrame:
    """One row per node, named by its smallest conversation and its depth, with a digest of the conversations that end there."""
    nodes, ends = shared_beginnings(turns, id_col, order_by, role_col, text_col, everyone)
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(ends_digest(ends), "node", "left").select(
        F.col("smallest").alias("conv_id"),
        F.col("depth").cast("long").alias("depth"),
        F.col("parent").alias("parent_conv_id"),
        F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
