"""A Merkle manifest of a table: one hash that covers every row, and a short proof for each row.

Each row is hashed to a leaf. The leaves of a group form a binary tree, and the groups' roots another one. A node is
the SHA-256 of its children's hexadecimal digests. Such a digest is as long as one SHA-256 block, so a parent can keep
the hash state before each of its children. To see what a changed row does to the root, the state before its slot is
resumed with the new digest and the siblings right of it; nothing left of it is read or hashed again.

Trees are cut into blocks of whole subtrees, which tasks build apart from each other; the blocks' roots are the leaves
of the next, far smaller table. No task holds more than a block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from alertlake.operators.saved import saved

BLOCK_LEVELS = 11  # levels of a tree that one task builds at once: 2048 leaves

_NODE = "tree string, at long, size long, hash string"
_PATH = "tree string, at long, before array<binary>, sibling array<string>, after array<boolean>"


def _whole_root(x: int, power: int) -> int:
    found = 0
    for bit in reversed(range(48)):
        if (found | 1 << bit) ** power <= x:
            found |= 1 << bit
    return found


# SHA-256 starts from the fractions of the first primes' square roots and adds those of their cube roots.
_PRIMES = [p for p in range(2, 312) if all(p % q for q in range(2, p))]
_START = np.array([[_whole_root(p << 64, 2) & 0xFFFFFFFF] for p in _PRIMES[:8]], np.uint32)
_ROUNDS = np.array([_whole_root(p << 96, 3) & 0xFFFFFFFF for p in _PRIMES], np.uint32)


def _turn(x: np.ndarray, *by: int) -> np.ndarray:
    """The exclusive or of 32-bit words turned right by each number of bits."""
    found = x >> by[0] | x << 32 - by[0]
    for k in by[1:]:
        found ^= x >> k | x << 32 - k
    return found


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The SHA-256 states (8 words, by column) that follow once each has taken in its block (16 words)."""
    w = list(blocks)
    for t in range(16, 64):
        w.append(w[t - 16] + w[t - 7] + (_turn(w[t - 15], 7, 18) ^ w[t - 15] >> 3) + (_turn(w[t - 2], 17, 19) ^ w[t - 2] >> 10))
    a, b, c, d, e, f, g, h = states
    for word, add in zip(w, _ROUNDS):
        one = h + _turn(e, 6, 11, 25) + (g ^ e & (f ^ g)) + add + word
        two = _turn(a, 2, 13, 22) + (a & b | c & (a | b))
        a, b, c, d, e, f, g, h = one + two, a, b, c, d + one, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h])


def _finished(states: np.ndarray, blocks: int) -> np.ndarray:
    """The digests of messages of so many whole blocks, as their hexadecimal text: the next block up."""
    end = np.zeros((16, 1), np.uint32)
    end[0], end[15] = 1 << 31, blocks * 512
    return _words(absorb(states, end).T.astype(">u4").tobytes().hex())


def _words(digests: str) -> np.ndarray:
    return np.frombuffer(digests.encode(), ">u4").reshape(-1, 16).T.astype(np.uint32)


def _texts(words: np.ndarray) -> list[str]:
    text = words.T.astype(">u4").tobytes().decode()
    return [text[k:k + 64] for k in range(0, len(text), 64)]


def build(leaves: np.ndarray, levels: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Build so many levels over the leaves. Returns the last one, and for each level its nodes and the
    states that their parents keep from after the left child."""
    kept = []
    for _ in range(levels):
        states = absorb(np.broadcast_to(_START, (8, (leaves.shape[1] + 1) // 2)), leaves[:, ::2])
        kept.append((leaves, states))
        pairs = leaves.shape[1] // 2
        up = _finished(absorb(states[:, :pairs], leaves[:, 1::2]), 2) if pairs else leaves[:, :0]
        leaves = np.hstack([up, _finished(states[:, pairs:], 1)]) if leaves.shape[1] % 2 else up
    return leaves, kept


def fold(changed: np.ndarray, before: np.ndarray, right: np.ndarray | None, alone: bool) -> np.ndarray:
    """The parents of changed nodes: the states before their slots resumed with them, then with what is right of them."""
    states = absorb(before, changed)
    return _finished(states if right is None else absorb(states, right), 1 if alone else 2)


def fold_block(changed: np.ndarray, kept: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Fold each leaf of a block on its own, all others unchanged, up to the block's root."""
    at = np.arange(changed.shape[1])
    for nodes, states in kept:
        left, last = at % 2 == 0, nodes.shape[1] - 1
        up = np.empty_like(changed)
        for rows, alone in ((left & (at < last), False), (left & (at == last), True)):
            if rows.any():
                start = np.broadcast_to(_START, (8, rows.sum()))
                up[:, rows] = fold(changed[:, rows], start, None if alone else nodes[:, at[rows] + 1], alone)
        if not left.all():
            up[:, ~left] = fold(changed[:, ~left], states[:, at[~left] // 2], None, False)
        changed, at = up, at // 2
    return changed


def _block_nodes(rows: pd.DataFrame, most: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Build a block of up to ``most`` levels; a tree that fits into one block ends with its root."""
    return build(_words("".join(rows["hash"])), min(most, (int(rows["size"].iat[0]) - 1).bit_length()))


def _siblings(kept: list[tuple[np.ndarray, np.ndarray]], count: int) -> list[list[str | None]]:
    """For each level, the sibling of each leaf's ancestor there; none where it stands alone."""
    found = []
    for level, (nodes, _) in enumerate(kept):
        texts = [*_texts(nodes), None]
        found.append([texts[min((k >> level) ^ 1, len(texts) - 1)] for k in range(count)])
    return found


def _block_root(rows: pd.DataFrame, levels: int) -> pd.DataFrame:
    root, _ = _block_nodes(rows.sort_values("at"), levels)
    size, at = int(rows["size"].iat[0]), int(rows["at"].iat[0]) >> levels
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "at": at, "size": (size - 1 >> levels) + 1, "hash": _texts(root)})


def _block_paths(rows: pd.DataFrame, above: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Each node's way to the top: at every level the state kept before its slot, its sibling, and whether that is to the right."""
    rows = rows.sort_values("at")
    _, kept = _block_nodes(rows, levels)
    siblings, up, out = _siblings(kept, len(rows)), above.iloc[0], []
    starts = _START.T.astype(">u4").tobytes()
    states = [s.T.astype(">u4") for _, s in kept]
    for k in range(len(rows)):
        way = [(states[i][k >> i + 1].tobytes() if k >> i & 1 else starts, siblings[i][k], not k >> i & 1) for i in range(len(kept))]
        out.append([[*part, *rest] for part, rest in zip(zip(*way) if way else ((), (), ()), (up["before"], up["sibling"], up["after"]))])
    return pd.DataFrame(out, columns=["before", "sibling", "after"]).assign(tree=rows["tree"].to_numpy(), at=rows["at"].to_numpy())[
        ["tree", "at", "before", "sibling", "after"]]


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in order (nulls first) and add its size. A tree may spread over any number of tasks."""
    dealt = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()), "merkle-order")
    part = F.shiftright("id", 33).alias("part")
    runs = dealt.groupBy("tree", part).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "part", "first", F.sum("n").over(tree).alias("size"),
                       (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("earlier"))
    return (dealt.withColumn("part", part).join(runs, ["tree", "part"])
            .withColumn("at", F.col("id") - F.col("first") + F.col("earlier")).drop("part", "id", "first", "earlier"))


def _blocks(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.groupBy("tree", F.shiftright("at", levels).alias("block"))


def _to_roots(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The tables of nodes from the given leaves up to one row for each tree."""
    tables = [nodes.select("tree", "at", "size", "hash")]
    while (tables[-1].agg(F.max("size")).first()[0] or 0) > 1:
        roots = _blocks(tables[-1], levels).applyInPandas(lambda rows: _block_root(rows, levels), _NODE)
        tables.append(saved(roots, "merkle-nodes"))
    return tables


def _ways_down(tables: list[DataFrame], ways: DataFrame, levels: int) -> DataFrame:
    """From the ways to the top of what the last table's blocks lead to, those of the first table's nodes."""
    for nodes in reversed(tables):
        ways = _blocks(nodes, levels).cogroup(_blocks(ways, 0)).applyInPandas(
            lambda rows, above: _block_paths(rows, above, levels), _PATH)
    return ways


def encoded(value: Column) -> Column:
    """A value as text that no other one has: its length in bytes, a colon and itself, or ``-`` for a null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def prove_rows(rows: DataFrame, key: str, fields: Sequence[str], group: str, changes: Mapping[str, Column] | None = None,
               levels: int = BLOCK_LEVELS) -> DataFrame:
    """Hash a table into one root and prove each row against it.

    A row's ``leaf`` covers ``fields`` in their order. The leaves of each ``group`` are ordered by ``key``, the groups by their
    value, nulls first; rows with equal keys are ordered by their leaves. ``changes`` may name other values for some fields, as
    another copy of the table might hold them. Returns one row per row: ``key``, ``leaf``, ``subroot`` (its group's root),
    ``root``, ``proof`` (siblings from the leaf to the root, left to right) and ``folded_root``: the root that the row leads to with
    its changed values, all other rows being as they are. An empty table gives no rows. Other columns are not read.
    """
    changes = dict(changes or {})
    leaf = F.sha2(F.concat(*[encoded(F.col(f)) for f in fields]), 256)
    other = F.sha2(F.concat(*[encoded(changes.get(f, F.col(f))) for f in fields]), 256)
    same = F.lit(True)
    for name, value in changes.items():
        same &= value.cast("string").eqNullSafe(F.col(name).cast("string"))
    leaves = rows.select(F.col(group).alias("of"), F.col(key).alias("key"), leaf.alias("hash"), F.when(~same, other).alias("changed"),
                         encoded(F.col(group)).alias("tree"))
    leaves = saved(_in_order(leaves, "of", "key", "hash"), "merkle-leaves")
    tables = _to_roots(leaves, levels)
    groups = leaves.groupBy("tree").agg(F.first("of").alias("of")).join(tables[-1].select("tree", F.col("hash").alias("subroot")), "tree")
    tops = saved(_in_order(groups.select(F.lit("").alias("tree"), "of", F.col("tree").alias("group"), F.col("subroot").alias("hash")), "of"), "merkle-groups")
    top = _to_roots(tops, levels)
    root = top[-1].select("hash").first()
    none = F.array()
    start = top[-1].select("tree", "at", none.cast("array<binary>").alias("before"), none.cast("array<string>").alias("sibling"),
                           none.cast("array<boolean>").alias("after"))
    ways = _ways_down(top[:-1], start, levels)
    ways = tops.select("at", "group").join(ways.drop("tree"), "at").select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("at"),
                                                                          "before", "sibling", "after")
    # One row for each block of leaves, not for each leaf: a group with very many rows is no burden to one task.
    ways = _ways_down(tables[1:-1], ways, levels).join(groups.select("tree", "subroot"), "tree")

    def prove(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        _, kept = _block_nodes(rows, levels)
        now = fold_block(_words("".join(rows["changed"].fillna(rows["hash"]))), kept)
        up = above.iloc[0]
        for before, sibling, after in zip(up["before"], up["sibling"], up["after"]):
            state = np.broadcast_to(np.frombuffer(before, ">u4").astype(np.uint32)[:, None], (8, now.shape[1]))
            now = fold(now, state, _words(sibling) if after and sibling else None, sibling is None)
        proofs = [[s for s in way if s] for way in zip(*_siblings(kept, len(rows)), *[[s] * len(rows) for s in up["sibling"]])] or [[]] * len(rows)
        return pd.DataFrame({"key": rows["key"], "leaf": rows["hash"], "subroot": up["subroot"], "proof": proofs, "folded_root": _texts(now)})

    kind = leaves.schema["key"].dataType.simpleString()
    proven = _blocks(leaves.drop("of"), levels).cogroup(_blocks(ways, 0)).applyInPandas(
        prove, f"key {kind}, leaf string, subroot string, proof array<string>, folded_root string")
    return proven.select(
        F.col("key").alias(key), "leaf", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), "proof", "folded_root")
