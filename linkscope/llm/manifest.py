"""A manifest of a dataset as a tree of digests, with a proof for every row.

Rows are the leaves. Eight consecutive nodes at a time become their parent, up to one node for each group of rows, and
the groups' nodes are joined in the same way into the root. Whoever holds the root can check any single row against it
with the row's proof: the digests of the siblings on its way up.

The tree is computed by time-forward processing. Nodes are labelled by level and place and handled in the order of their
labels; a priority queue holds the digests on their way to parents that are yet to be handled. Within a block of
consecutive nodes the queue is a heap. Digests that leave their block go through Spark's sorted shuffle, which spills
to disk, to the task of the block above. A sweep in the reverse order then hands every node the upper part of its
proof, down to the leaves.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkscope.llm.common import staged

FANOUT = 8
#: Levels that one task handles at a time, so a block holds at most FANOUT ** LEVELS nodes.
LEVELS = 4
BLOCK = FANOUT**LEVELS
#: Stands for a node's own digest among those of its siblings.
OWN = "*"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values as text, each with its length in bytes in front, so that no two rows read the same."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def recomputed_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and a proof."""
    steps = F.filter(F.split(proof, "\n"), lambda step: step != "")
    return F.aggregate(steps, leaf, lambda below, step: F.sha2(F.replace(step, F.lit(OWN), below), 256))


def siblings(proof: Column) -> Column:
    """The digests in a proof, from the leaf's level upwards, without separators."""
    return F.replace(F.replace(proof, F.lit("\n")), F.lit(OWN))


def sweep_up(digests: list[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """The children's digests of every node above `digests`, by level and place; the last node is the topmost."""
    queue = [((1, place // FANOUT), place, own) for place, own in enumerate(digests)]  # sorted, so already a heap
    children: dict[tuple[int, int], list[str]] = {}
    while queue:
        label = level, place = queue[0][0]
        children[label] = []
        while queue and queue[0][0] == label:
            children[label].append(heapq.heappop(queue)[2])
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // FANOUT), place, digest("".join(children[label]))))
    return children


def sweep_down(children: dict[tuple[int, int], list[str]], upper: str) -> list[str]:
    """The proofs of all leaves, given that of the topmost node."""
    proofs = {next(reversed(children)): upper}
    for label in reversed(children):
        (level, place), above, digests = label, proofs.pop(label), children[label]
        for k in range(len(digests)):
            step = "".join([*digests[:k], OWN, *digests[k + 1 :]])
            proofs[level - 1, place * FANOUT + k] = f"{step}\n{above}" if above else step
    return [proofs[label] for label in sorted(proofs)]


def levels_in_block(block: pa.Table) -> int:
    """How many levels above a block's nodes belong to it: fewer than LEVELS if the tree ends before."""
    levels, nodes = 0, block["size"][0].as_py()
    while levels < LEVELS and FANOUT**levels < nodes:
        levels += 1
    return levels


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add `place`, a row's number within its `tree` from 0 on, and `size`, the number of rows there.

    Rows are sorted by range over all tasks, so a tree that holds most of them is shared among many. The place follows
    from the row's number in its task and the row counts of the tasks before.
    """
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = staged(ordered.withColumn("at", F.monotonically_increasing_id()), "leaves").withColumn("task", F.shiftright("at", 33))
    runs = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
    runs = runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return rows.join(runs, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def block_tops(nodes: DataFrame) -> DataFrame:
    """The topmost node of every block, as nodes of the next tier."""

    def top(block: pa.Table) -> pa.Table:
        block, levels = block.sort_by("place"), levels_in_block(block)
        found = block["digest"][0].as_py()
        if levels:
            found = digest("".join(next(reversed(sweep_up(block["digest"].to_pylist(), levels).values()))))
        place, size = block["place"][0].as_py() // BLOCK, -(-block["size"][0].as_py() // BLOCK)
        return pa.table({"tree": block["tree"][:1], "digest": [found], "size": [size], "place": [place]})

    blocks = nodes.select("tree", "digest", "size", "place").groupBy("tree", F.floor(F.col("place") / BLOCK))
    return staged(blocks.applyInArrow(top, "tree string, digest string, size bigint, place bigint"), "nodes")


def tiers(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the topmost nodes of their blocks, those of the blocks of these, up to one node for each tree."""
    found = [leaves, block_tops(leaves)]
    while found[-1].where("size > 1").head(1):
        found.append(block_tops(found[-1]))
    return found


def proved(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """Add `proof`, `subroot` and `root` to nodes, given those of the topmost node of their block."""

    def prove(block: pa.Table, top: pa.Table) -> pa.Table:
        block, levels = block.sort_by("place").drop_columns("block"), levels_in_block(block)
        upper = top["proof"][0].as_py()
        proofs = sweep_down(sweep_up(block["digest"].to_pylist(), levels), upper) if levels else [upper]
        block = block.append_column("proof", pa.array(proofs, pa.string()))
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.array([top[name][0].as_py()] * len(block), pa.string()))
        return block

    below = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")
    above = tops.select("tree", F.col("place").alias("block"), "proof", "subroot", "root").groupBy("tree", "block")
    text = [F.lit("").alias(name) for name in ("proof", "subroot", "root")]
    return below.cogroup(above).applyInArrow(prove, nodes.select("*", *text).schema)


def prove_rows(rows: DataFrame, digest_column: str, group: str, order: str) -> DataFrame:
    """Add `subroot`, the digest of a row's group, `root`, that of the whole table, and `proof` to every row.

    `digest_column` holds the rows' own digests. Rows of a group ascend by `order`, equal ones by digest; groups ascend
    by name in bytes, the null group first. A proof has a line for each level from the row's up to the root: the digests
    of the siblings in order, with OWN in the place of the node itself; it is empty for the only row of a table. All columns
    are kept, but for those named like the added ones. An empty table gives an empty one.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = rows.select(
        F.struct(*kept).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(digest_column).alias("digest"),
    )
    leaves = staged(leaves, "digests")  # or sampling for the sort would compute the digests, too
    group_tiers = tiers(numbered(leaves, [f"row.{order}", "digest"]))
    subroots = group_tiers.pop().select(F.col("tree").alias("group"), F.lit("").alias("tree"), "digest")
    upper_tiers = tiers(numbered(subroots, ["group"]))
    no_text = F.lit("").alias
    found = upper_tiers.pop().select("*", no_text("proof"), no_text("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(upper_tiers):
        found = proved(nodes, found)
    found = found.select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(group_tiers):
        found = proved(nodes, found)
    return found.select("row.*", "subroot", "root", "proof")
