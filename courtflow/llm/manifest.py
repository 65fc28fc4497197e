"""A Merkle tree over a table of documents, with a proof for every row.

A digest is the lowercase hex SHA-256 of its inputs one after another; digests
enter as hex text.  Rows are leaves.  Every source has a tree of its own, and
the roots of the sources are the leaves of the tree above them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.llm.staging import stage

#: Children of a node.
FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SLOTS = [f"slot{k}" for k in range(FANOUT)]
#: Digests before and after a node's own among its siblings, for every level up to a root.
PATH = "array<struct<before: string, after: string>>"


def digest(*values: Column) -> Column:
    return F.sha2(F.concat(*values), 256)


def leaf(**changed: Column) -> Column:
    """The digest of a row: every field as byte count, ``:`` and value, or ``-`` for null."""
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(leaves: DataFrame) -> DataFrame:
    """Add ``place``, the rank of each leaf in its tree from 0, and ``width``, their number.

    Rows are sorted over all partitions and stored; counts of each tree per
    partition shift the ranks inside it, so a tree that holds most rows is
    ranked in many tasks.  Leaves that are equal in all ranks are the same.
    """
    order = ["key", "digest", "row"]
    rows = stage(leaves.withColumn("row", F.monotonically_increasing_id()))
    ordered = rows.repartitionByRange(F.col("tree").asc_nulls_first(), *order)
    rows = stage(ordered.withColumn("part", F.spark_partition_id()))
    counts = rows.groupBy("tree", "part").count()
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(
        F.col("tree").alias("of_tree"),
        F.col("part").alias("of_part"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("shift"),
        F.sum("count").over(tree).alias("width"),
    )
    own = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    ranked = rows.withColumn("own", own)
    same = F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("part") == F.col("of_part"))
    return stage(
        ranked.join(shifts, same).select(*leaves.columns, (F.col("shift") + F.col("own")).alias("place"), "width")
    )


def parents(nodes: DataFrame) -> DataFrame:
    """Nodes of the next level, each with the digests of its children in slot columns."""
    slot = F.col("place") % FANOUT
    children = [F.max(F.when(slot == k, F.col("digest"))).alias(name) for k, name in enumerate(SLOTS)]
    level = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
        F.ceil(F.first("width") / FANOUT).alias("width"), *children
    )
    return level.withColumn("digest", digest(*[F.coalesce(F.col(s), F.lit("")) for s in SLOTS]))


def climb(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees from their leaves up; a tree ends where its ``width`` is 1."""
    levels = [leaves]
    while not (rest := levels[-1].where("width > 1")).isEmpty():
        levels.append(stage(parents(rest)))
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """``tree, root`` of every tree."""
    ended = [level.where("width = 1").select("tree", F.col("digest").alias("root")) for level in levels]
    return reduce(DataFrame.union, ended)


def descend(levels: list[DataFrame], known: DataFrame) -> DataFrame:
    """Leaves with the ``path`` of siblings above them, and with what ``known`` says of their tree.

    ``known`` has one row per tree: ``of_tree``, the ``path`` above its root, and other
    columns.  A parent's row, a sixteenth in number, meets its children and
    gives each the slot columns without the child's own.
    """
    extra = [c for c in known.columns if c not in ("of_tree", "path")]
    same_tree = F.col("tree").eqNullSafe(F.col("of_tree"))
    slot = (F.col("place") % FANOUT).cast("int")
    beside = F.struct(
        F.array_join(F.slice("slots", 1, slot), "").alias("before"),
        F.array_join(F.slice("slots", slot + 2, FANOUT), "").alias("after"),
    )
    above = None
    for level in reversed(levels):
        found = level.where("width = 1").join(known, same_tree).select(*level.columns, "path", *extra)
        if above is not None:
            at_parent = same_tree & (F.floor(F.col("place") / FANOUT) == F.col("of_place"))
            lower = level.where("width > 1").join(above, at_parent)
            found = found.union(lower.select(*level.columns, F.array_prepend("path", beside).alias("path"), *extra))
        if level is not levels[0]:
            slots = F.array_compact(F.array(*SLOTS)).alias("slots")
            above = found.select(F.col("tree").alias("of_tree"), F.col("place").alias("of_place"), slots, "path", *extra)
    return found


def proof(path: Column) -> Column:
    """The digest of all siblings, level by level up to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def folded(own: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings of its path."""
    return F.aggregate(path, own, lambda node, level: digest(level["before"], node, level["after"]))


def build_manifest(docs: DataFrame, **received: Column) -> DataFrame:
    """Every document's leaf, the roots above it, its proof, and whether a received copy passes it.

    Takes ``doc_id, source, lang, n_chars, text``.  Leaves of a source ascend by
    ``doc_id``; each 16 consecutive nodes, and what is left over, become a node of
    the next level until one remains, the source's ``subroot``.  The subroots,
    ordered by source with null first, give ``root`` in the same way.
    ``received`` names fields and the values that arrived in their place; from
    these ``folded_root`` is computed with the stored siblings, and ``verified``
    says whether it equals ``root``.

    Texts are read and hashed once; only digests move.  Null fields count as such,
    rows with the same ``doc_id`` are ordered by their digest, equal rows stay
    separate leaves, an empty table gives no rows, and other columns are left
    aside.
    """
    rows = docs.select(
        F.col("source").alias("tree"), F.col("doc_id").alias("key"), leaf().alias("digest"), leaf(**received).alias("received")
    )
    trees = climb(numbered(rows))
    subroots = roots(trees).select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"))
    upper = climb(numbered(subroots))
    top = roots(upper).select(F.col("tree").alias("of_tree"), F.array().cast(PATH).alias("path"), "root")
    sources = descend(upper, top).select(F.col("key").alias("of_tree"), "path", F.col("digest").alias("subroot"), "root")
    return descend(trees, stage(sources)).select(
        F.col("key").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        proof(F.col("path")).alias("proof_sha256"),
        folded(F.col("received"), F.col("path")).alias("folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
