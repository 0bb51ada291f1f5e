"""Merkle manifest of a table of documents, with a proof for every document.

Each document is hashed to a leaf.  The leaves of a source form a tree whose inner
nodes are the hashes of up to three children, and the roots of all sources form one
more tree.  A proof is the list of siblings from a leaf up to the root: whoever has a
document and its proof can tell whether the root still covers it.

Proofs are built by pointer jumping.  Every inner node holds the siblings on the way to
an ancestor.  A join of the nodes with themselves appends the ancestor's own way, which
doubles the distance, so a tree of N leaves takes log(log N) joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.operators.numbering import number_rows
from tickfold.session import require_checkpoint_dir

CHILDREN = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of the fields, each written as its UTF-8 length, a colon and its text, or ``-`` if null."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way up give."""
    return F.aggregate(path, leaf, lambda found, run: F.sha2(F.concat(run["left"], found, run["right"]), 256))


def path_hash(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def document_proofs(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(doc_id, leaf, subroot, root, path, kept) for every row of ``docs``.

    ``path`` lists the (left, right) siblings of each level up to the root; ``kept`` holds
    the columns named in ``keep``.  Leaves ascend by doc_id within their source, rows
    without a doc_id first, and repeated doc_ids by their hash.  Rows without a source
    form a tree of their own, which comes first.  An empty table gives no rows.
    """
    require_checkpoint_dir(docs.sparkSession)
    leaves = docs.select(
        # Sorts like the source, null first, and is never null itself.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        "doc_id",
        leaf_hash(*(docs[name] for name in FIELDS)).alias("hash"),
        F.struct(F.lit(1).alias("_"), *(docs[name] for name in keep)).alias("kept"),
    )
    numbered = number_rows(leaves, [F.col("doc_id").asc_nulls_first(), F.col("hash")], ["tree"], "at", 0)
    within = _proofs(numbered)
    sources = within.filter("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("hash"))
    above = _proofs(number_rows(sources, [F.col("source")], name="at", start=0))
    above = above.select("source", F.col("top").alias("root"), F.col("path").alias("rest"))
    return within.join(above, F.col("tree") == F.col("source")).select(
        "doc_id", F.col("hash").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("path", "rest").alias("path"), F.col("kept").dropFields("_").alias("kept") if keep else F.lit(None).alias("kept"),
    )


def _proofs(numbered: DataFrame) -> DataFrame:
    """``numbered`` (tree, at, hash, ...) with the hash of the tree's top and the path to it."""
    sizes = numbered.groupBy("tree").agg(F.count("*").alias("size"))
    leaves = numbered.join(sizes, "tree").checkpoint()
    most = leaves.agg(F.max("size")).first()[0] or 0
    levels = _levels(leaves, most)
    single = leaves.filter("size = 1").select("tree", F.col("hash").alias("top"))
    tops = reduce(DataFrame.unionByName, (nodes.filter("size = 1").select("tree", F.col("hash").alias("top")) for nodes in levels), single)
    if not levels:
        return leaves.join(tops, "tree").withColumn("path", _no_path())
    lowest = levels[0].select("tree", "at", "children")
    ways = _ways_up(levels)
    if ways is None:
        lowest = lowest.withColumn("path", _no_path())
    else:
        lowest = lowest.join(ways, ["tree", "at"], "left").withColumn("path", F.coalesce("path", _no_path()))
    lowest = lowest.select(F.col("tree").alias("t"), F.col("at").alias("parent"), "children", F.col("path").alias("rest"))
    parent = (F.col("tree") == F.col("t")) & (F.expr(f"at div {CHILDREN}") == F.col("parent"))
    own = F.array(_siblings(F.col("children"), F.col("at") % CHILDREN))
    path = F.coalesce(F.concat(own, "rest"), _no_path())
    return leaves.join(lowest, parent, "left").withColumn("path", path).drop("t", "parent", "children", "rest").join(tops, "tree")


def _no_path() -> Column:
    return F.from_json(F.lit("[]"), "array<struct<left: string, right: string>>")


def _siblings(children: Column, place: Column) -> Column:
    """The hashes before and after the child at ``place`` (from 0)."""
    before = F.slice(children, F.lit(1), place.cast("int"))
    after = F.slice(children, (place + 2).cast("int"), F.lit(CHILDREN))
    return F.struct(F.array_join(before, "").alias("left"), F.array_join(after, "").alias("right"))


def _levels(leaves: DataFrame, most: int) -> list[DataFrame]:
    """Inner nodes by level, each (tree, at, size, children, hash); ``size`` counts the tree's nodes of that level."""
    below, levels = leaves, []
    while most > 1:
        runs = below.filter("size > 1").groupBy("tree", F.expr(f"at div {CHILDREN}").alias("at"), F.ceil(F.col("size") / CHILDREN).alias("size"))
        children = F.transform(F.array_sort(F.collect_list(F.struct(F.col("at"), F.col("hash")))), lambda node: node["hash"])
        nodes = runs.agg(children.alias("children")).withColumn("hash", F.sha2(F.array_join("children", ""), 256))
        below = nodes.checkpoint()
        levels.append(below)
        most = -(-most // CHILDREN)
    return levels


def _ways_up(levels: list[DataFrame]) -> DataFrame | None:
    """(tree, at, path) from each node of the lowest level to its tree's top; tops themselves are missing."""
    edges = []
    for level, parents in enumerate(levels[1:]):
        each = parents.select("tree", "at", "children", F.posexplode("children").alias("place", "child"))
        edges.append(each.select(
            "tree", F.lit(level).alias("level"), (F.col("at") * CHILDREN + F.col("place")).alias("at"),
            F.array(_siblings(F.col("children"), F.col("place"))).alias("path"),
        ))
    if not edges:
        return None
    ways, distance = reduce(DataFrame.unionByName, edges), 1
    while distance < len(edges):
        # Only nodes at every second multiple of the distance start a way that is still needed.
        start = ways.filter(F.col("level") % (2 * distance) == 0)
        ancestor = ways.filter(F.col("level") % (2 * distance) == distance).select(
            F.col("tree").alias("t"), F.col("level").alias("l"), F.col("at").alias("a"), F.col("path").alias("more")
        )
        meets = (
            (F.col("tree") == F.col("t")) & (F.col("level") + distance == F.col("l"))
            & (F.expr(f"at div {CHILDREN**distance}") == F.col("a"))
        )
        path = F.when(F.col("more").isNull(), F.col("path")).otherwise(F.concat("path", "more"))
        ways = start.join(ancestor, meets, "left").select("tree", "level", "at", path.alias("path")).checkpoint()
        distance *= 2
    return ways.select("tree", "at", "path")
