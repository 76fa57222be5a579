"""A Merkle manifest of a dataset, with a proof for every row.

Rows are leaves, ranked within their source.  A node of level k covers an interval of leaf
ranks that starts at a multiple of ``fan_out ** k``, so the node's start names the one
interval that contains it on every level above.  Trees are built upwards by grouping nodes
by that start.  Proofs are made downwards: every node joins the interval of the next level
that contains it, takes over what that one needs up to the root, and adds its siblings,
which are the parent's children less its own interval.  Only the last of these joins has
as many rows as the dataset; each one before has a third of the next.

The trees' roots are, in the order of their sources, the leaves of one more tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import stored
from rivulet.operators.scan import number_rows

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes, so that no two rows read alike."""
    texts = [value.cast("string") for value in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _start(level: int, fan_out: int) -> Column:
    """Where the interval of ``level`` that contains this node begins."""
    return F.col("lo") - F.col("lo") % (fan_out ** level)


def _tree_levels(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """All levels of nodes, from (tree, size, lo, digest) leaves up to one node in every tree.

    A node has the nodes it was made of as ``children``.  A tree that is complete below the
    highest level passes its root on unchanged.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels = [leaves]
    while fan_out ** (len(levels) - 1) < largest:
        grown = F.col("size") > fan_out ** (len(levels) - 1)
        children = F.array_sort(F.collect_list(F.struct("lo", "digest")))
        nodes = (levels[-1].groupBy("tree", "size", _start(len(levels), fan_out).alias("lo"))
                 .agg(children.alias("children"))
                 .withColumn("digest", F.when(grown, F.sha2(F.array_join("children.digest", ""), 256))
                             .otherwise(F.col("children")[0]["digest"])))
        levels.append(stored(nodes, "merkle-level"))
    return levels


def _attach_ancestors(levels: list[DataFrame], tops: DataFrame, fan_out: int) -> DataFrame:
    """Add to every leaf its ``steps`` to the root: the digests before and after it, by level.

    ``tops`` has, per tree, the steps from the tree's root on and further columns to hand down.
    """
    found = levels[-1].join(tops, "tree")
    for level in range(len(levels) - 1, 0, -1):
        nodes = levels[level - 1].withColumn("start", _start(level, fan_out))
        parents = found.select("tree", F.col("lo").alias("start"), F.col("children").alias("siblings"),
                               *[c for c in tops.columns if c != "tree"])
        own = F.col("lo")
        before, after = (F.array_join(F.transform(F.filter("siblings", beside), lambda c: c["digest"]), "")
                         for beside in (lambda c: c["lo"] < own, lambda c: c["lo"] > own))
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        grown = F.col("size") > fan_out ** (level - 1)
        found = (nodes.join(parents, ["tree", "start"])
                 .withColumn("steps", F.when(grown, F.concat(step, "steps")).otherwise(F.col("steps")))
                 .drop("start", "siblings"))
    return found


def manifest(docs: DataFrame, received: dict[str, Column] | None = None, fan_out: int = 3) -> DataFrame:
    """Digest, source root, dataset root and proof of every row, checked against ``received``.

    Leaves are ordered by doc_id (nulls first, then by digest) within their source, sources in byte
    order with null first.  ``received`` gives columns as they were read back elsewhere; the row is
    ``verified`` if they lead to the same root.  Null and empty values differ.  Repeated rows are leaves
    of their own.  Only the columns doc_id, source, lang, n_chars and text count; an empty table gives no rows.

    Returns doc_id, leaf, subroot, root, steps (siblings before and after, from the leaf upwards),
    folded_root and verified.
    """
    columns = {name: F.col(name) for name in COLUMNS}
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))  # sorts null first
    rows = docs.select("doc_id", tree.alias("tree"), row_digest(columns).alias("digest"),
                       row_digest({**columns, **(received or {})}).alias("received"))
    numbered = number_rows(rows, ["tree", "doc_id", "digest"], "place", start=0)
    trees = numbered.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    leaves = stored(numbered.join(trees, "tree").withColumn("lo", F.col("place") - F.col("first"))
                    .drop("place", "first"), "merkle-leaves")
    levels = _tree_levels(leaves.select("tree", "size", "lo", "digest"), fan_out)

    heads = stored(number_rows(levels[-1].select(F.col("tree").alias("source"), "digest"), ["source"], "lo", start=0),
                   "merkle-subroots").withColumns({"tree": F.lit("all"), "size": F.lit(trees.count())})
    head_levels = _tree_levels(heads, fan_out)
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    root = head_levels[-1].select("tree", F.col("digest").alias("root"), no_steps.alias("steps"))
    tops = _attach_ancestors(head_levels, root, fan_out).select(
        F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "steps")

    proven = _attach_ancestors([leaves, *levels[1:]], tops, fan_out)
    folded = F.aggregate("steps", F.col("received"), lambda digest, step: F.sha2(
        F.concat(step["before"], digest, step["after"]), 256))
    return (proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "steps", folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def proof_text() -> Column:
    """All siblings of a row's proof in one text: by level from the leaf upwards, left to right."""
    return F.array_join(F.transform("steps", lambda step: F.concat(step["before"], step["after"])), "")
