"""A manifest of a dataset: a tree of hashes over its documents.

Every document is a leaf. The leaves of a language stand in the order of their
ids; runs of neighbouring nodes are hashed together, level by level, until one
node is left. The languages' last nodes then form a tree of their own, whose
root stands for the whole dataset. A document, its siblings on the way up and
the root are enough to tell whether the document is still the same.

Each level is a few equijoins: the first node of every run looks up the node
one place further, two places further and so on, and emits their parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlens.llm.common import stored

RUN = 8
DIGEST_DIGITS = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*fields: Column) -> Column:
    """Hash of a document's fields: ``-`` for null, else size in bytes, ``:`` and the value."""
    def sized(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
                          F.lit("-"))
    return digest(F.concat(*map(sized, fields)))


def with_places(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows of ``tree`` and more, stored, with ``at`` (0, 1, ... in order) and the tree's ``size``.

    Sorted ranges of rows are numbered each on its own; the ranges' sizes,
    a row for each range and tree, tell where each begins.
    """
    ranges = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("number", F.monotonically_increasing_id()), "sorted-leaves")
    ranges = ranges.withColumn("range", F.shiftright("number", 33))
    starts = ranges.groupBy("tree", "range").agg(F.min("number").alias("first"),
                                                 F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("tree", "range", "first", F.sum("n").over(tree).alias("size"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (ranges.join(starts, ["tree", "range"])
            .withColumn("at", F.col("number") - F.col("first") + F.col("before"))
            .drop("number", "range", "first", "before"))


def parents(nodes: DataFrame, run: int) -> DataFrame:
    """The nodes one level up, each with the digests of its ``children`` as one text."""
    slot = F.col("at") % run
    families = nodes.where((F.col("size") > 1) & (slot == 0)).select(
        "tree", "at", "size", F.col("digest").alias("slot0"))
    for shift in range(1, run):
        sibling = nodes.where(slot == shift).select(
            "tree", (F.col("at") - shift).alias("at"), F.col("digest").alias(f"slot{shift}"))
        families = families.join(sibling, ["tree", "at"], "left")
    children = F.concat_ws("", *(f"slot{s}" for s in range(run)))
    return families.select(
        "tree", F.expr(f"at div {run}").alias("at"),
        F.ceil(F.col("size") / run).alias("size"), children.alias("children"),
        digest(children).alias("digest"))


def grow(leaves: DataFrame, run: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels above the leaves, and the ``tree``, ``digest`` of each tree's last node."""
    levels, nodes = [], leaves
    largest = leaves.agg(F.max("size")).first()[0] or 0
    roots = leaves.where("size = 1").select("tree", "digest")
    while largest > 1:
        nodes = stored(parents(nodes, run), "manifest-level")
        levels.append(nodes)
        roots = roots.union(nodes.where("size = 1").select("tree", "digest"))
        largest = -(-largest // run)
    return levels, roots


def with_path(nodes: DataFrame, levels: list[DataFrame], run: int) -> DataFrame:
    """The nodes with ``path``: from each one up, the siblings ``before`` and ``after`` it."""
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    if not levels:
        return nodes.withColumn("path", no_path)
    above = with_path(levels[0], levels[1:], run).select(
        "tree", F.col("at").alias("parent"), F.col("children").alias("family"),
        F.col("path").alias("rest"))
    place = F.col("at") % run * DIGEST_DIGITS
    step = F.struct(F.substring("family", F.lit(1), place).alias("before"),
                    F.substring("family", place + DIGEST_DIGITS + 1,
                                F.lit(run * DIGEST_DIGITS)).alias("after"))
    return (nodes.withColumn("parent", F.expr(f"at div {run}"))
            .join(above, ["tree", "parent"], "left")
            .withColumn("path", F.when(F.col("family").isNull(), no_path)
                        .otherwise(F.concat(F.array(step), F.col("rest"))))
            .drop("parent", "family", "rest"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(
        F.concat(step["before"], node, step["after"])))


def siblings(path: Column) -> Column:
    """All sibling digests of a path as one text, level by level, left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, order: str = "doc_id",
                   tree: str = "lang", keep: tuple[str, ...] = ("doc_id",),
                   run: int = RUN) -> DataFrame:
    """One row per document: where its hash stands in the tree over all documents.

    Returns the columns named in ``keep`` in a struct ``row``, ``leaf`` (the
    hash of the ``fields``), ``path`` (see ``with_path``), ``subroot`` (the last
    node of its ``tree``) and ``root``. ``fold(leaf, path)`` gives the root
    again; a changed document's ``leaf_digest`` leads elsewhere.

    Nulls count as values of their own and come first, also null ids and
    languages. Rows of one id stand side by side, ordered by their hashes, so
    that the root doesn't depend on the order in which rows arrive. An empty
    table gives no rows.
    """
    # The texts are read once; from here on only digests move.
    leaves = stored(docs.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(order).alias("order"),
        F.coalesce(F.concat(F.lit(":"), F.col(tree)), F.lit("")).alias("tree"),
        leaf_digest(*(F.col(f"`{c}`") for c in fields)).alias("digest")), "leaves")
    leaves = stored(with_places(leaves, ["order", "digest"]).drop("order"), "placed-leaves")
    levels, subroots = grow(leaves, run)

    # The languages' last nodes are the leaves of one more tree, in their order.
    tops = with_places(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                       "digest"), ["name"])
    tops = stored(tops, "subroots")
    top_levels, roots = grow(tops, run)
    tops = with_path(tops, top_levels, run).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"),
        F.col("path").alias("top_path"))
    return (with_path(leaves, levels, run).join(tops, "tree")
            .select("row", F.col("digest").alias("leaf"),
                    F.concat("path", "top_path").alias("path"), "subroot",
                    roots.select("digest").scalar().alias("root")))
