"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each of them.

The rows of a source form a tree of digests, and the roots of all sources form one
more.  A source may hold most rows, so its leaves are cut into aligned blocks.  A
block keeps every level of its part of the tree as one string of hexadecimal digests:
the parents are hashes of substrings of fixed width, and what stands beside a node in
such a substring are its siblings.  The blocks' roots are the leaves of the next pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.storage import stored

#: Nodes hashed together, characters of a digest, and levels within a block.
RUN, WIDTH, LEVELS = 3, 64, 5
BLOCK = RUN**LEVELS


def digest(*fields: Column | str) -> Column:
    """SHA-256 of fields, each with its length in bytes in front, null as ``-``; rows with equal digests are equal."""
    texts = [F.col(f).cast("string") if isinstance(f, str) else f.cast("string") for f in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def _placed(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Adds ``_group``, a number that ascends with ``group`` (null first), and each row's place in it and its size.

    Rows are sorted by range, so that a large group spreads over many tasks; only the rows'
    counts per task and group are added up.
    """
    keys = [group, *order]
    ordered = stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()), "ordered"
    ).withColumn("_part", F.shiftright("_row", 33))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = ordered.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).select(
        F.col(group).alias("_key"), F.col("_part").alias("_in"), F.min("_first").over(whole).alias("_group"),
        F.sum("_n").over(whole).alias("_size"), (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    return ordered.join(stretches, (F.col("_part") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_key"))).select(
        *rows.columns, "_group", (F.col("_row") + F.col("_shift")).alias("_place"), "_size"
    )


def _parents(level: Column) -> Column:
    """The level above a level: the digest of every run of nodes."""
    last = F.floor((F.length(level) - 1) / (RUN * WIDTH)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(F.substring(level, i * (RUN * WIDTH) + 1, F.lit(RUN * WIDTH)), 256)), "")


def _siblings(levels: Column, depth: Column, slot: Column) -> Column:
    """What stands left and right of a node and of its ancestors, from its own level up to its block's root."""

    def beside(j: Column) -> Column:
        place = F.floor(slot / F.get(F.array(*[F.lit(RUN**i) for i in range(LEVELS)]), j)).cast("int")
        run = F.substring(F.get(levels, j), F.floor(place / RUN).cast("int") * (RUN * WIDTH) + 1, F.lit(RUN * WIDTH))
        own = place % RUN * WIDTH
        return F.struct(F.substring(run, F.lit(1), own).alias("left"), F.substring(run, own + WIDTH + 1, F.lit(RUN * WIDTH)).alias("right"))

    return F.transform(F.slice(F.array(*[F.lit(i) for i in range(LEVELS)]), F.lit(1), depth), beside)


def _climb(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every node with its ``siblings`` up to the top, and the ``roots`` that it lies under.

    ``finish`` takes one row per group, with its root as ``node``, and returns what lies above it.
    """
    carried = [c for c in nodes.columns if c == "row"]
    depth = sum((F.col("_size") > RUN**i).cast("int") for i in range(LEVELS))
    grown = F.aggregate(
        F.slice(F.array(*[F.lit(i) for i in range(LEVELS)]), F.lit(1), depth),
        F.array(F.array_join(F.col("members.node"), "")), lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))),
    )
    blocks = stored(
        nodes.groupBy("_group", "_size", F.floor(F.col("_place") / BLOCK).alias("_block"))
        .agg(F.array_sort(F.collect_list(F.struct((F.col("_place") % BLOCK).cast("int").alias("slot"), "node", *carried))).alias("members"))
        .withColumn("levels", grown), "digests",
    )
    tops = blocks.select(
        "_group", F.col("_block").alias("_place"), F.ceil(F.col("_size") / BLOCK).alias("_size"), F.element_at("levels", -1).alias("node")
    )
    above = finish(tops) if blocks.where(F.col("_size") > BLOCK).isEmpty() else _climb(tops, finish)
    above = above.select(F.col("_group").alias("_key"), F.col("_place").alias("_in"), "roots", F.col("siblings").alias("higher"))
    found = F.transform("members", lambda m: F.struct(
        (F.col("_block") * BLOCK + m["slot"]).alias("_place"), *[m[c].alias(c) for c in ("node", *carried)],
        F.concat(_siblings(F.col("levels"), depth, m["slot"]), F.col("higher")).alias("siblings"),
    ))
    joined = blocks.join(above, (F.col("_group") == F.col("_key")) & (F.col("_block") == F.col("_in")))
    return joined.select("_group", "roots", F.explode(found).alias("_found")).select("_group", "roots", "_found.*")


def manifest(rows: DataFrame, source: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """Adds ``subroot``, ``root`` and ``siblings`` to every row of a dataset.

    ``leaf`` is the column with a row's digest (see :func:`digest`).  Leaves of a ``source``
    ascend by ``order``, then by digest; every three consecutive nodes become the SHA-256 of their
    digests, until one is left, the ``subroot``.  Subroots, ordered by source, become ``root``
    in the same way.  ``siblings`` lists, level by level, the digests ``left`` and ``right`` of
    the node that leads to the row.  Nulls come first, as a source, too; equal rows keep a leaf
    each; an empty table gives no rows.
    """
    one_row = F.struct(*[F.col(c) for c in rows.columns]).alias("row")
    leaves = stored(rows.select(F.col(source).alias("_source"), *[F.col(c).alias(f"_by{i}") for i, c in enumerate(order)], F.col(leaf).alias("node"), one_row), "leaves")
    placed = _placed(leaves, "_source", [*(f"_by{i}" for i in range(len(order))), "node"])

    def top(roots: DataFrame) -> DataFrame:
        return roots.select("_group", "_place", F.array("node").alias("roots"), F.array().cast("array<struct<left:string,right:string>>").alias("siblings"))

    def across_sources(roots: DataFrame) -> DataFrame:
        one_tree = roots.select(F.lit(0).alias("_all"), F.col("_group").alias("_by"), "node", F.struct("_group", "_place").alias("row"))
        return _climb(_placed(one_tree, "_all", ["_by"]).drop("_all", "_by"), top).select(
            "row.*", F.concat(F.array("node"), "roots").alias("roots"), "siblings"
        )

    return _climb(placed.select("_group", "_place", "_size", "node", "row"), across_sources).select(
        "row.*", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "siblings"
    )


def folded(leaf: Column | str, siblings: Column | str = "siblings") -> Column:
    """The root that follows from a leaf and its siblings; it equals the manifest's root if the row is unchanged."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, start, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
