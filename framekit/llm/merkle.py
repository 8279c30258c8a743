"""A Merkle manifest of a data set: one root digest, and a proof for every row.

Rows are the leaves.  The leaves of a source, in order of their ids, are hashed
in runs of three until one digest is left, and so are the digests of all
sources.  Whoever holds the root can check a single row with the digests that
stand beside its path.

The levels are built in blocks of 3^7 neighbouring digests, so that a level
costs no shuffle of its own and no task needs more than a block.  They are
stored as rows that name their parent.  A recursive query then climbs from
every leaf to the root, one level a step: it notes the siblings that it passes
and hashes the row as it was received upwards with them.  What lies above a
block is stored with each block, so the few nodes near the root, which all
leaves pass, are not one join key for everybody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framekit.operators.ordering import with_positions
from framekit.sources.tables import stored

FANOUT = 3
BLOCK_LEVELS = 7
BLOCK = FANOUT**BLOCK_LEVELS

#: Rows that share a join key at most when a source's totals are attached to its rows.
ROWS_PER_CELL = 100_000

CLIMB = """
WITH RECURSIVE climb MAX RECURSION LEVEL 200 AS (
  SELECT block, leaf_no, 1 AS level, CAST(leaf_no DIV 3 AS INT) AS spot, before, after, doc_id, leaf, subroot,
         CASE WHEN before IS NULL THEN received
              ELSE unhex(sha2(lower(concat(hex(before), hex(received), hex(after))), 256)) END AS folded
  FROM {leaves}
  UNION ALL
  SELECT c.block, c.leaf_no, c.level + 1, CAST(c.spot DIV 3 AS INT), n.before, n.after,
         CAST(NULL AS BIGINT), CAST(NULL AS BINARY), CAST(NULL AS BINARY),
         unhex(sha2(lower(concat(hex(n.before), hex(c.folded), hex(n.after))), 256))
  FROM climb c JOIN {nodes} n ON n.block = c.block AND n.level = c.level AND n.spot = c.spot
)
SELECT * FROM climb LIMIT ALL
"""


def field(value: Column) -> Column:
    """A value as hashed: its UTF-8 length, a colon and the value, or ``-`` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """Hex digest of a row; no two different rows are hashed from the same characters."""
    return F.sha2(F.concat(*map(field, values)), 256)


def _levels(digests: Column, count: Column) -> Column:
    """The digests and the ``count`` levels above them, as an array of arrays."""

    def parents(below: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FANOUT).cast("int"))
        return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(below, i * FANOUT + 1, FANOUT), ""), 256))

    steps = F.slice(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.lit(1), count)
    return F.aggregate(steps, F.array(digests), lambda built, _: F.concat(built, F.array(parents(F.element_at(built, -1)))))


def _siblings(level: Column, spot: Column) -> tuple[Column, Column]:
    """The digests of the run of ``spot`` that stand before it and after it."""
    within = spot % FANOUT
    return (
        F.unhex(F.array_join(F.slice(level, spot - within + 1, within), "")),
        F.unhex(F.array_join(F.slice(level, spot + 2, F.lit(FANOUT - 1) - within), "")),
    )


def _blocks(items: DataFrame) -> DataFrame:
    """Blocks of items (tree, pos, height, digest and others), each with its levels; ``height`` levels are still to be built."""
    others = [c for c in items.columns if c not in ("tree", "pos", "height")]
    return (
        items.groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block_no"))
        .agg(F.first("height").alias("height"), F.array_sort(F.collect_list(F.struct("pos", *others))).alias("items"))
        .withColumn("built", F.least(F.col("height"), F.lit(BLOCK_LEVELS)))
        .withColumn("levels", _levels(F.transform("items", lambda item: item["digest"]), F.col("built")))
    )


def _block_roots(blocks: DataFrame) -> DataFrame:
    """The blocks as items of the next blocks."""
    return blocks.select(
        "tree", F.col("block_no").alias("pos"), (F.col("height") - F.col("built")).alias("height"), F.element_at(F.element_at("levels", -1), 1).alias("digest")
    )


def _height(rows: int) -> int:
    """Levels above so many digests."""
    height = 0
    while FANOUT**height < rows:
        height += 1
    return height


def _upwards(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """For every item of ``blocks``, all siblings from it to the root: those in its block, then those above the block."""

    def passed(levels: Column, built: Column, spot: Column) -> Column:
        numbers = F.slice(F.sequence(F.lit(0), F.lit(BLOCK_LEVELS - 1)), F.lit(1), built)

        def at(k: Column) -> Column:
            before, after = _siblings(F.element_at(levels, k + 1), F.floor(spot / F.pow(F.lit(FANOUT), k)).cast("int"))
            return F.struct(before.alias("before"), after.alias("after"))

        return F.transform(numbers, at)

    items = blocks.select("tree", "block_no", "levels", "built", F.posexplode("items").alias("spot", "item"))
    return items.join(above, ["tree", "block_no"]).select(
        "tree", F.col("item.pos").alias("block_no"), F.concat(passed(F.col("levels"), F.col("built"), F.col("spot")), "path").alias("path")
    )


def _tree(items: DataFrame, largest: int) -> list[DataFrame]:
    """All blocks from the items up to one root per tree; ``largest`` is the number of items of the largest tree."""
    built = []
    for _ in range(max(1, -(-_height(largest) // BLOCK_LEVELS))):
        built.append(stored(_blocks(items), "manifest-blocks"))
        items = _block_roots(built[-1])
    return built


def proofs(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check each row as received against it.

    ``rows`` has ``doc_id``, ``source``, ``leaf`` (the row's digest) and
    ``received`` (the digest of the row as received), both as hex.  Per row the
    result has ``doc_id``, ``leaf``, ``subroot`` of its source, ``root``,
    ``proof_sha256`` (digest of the siblings on its way up), ``folded_root``
    (what the received row gives with them) and ``verified``.

    Sources stand by their UTF-8 bytes, NULL first, and rows by ``doc_id``, NULL
    first; rows that share an id follow their digests, and repeated rows are
    leaves of their own.  An empty table gives an empty result.
    """
    ordered = with_positions(rows.select("source", "doc_id", "leaf", "received"), [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "leaf", "received")])
    sources = stored(
        with_positions(
            ordered.groupBy("source").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n")), [F.col("first")], "tree"
        ).withColumn("tree", F.col("tree") - 1),
        "manifest-sources",
    )
    count, largest = sources.agg(F.count(F.lit(1)), F.max("n")).first()
    if not count:
        return rows.sparkSession.createDataFrame(
            [], "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
        )

    powers = F.array(*[F.lit(FANOUT**k).cast("long") for k in range(_height(largest) + 1)])
    cells = sources.select(
        F.col("source").alias("of"), "tree", "first", F.size(F.filter(powers, lambda p: p < F.col("n"))).alias("height"),
        F.explode(F.expr(f"sequence(first DIV {ROWS_PER_CELL}, (first + n - 1) DIV {ROWS_PER_CELL})")).alias("cell"),
    )
    leaves = ordered.withColumn("cell", F.expr(f"position DIV {ROWS_PER_CELL}")).join(
        cells, (F.col("source").eqNullSafe(F.col("of"))) & (ordered["position"] >= cells["first"]) & (F.expr(f"position DIV {ROWS_PER_CELL}") == cells["cell"])
    )
    lower = _tree(leaves.select("tree", (F.col("position") - F.col("first")).alias("pos"), "height", F.col("leaf").alias("digest"), "doc_id", "received"), largest)
    subroots = stored(_block_roots(lower[-1]).select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(_height(count)).alias("height"), "digest"), "manifest-subroots")
    upper = _tree(subroots, count)
    root = _block_roots(upper[-1]).first()["digest"]

    no_path = F.array().cast("array<struct<before: binary, after: binary>>")
    above = upper[-1].select("tree", "block_no", no_path.alias("path"))
    for blocks in reversed(upper):
        above = _upwards(blocks, above)
    above = above.select(F.col("block_no").alias("tree"), F.lit(0).cast("long").alias("block_no"), "path")
    for blocks in reversed(lower[1:]):
        above = _upwards(blocks, above)

    blocks = stored(
        lower[0].join(above, ["tree", "block_no"])
        .join(subroots.select(F.col("pos").alias("tree"), F.unhex("digest").alias("subroot")), "tree")
        .withColumn("block", F.monotonically_increasing_id()),
        "manifest-paths",
    )
    return _climbed(blocks, root)


def _climbed(blocks: DataFrame, root: str) -> DataFrame:
    """Climb from all leaves of the blocks to the root and compare what arrives there with it."""
    before, after = _siblings(F.element_at("levels", 1), F.col("leaf_no"))
    first_above = F.try_element_at("path", F.lit(1))
    leaves = blocks.select("block", "subroot", "levels", "path", "built", F.posexplode("items").alias("leaf_no", "item")).select(
        "block", "leaf_no", "subroot", F.col("item.doc_id").alias("doc_id"),
        F.unhex("item.digest").alias("leaf"), F.unhex("item.received").alias("received"),
        F.when(F.col("built") > 0, before).otherwise(first_above["before"]).alias("before"),
        F.when(F.col("built") > 0, after).otherwise(first_above["after"]).alias("after"),
    )
    inside = (
        blocks.select("block", "built", F.posexplode("levels").alias("level", "digests"))
        .where("level > 0 AND level < built")
        .select("block", "level", "digests", F.posexplode("digests").alias("spot", "digest"))
    )
    inside = inside.select("block", "level", "spot", *[c.alias(n) for c, n in zip(_siblings(F.col("digests"), F.col("spot")), ("before", "after"))])
    over = blocks.select("block", "built", F.posexplode("path").alias("k", "passed")).select(
        "block", (F.col("built") + F.col("k")).alias("level"), F.lit(0).alias("spot"), "passed.before", "passed.after"
    )
    nodes = stored(inside.unionByName(over.where("level > 0")), "manifest-nodes")
    steps = blocks.sparkSession.sql(CLIMB, leaves=leaves, nodes=nodes)

    way = F.array_sort(F.collect_list(F.struct("level", F.concat("before", "after").alias("siblings"), "folded")))
    passed = F.array_join(F.transform("way", lambda step: F.lower(F.hex(step["siblings"]))), "")
    found = steps.groupBy("block", "leaf_no").agg(F.max("doc_id").alias("doc_id"), F.max("leaf").alias("leaf"), F.max("subroot").alias("subroot"), way.alias("way"))
    folded = F.lower(F.hex(F.element_at("way", -1)["folded"]))
    return found.select(
        "doc_id", F.lower(F.hex("leaf")).alias("leaf"), F.lower(F.hex("subroot")).alias("subroot"), F.lit(root).alias("root"),
        F.sha2(passed, 256).alias("proof_sha256"), folded.alias("folded_root"), (folded == root).alias("verified"),
    )
