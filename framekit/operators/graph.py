"""Similar-string pairs without comparing all pairs, and connected components.

``similar_pairs`` finds every pair of distinct strings whose edit similarity
is at least a threshold.  A threshold bounds the edit distance by a share of
the longer length; cutting the longer string into (bound + 1) pieces, at least
one piece survives the edits unchanged and sits within ``bound`` positions of
its place in the other string (the pigeonhole argument behind PassJoin).  So
each string emits its pieces, each shorter-or-equal string emits its
substrings near the piece positions, and an equi-join on (length, piece,
text) yields a candidate superset that is verified exactly.  No pair is
skipped and no cross join is planned.  Strings that share a very common piece
are filed once more by what is left of them without it: the same edits must
turn one rest into the other, so one piece of the rest survives as well.

``connected_components`` labels every vertex with the smallest vertex of its
component.  It rewrites the edges until every component is a star around its
smallest vertex, in rounds whose number grows with the logarithm of the
longest chain; each round is written to the shared work folder.  So are the
smallest neighbours that are joined back to the edges: between two stored
tables Spark can spread the many edges of one vertex over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framekit.operators.fuzzy import edit_similarity
from framekit.sources.tables import stored

#: Strings that a task remembers while it thins out pairs.
MOST_STRINGS = 1_000_000


def _bound(length: F.Column, min_similarity: int) -> F.Column:
    # similarity >= t  <=>  100 * (m - d) / m >= t - 0.5  <=>  d <= m * (100.5 - t) / 100
    num = int(round((100.5 - min_similarity) * 2))
    return F.floor(length * num / 200).cast("int")


def _filed(rows: DataFrame, searches: bool) -> DataFrame:
    """File every row under the pieces of its ``rest``.

    ``rows`` has ``s, block, rest, lb, k``: the string, what it shares with its
    partners so far, what is left of it, the length left of the longer partner,
    and the most edits.  The longer partner gives its ``k + 1`` pieces; the other
    one (``searches``) gives all its parts that a piece may have moved to.
    """
    n = F.col("k") + 1
    rows = rows.withColumn("i", F.explode(F.sequence(F.lit(0), "k")))
    base, more = F.floor(F.col("lb") / n).cast("int"), F.pmod("lb", n)
    rows = rows.withColumns({
        "at": F.col("i") * base + F.greatest(F.lit(0), F.col("i") - (n - more)),
        "size": base + F.when(F.col("i") >= n - more, 1).otherwise(0),
    })
    if searches:
        low = F.greatest(F.lit(0), F.col("at") - F.col("k"))
        high = F.least(F.length("rest") - F.col("size"), F.col("at") + F.col("k"))
        rows = rows.where(low <= high).withColumn("at", F.explode(F.sequence(low, high)))
    piece = F.substring("rest", F.col("at") + 1, F.col("size"))
    rest = F.concat(F.substring("rest", F.lit(1), F.col("at")), F.substring("rest", F.col("at") + F.col("size") + 1, F.length("rest")))
    return rows.select(
        "s", F.concat_ws("\n", "block", "lb", "i", piece).alias("block"), rest.alias("rest"), (F.col("lb") - F.col("size")).alias("lb"), "k"
    )


def filed_by_pieces(vals: DataFrame, min_similarity: int, block_pairs: int) -> tuple[DataFrame, DataFrame]:
    """Distinct strings ``s`` as longer and as other partners, each with the ``block`` in which they meet.

    Blocks of more than ``block_pairs`` pairs are split by a second piece.
    """
    # Partners of a string of length lb are at most _bound(lb) shorter.
    num = int(round((100.5 - min_similarity) * 2))
    longest = F.greatest(F.length("s"), F.floor(F.length("s") * 200 / (200 - num)).cast("int"))
    start = [F.lit("").alias("block"), F.col("s").alias("rest")]
    longer = vals.select("s", *start, F.length("s").alias("lb"))
    other = vals.select("s", *start, F.explode(F.sequence(F.length("s"), longest)).alias("lb"))
    longer, other = (rows.withColumn("k", _bound(F.col("lb"), min_similarity)) for rows in (longer, other))
    longer, other = _filed(longer, False), _filed(other.where(F.col("lb") - F.length("s") <= F.col("k")), True)
    sizes = longer.groupBy("block").agg(F.count("*").alias("n")).join(other.groupBy("block").agg(F.count("*").alias("m")), "block")
    large = stored(sizes.where(F.col("n") * F.col("m") > block_pairs).select("block"), "common-pieces")
    if large.isEmpty():
        return longer, other
    return tuple(
        rows.join(large, "block", "left_anti").select("s", "block")
        .unionByName(_filed(rows.join(large, "block", "left_semi"), searches).select("s", "block").distinct())
        for rows, searches in ((longer, False), (other, True))
    )


def _blocks(keys: DataFrame, col: str, min_similarity: int, block_pairs: int) -> tuple[DataFrame, DataFrame]:
    if not 0 < min_similarity <= 100:
        raise ValueError("threshold must be in 1..100")
    vals = stored(keys.select(F.col(col).alias("s")).where("s <> ''").distinct(), "distinct-strings")
    return filed_by_pieces(vals, min_similarity, block_pairs)


def similar_pairs(keys: DataFrame, col: str, min_similarity: int, block_pairs: int = 1_000_000) -> DataFrame:
    """All unordered pairs (a, b), a < b, of distinct values of ``col`` with
    edit similarity >= ``min_similarity``; columns ``a``, ``b``."""
    longer, other = _blocks(keys, col, min_similarity, block_pairs)
    cand = longer.select("block", F.col("s").alias("b")).join(other.select("block", F.col("s").alias("a")), "block").where("a <> b")
    cand = cand.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return cand.filter(edit_similarity("a", "b") >= min_similarity)


def without_circles(pairs: DataFrame) -> DataFrame:
    """Leave out pairs (a, b) whose ends are joined by others in the same task, so that n strings keep fewer than n pairs there.

    What is connected stays connected.  A task keeps the strings it has seen
    and forgets them when there are too many, which only lets more pairs pass.
    """

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict = {}

        def root(v: str) -> str:
            while (up := parents.setdefault(v, v)) != v:
                parents[v] = v = parents[up]
            return v

        for batch in batches:
            if len(parents) > MOST_STRINGS:
                parents.clear()
            keep = []
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = root(a), root(b)
                keep.append(a != b)
                parents[a] = b
            yield batch.filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(thin, pairs.schema)


def similar_links(keys: DataFrame, col: str, min_similarity: int, block_pairs: int = 1_000_000) -> DataFrame:
    """Enough of the pairs of :func:`similar_pairs` to connect the same strings: about as many as there are strings.

    Pairs are thinned out where they are found, before any of them is shuffled.
    """
    longer, other = _blocks(keys, col, min_similarity, block_pairs)
    found = longer.select("block", F.col("s").alias("b")).join(other.select("block", F.col("s").alias("a")), "block")
    return without_circles(found.where("a <> b").where(edit_similarity("a", "b") >= min_similarity).select("a", "b"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = stored(both.groupBy("a").agg(F.min("b").alias("low")), "components")
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them; ``a`` is the larger end."""
    lowest = stored(edges.groupBy("a").agg(F.min("b").alias("low")), "components")
    siblings = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return siblings.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "v") -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    ``vertices`` has column ``vertex``; ``edges`` has columns ``a`` and ``b``.
    Returns columns ``vertex`` and ``component``.  However long a chain of
    edges is, it becomes one component.
    """
    stars = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components"
    )
    unsettled = True
    while unsettled:
        stars = stored(_small_star(stored(_large_star(stars), "components")), "components")
        # Settled once every vertex points to one other, which does not point on itself.
        split = stars.groupBy("a").count().where("count > 1").select("a")
        chained = stars.join(stars.select(F.col("a").alias("b")), "b", "left_semi").select("a")
        unsettled = split.unionByName(chained).limit(1).count()
    labels = stars.select(F.col("a").alias("v"), F.col("b").alias("low"))
    return (
        vertices.select(F.col(vertex).alias("v")).distinct().join(labels, "v", "left")
        .select(F.col("v").alias(vertex), F.coalesce("low", "v").alias("component"))
    )
