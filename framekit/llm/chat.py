"""Formatting reply trees as conversations for training.

A tree of messages holds one conversation for every leaf.  Parent links are
followed by repeated self-joins that double their reach, so a thread of n
messages takes about log2(n) joins.  Branches are ranked by the summed score
of their messages, and each chosen path is written as one text whose turns are
marked by control strings.  Control strings inside messages are escaped so that
the text can be read back exactly, and a loss mask names the assistant's parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from framekit.sources.tables import stored

TURN_START, TURN_TEXT, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: First character of a control string of a common chat template: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL_START = r"([<\[])(?=\|[^|<>]*\|>|/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """``text`` without working control strings: a backslash follows their first character."""
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(doubled, CONTROL_START, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chosen_paths(links: DataFrame, branches: int = 1) -> DataFrame:
    """Messages of the best branches of every tree.

    ``links`` has ``tree, node, parent, score``, one row per message.  Returns
    ``tree, branch, branch_score, steps, node``: branches are numbered from 1
    by falling summed score, then by leaf, and ``steps`` counts back from the
    leaf (0).  A parent that is not in the tree makes its reply a root.
    Messages on a cycle of replies, and those below one, belong to no path.
    """
    nodes = links.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("total"), "parent")
    known = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    level = stored(
        nodes.join(known, nodes.tree.eqNullSafe(known.t) & (nodes.parent == known.n), "left")
        .select("tree", "node", "total", F.col("n").alias("up")),
        "reply-links",
    )
    levels = [level]
    # A path has at most as many messages as the table; only cycles reach further.
    while level.where("up IS NOT NULL").limit(1).count() and 2 ** (len(levels) - 1) <= levels[0].count():
        going = level.where("up IS NOT NULL")
        above = level.select(F.col("tree").alias("t"), F.col("node").alias("n"), F.col("total").alias("more"), F.col("up").alias("next"))
        moved = stored(
            going.join(above, going.tree.eqNullSafe(above.t) & (going.up == above.n), "left")
            .select("tree", "node", (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"), F.col("next").alias("up")),
            "reply-links",
        )
        # Messages whose reach has met the root are done and not joined again.
        level = level.where("up IS NULL").unionByName(moved)
        levels.append(moved)
    parents = levels[0].select(F.col("tree").alias("t"), F.col("up").alias("n")).where("n IS NOT NULL").distinct()
    ends = level.where("up IS NULL")
    leaves = ends.join(parents, ends.tree.eqNullSafe(parents.t) & (ends.node == parents.n), "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc("total"), "node")
    paths = (
        leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
        .select("tree", "branch", F.col("total").alias("branch_score"), F.lit(0).alias("steps"), "node")
    )
    # From the longest reach to the shortest: every message is met once, at the sum of the reaches taken.
    for k in range(len(levels) - 1, -1, -1):
        reach = levels[k].where("up IS NOT NULL").select(F.col("tree").alias("t"), F.col("node").alias("n"), "up")
        further = paths.join(reach, paths.tree.eqNullSafe(reach.t) & (paths.node == reach.n)).select(
            "tree", "branch", "branch_score", (F.col("steps") + F.lit(2**k)).alias("steps"), F.col("up").alias("node")
        )
        paths = stored(paths.unionByName(further), "reply-paths")
    return paths


def formatted_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best branches of every tree, each as one training text.

    ``messages`` has ``tree, node, parent, role, text, score``; rows that
    repeat a node stand one after the other.  Returns ``tree, branch,
    branch_score, n_turns, formatted, loss_spans``: ``loss_spans`` are start
    (from 0) and length, in characters of ``formatted``, of the assistant's
    texts.  NULL roles and texts count as empty.  A table without rows gives none.
    """
    links = messages.groupBy("tree", "node").agg(F.min("parent").alias("parent"), F.sum("score").alias("score"))
    paths = chosen_paths(links, branches)
    texts = messages.select(
        F.col("tree").alias("t"), F.col("node").alias("n"),
        escaped(F.coalesce("role", F.lit(""))).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text"),
    )
    order = Window.partitionBy("tree", "branch").orderBy(F.desc("steps"), "role", "text")
    before = F.concat(F.lit(TURN_START), "role", F.lit(TURN_TEXT))
    turns = (
        paths.join(texts, paths.tree.eqNullSafe(texts.t) & (paths.node == texts.n))
        .withColumn("turn", F.concat(before, "text", F.lit(TURN_END)))
        .select(
            "tree", "branch", "branch_score", "role", "turn",
            F.row_number().over(order).alias("place"),
            F.length("text").alias("length"),
            (F.sum(F.length("turn")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
             - F.length("text") - len(TURN_END)).alias("start"),
        )
    )
    ordered = F.array_sort(F.collect_list(F.struct("place", "turn", "role", "start", "length")))
    return turns.groupBy("tree", "branch").agg(F.first("branch_score").alias("branch_score"), ordered.alias("turns")).select(
        "tree", "branch", "branch_score", F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.turn", "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))
        ).alias("loss_spans"),
    )


def threads(rows: DataFrame, thread_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Messages of linear conversations in the form of ``formatted_branches``: each turn replies to the one before.

    Turns are numbered anew in order, NULL first, so gaps do not break a thread.
    """
    number = F.dense_rank().over(Window.partitionBy(thread_col).orderBy(turn_col)).cast("long")
    return rows.select(
        F.col(thread_col).alias("tree"), number.alias("node"), (number - 1).alias("parent"), "role", "text",
        F.length("text").cast("double").alias("score"),
    )


def read_back(formatted: Column) -> Column:
    """Turns of a formatted text as ``array<struct<role, text>>``."""
    # Every turn ends in a mark, so the last piece of the split is empty.
    pieces = F.split(formatted, r"<\|im_end\|>")
    whole = F.slice(pieces, 1, F.size(pieces) - 1)
    return F.transform(whole, lambda turn: F.struct(
        unescaped(F.substring_index(F.substring(turn, len(TURN_START) + 1, 2**31 - 1), TURN_TEXT, 1)).alias("role"),
        unescaped(F.substring_index(turn, TURN_TEXT, -1)).alias("text"),
    ))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format every conversation and describe what is read back from the result.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.  The first digest covers role and text of every turn,
    each followed by a line feed, the second all text under the loss mask.
    """
    turns = F.transform(read_back(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted_branches(threads(rows)).select(
        F.col("tree").alias("conv_id"), F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), "formatted",
    ).select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
