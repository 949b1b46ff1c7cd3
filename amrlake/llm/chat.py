"""Chat formatting: reply trees become training conversations, one for each branch.

Messages point at the message they answer.  A branch is the path from a first message to one
that nobody answered.  Paths are enumerated by joining the table of ancestors with itself, so
that each round doubles the distance covered; only message numbers take part, and texts join
in once the branches are chosen.  Branches of a tree are ranked by the mean score of their
messages.

A turn is written as::

    <turn ROLE>
    TEXT
    </turn>

Within roles and texts, ``\\``, ``<`` and ``>`` are written ``\\b``, ``\\l`` and ``\\g``.  So no text
can imitate a mark, and :func:`read_turns` gives back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from amrlake.sources.storage import store

LEARNED_ROLE = "assistant"
_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def branches(messages: DataFrame) -> DataFrame:
    """The paths of all reply trees: ``leaf``, and each ``message`` at ``up`` steps above it.

    Takes ``message`` (unique) and ``parent``.  A message whose parent is NULL or missing starts a
    tree.  Messages that answer each other in a circle have no start, and are left out with
    whatever answers them.
    """
    nodes = store(messages.select("message", "parent"), "chat-messages")
    parents = nodes.select(F.col("message").alias("parent"))
    hops = [store(nodes.join(parents, "parent", "left_semi").select("message", "parent"), "chat-hops")]
    total = nodes.count()
    while (linked := not hops[-1].isEmpty()) and 2 ** (len(hops) - 1) <= total:
        further = hops[-1].select(F.col("message").alias("parent"), F.col("parent").alias("above"))
        hops.append(store(hops[-1].join(further, "parent").select("message", F.col("above").alias("parent")), "chat-hops"))
    answered = nodes.select(F.col("parent").alias("message"))
    paths = nodes.join(answered, "message", "left_anti")
    if linked:
        paths = paths.join(hops[-1].select("message"), "message", "left_anti")
    paths = paths.select(F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("up"))
    for k, hop in enumerate(hops[:-1]):
        paths = store(paths, "chat-paths")
        higher = paths.join(hop, "message").select("leaf", F.col("parent").alias("message"), (F.col("up") + 2**k).alias("up"))
        paths = paths.unionByName(higher)
    return paths


def best_branches(paths: DataFrame, messages: DataFrame, per_tree: int) -> DataFrame:
    """The leaves of each tree's ``per_tree`` branches with the highest mean ``score``.

    NULL scores do not count; ties go to the smaller leaf.
    """
    scored = (
        paths.join(messages.select("message", "score"), "message")
        .groupBy("leaf")
        .agg(F.avg("score").alias("score"), F.max_by("message", "up").alias("root"))
    )
    rank = F.row_number().over(Window.partitionBy("root").orderBy(F.desc_nulls_last("score"), "leaf"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= per_tree).select("leaf")


def format_branches(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    """One conversation for each branch: ``leaf``, ``formatted`` and ``loss_spans``.

    Takes ``message``, ``parent``, ``role``, ``text`` and ``score``; NULL roles and texts count as
    empty.  ``loss_spans`` are the (start, end) characters of ``formatted`` that hold the
    assistant's texts, on which a model is trained.
    """
    messages = messages.select("message", "parent", "role", "text", "score")
    paths = store(branches(messages), "chat-branches")
    if per_tree is not None:
        paths = paths.join(best_branches(paths, messages, per_tree), "leaf", "left_semi")
    head = F.concat(F.lit("<turn "), escape(F.coalesce("role", F.lit(""))), F.lit(">\n"))
    turns = (
        paths.join(messages.select("message", "role", "text"), "message")
        .select("leaf", "up", "role", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
        .withColumn("written", F.concat("head", "body", F.lit("\n</turn>\n")))
    )
    before = F.sum(F.char_length("written")).over(Window.partitionBy("leaf").orderBy(F.desc("up")))
    start = F.col("after") - F.char_length("written") + F.char_length("head")
    span = F.struct(start.alias("start"), (start + F.char_length("body")).alias("end"))
    placed = turns.withColumn("after", before).select(
        "leaf", (-F.col("up")).alias("at"), "written", F.when(F.col("role") == LEARNED_ROLE, span).alias("span")
    )
    ordered = placed.groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("at", "written", "span"))).alias("turns"))
    return ordered.select(
        "leaf",
        F.array_join("turns.written", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    pieces = F.filter(F.split(formatted, "<turn "), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, ">", 1)
        rest = F.substring_index(F.substring_index(piece, ">\n", -2), "\n</turn>", 1)
        return F.struct(unescape(role).alias("role"), unescape(rest).alias("text"))

    return F.transform(pieces, turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order and with nothing between."""
    parts = F.transform(
        loss_spans,
        lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))),
    )
    return F.array_join(parts, "")


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Conversations in turn order as reply trees without side branches.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Rows that share a turn follow each other by
    role and text, and rows without a turn come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("place"))
    name = lambda place: F.concat_ws(":", "conv_id", place)
    return numbered.select(
        "conv_id",
        name(F.col("place")).alias("message"),
        F.when(F.col("place") > 1, name(F.col("place") - 1)).alias("parent"),
        "role",
        "text",
        F.lit(None).cast("double").alias("score"),
    )
