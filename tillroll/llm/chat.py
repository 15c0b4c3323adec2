"""Format reply trees as conversations for training.

A tree is a set of messages that answer one another. Every way from the first
message to a last one is a conversation; the best-scored ones are chosen and
written out with a template that marks turns, hides control strings inside
texts reversibly, and tells which parts the model should learn to say.

Ways are found by joining the messages with themselves: each round doubles the
distance at which every message knows an earlier one, so a reply chain of
length n takes about log2(n) rounds. Only ids and scores move in these joins;
texts are joined once, to the chosen ways.

Defined cases: a null text or role is empty; a message whose parent is missing,
or that answers itself, begins a tree; messages that answer one another in a
circle belong to no conversation; of messages with the same id in a tree the
first by parent, role and text counts; null scores are 0; messages without a
tree id form one tree, whose id is null; messages without an id of their own are
left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.tables import written

#: A turn is written as ROLE role TEXT text END.
ROLE, TEXT, END = "<|role|>", "<|text|>", "</s>"

#: Control strings of this and other common templates: an opening bracket and the rest.
_CONTROL = r"(/?s>|/?INST\]|\|\w+\|>)"

LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break control strings by one more backslash after their first character."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def as_replies(turns: DataFrame, tree_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Plain conversations as trees in which every row answers the row before it.

    Rows of equal turn follow one another by role and text, and rows without a turn come first.
    """
    order = Window.partitionBy("tree_id").orderBy("turn", "role", "text")
    return (turns.select(F.col(tree_col).alias("tree_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                         F.col(text_col).alias("text"))
            .withColumn("message_id", F.row_number().over(order).cast("long"))
            .select("tree_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))


def _climb(links: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of who stands 1, 2, 4, ... messages above whom, and every message's depth and summed score."""
    most = links.groupBy("tree_id").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    now, levels, done = links.select("tree_id", "id", "up", F.lit(1).cast("long").alias("depth"), "total"), [], None
    while True:
        now = written(now, "climb")
        live = now.where("up is not null")
        ready = now.where("up is null").drop("up")
        done = ready if done is None else done.unionByName(ready)
        if 2 ** len(levels) > most or live.isEmpty():
            return levels, done
        levels.append(live.select("tree_id", "id", "up"))
        above = live.unionByName(done.withColumn("up", F.lit(None).cast(now.schema["up"].dataType)))
        above = above.select("tree_id", F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("total").alias("add"))
        now = live.join(above, ["tree_id", "up"]).select(
            "tree_id", "id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("add")).alias("total"))


def conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """The best ``branches`` ways through each tree (all by default), one row each.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``. Returns
    ``tree_id, branch`` (1 is the best mean score), ``score``, ``n_turns``, and
    ``segments``: texts that make up the conversation, with ``learn`` for those to learn.
    """
    own = F.struct(F.when(F.col("parent_id") != F.col("message_id"), F.col("parent_id")).alias("parent"),
                   F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                   F.coalesce("score", F.lit(0.0)).alias("score"))
    # Inside a struct a null id equals another, in joins too.
    rows = written(messages.where("message_id is not null").withColumn("tree_id", F.struct("tree_id"))
                   .groupBy("tree_id", F.col("message_id").alias("id")).agg(F.min(own).alias("own"))
                   .select("tree_id", "id", "own.*"), "messages")
    there = rows.select("tree_id", F.col("id").alias("parent"), F.col("id").alias("up"))
    links = written(rows.select("tree_id", "id", "parent", F.col("score").alias("total"))
                    .join(there, ["tree_id", "parent"], "left").select("tree_id", "id", "up", "total"), "links")
    levels, depths = _climb(links)
    answered = links.where("up is not null").select("tree_id", F.col("up").alias("id"))
    mean = F.col("total") / F.col("depth")
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("mean"), "leaf"))
    ends = (depths.join(answered, ["tree_id", "id"], "left_anti")
            .select("tree_id", F.col("id").alias("leaf"), mean.alias("mean")).withColumn("branch", rank))
    chosen = written(ends if branches is None else ends.where(F.col("branch") <= branches), "ways")
    way = chosen.select("tree_id", "branch", F.col("leaf").alias("id"), F.lit(0).cast("long").alias("above"))
    for k, level in reversed(list(enumerate(levels))):
        way = written(way.unionByName(way.join(level, ["tree_id", "id"]).select(
            "tree_id", "branch", F.col("up").alias("id"), (F.col("above") + 2**k).alias("above"))), "way")
    turns = (way.join(rows.select("tree_id", "id", "role", "text"), ["tree_id", "id"]).groupBy("tree_id", "branch")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "role", "text"))).alias("turns")))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(ROLE), escape(t["role"]), F.lit(TEXT)).alias("text"), F.lit(False).alias("learn")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == LEARNT_ROLE).alias("learn")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")))))
    return (turns.join(chosen.select("tree_id", "branch", F.col("mean").alias("score")), ["tree_id", "branch"])
            .select("tree_id.tree_id", "branch", "score", F.size("turns").cast("long").alias("n_turns"), segments.alias("segments")))


def formatted(segments: Column) -> Column:
    """The whole conversation as text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: Column) -> Column:
    """All text the model should learn to say, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text``."""
    parts = F.split(conversation, END, -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(ROLE) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, F.lit(TEXT)) + len(TEXT), F.lit(2**31 - 1))).alias("text")))


def digest(turns: DataFrame) -> DataFrame:
    """Format every plain conversation and read back what can be compared with its source.

    ``turns`` has ``conv_id, turn, role, text``.
    """
    done = conversations(as_replies(turns, "conv_id", "turn", "role", "text")).select(
        F.col("tree_id").alias("conv_id"), formatted(F.col("segments")).alias("whole"), learnt_text(F.col("segments")).alias("learnt"))
    read = done.withColumn("turns", read_turns(F.col("whole")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.char_length("whole").cast("long").alias("formatted_chars"))
