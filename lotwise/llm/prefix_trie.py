"""The trie of all conversations' beginnings, found block by block.

Most of what conversations share are long stretches: a system turn and some examples, or the whole
conversation. So conversations are first grouped by the digests of whole blocks of turns. Turns are
looked at one by one only for one member of each group, and merged only where groups part.

Nothing walks the trie up or down, however deep it is. What a node's subtree holds is a sum over the
node's members, because every node belongs to its smallest member, and a member owns an unbroken
stretch of nodes down to its own end.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.saved import saved
from lotwise.llm.turns import in_order, running

#: Turns in a block.
BLOCK = 4
#: What identifies a beginning: its number of turns, and two digests of them.
NODE = ["depth", "a", "b"]
#: Words are counted to tell what shared beginnings save.
WORD = r"[^\x20\x09-\x0D]+"


class Trie(NamedTuple):
    """``nodes``: one row per beginning. ``ends``: (conversation, depth, a, b), the node where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def renamed(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.withColumnsRenamed({name: f"{prefix}_{name}" for name in rows.columns})


def prefix_trie(turns: DataFrame, conversation: str, turn: str, role: str, text: str, conversations: DataFrame | None = None) -> Trie:
    """Every distinct beginning of the conversations, the empty one included, with what shares it.

    Columns of ``nodes``: depth, a, b (which identify the node), conversation (its smallest member), parent
    (the parent's smallest member; null at the root), n_members, n_children, n_leaves (nodes without
    children in its subtree, itself included), and saved_words: the words that its subtree's turns would
    not have to be read again for if every beginning were read once.

    Turns are ordered by ``turn`` (null first), then by role and text. A null role or text is empty. Rows
    without a conversation are left out. ``conversations`` has one column of ids; those without turns end at
    the root. Without any conversation there are no nodes.
    """
    rows = in_order(
        turns, conversation, turn, role, text,
        lambda role, text: {"first": F.xxhash64(F.lit(0), role, text), "second": F.xxhash64(F.lit(1), role, text), "words": F.regexp_count(text, F.lit(WORD))},
    )
    rows = running(rows, sums={"depth": F.lit(1), "words_so_far": F.col("words")})
    # A digest that knows its place can be combined in any order, so a long conversation is digested in parts.
    rows = rows.withColumns({"own_a": F.xxhash64("depth", "first"), "own_b": F.xxhash64("depth", "second")})
    rows = running(rows, xors={"a": F.col("own_a"), "b": F.col("own_b")}).withColumn("block", F.floor((F.col("depth") - 1) / BLOCK))
    paths = saved(rows.select("conversation", "block", *NODE, "own_a", "own_b", "words", "words_so_far"))

    last = paths.groupBy("conversation").agg(F.max(F.struct(*NODE, "words_so_far", "block")).alias("last")).select("conversation", "last.*")
    if conversations is not None:
        silent = conversations.toDF("conversation").dropna().distinct().join(last.select("conversation"), "conversation", "left_anti")
        zero = F.lit(0).cast("long")
        last = last.union(silent.select("conversation", *(zero.alias(name) for name in last.columns[1:])))
    ends = saved(last)

    # Groups of conversations that agree up to the end of a block, the last and shorter one included.
    whole = paths.where(F.col("depth") % BLOCK == 0).select("conversation", "block", *NODE)
    members = saved(whole.union(ends.where(F.col("depth") % BLOCK != 0).select("conversation", "block", *NODE)))
    sized = members.join(ends.select("conversation", F.col("words_so_far").alias("all_words")), "conversation")
    groups = sized.groupBy("block", *NODE).agg(
        F.min("conversation").alias("conversation"), F.count("*").alias("n_members"), F.sum("all_words").alias("all_words")
    )
    # One member of each group shows the turns inside the block.
    shown = paths.join(renamed(groups, "group"), (F.col("conversation") == F.col("group_conversation")) & (F.col("block") == F.col("group_block")))
    shown = saved(shown.where("depth <= group_depth"))
    # Where only one group goes on from the block before, its turns are nodes as they are; other groups' turns are merged.
    start = shown.where(F.col("depth") == F.col("block") * BLOCK + 1)
    start = start.select("block", F.col("a").bitwiseXOR(F.col("own_a")).alias("from_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("from_b"), *(f"group_{n}" for n in NODE))
    parting = start.groupBy("block", "from_a", "from_b").count().where("count > 1").drop("count")
    parting = start.join(parting, ["block", "from_a", "from_b"], "left_semi").select(*(f"group_{n}" for n in NODE))
    facts = [*NODE, "own_a", "own_b", "words", "words_so_far"]
    alone = shown.join(parting, [f"group_{n}" for n in NODE], "left_anti")
    alone = alone.select(*facts, F.col("group_conversation").alias("conversation"), F.col("group_n_members").alias("n_members"), F.col("group_all_words").alias("all_words"))
    merged = shown.join(parting, [f"group_{n}" for n in NODE], "left_semi").groupBy(*facts).agg(
        F.min("group_conversation").alias("conversation"), F.sum("group_n_members").alias("n_members"), F.sum("group_all_words").alias("all_words")
    )
    zero = F.lit(0).cast("long")
    root = ends.agg(F.min("conversation").alias("conversation"), F.count("*").alias("n_members"), F.sum("words_so_far").alias("all_words")).where("n_members > 0")
    nodes = alone.unionByName(merged).unionByName(root.select(*(zero.alias(name) for name in facts), *root.columns))
    above = [(F.col("depth") - 1).alias("parent_depth"), F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b")]
    nodes = saved(nodes.select("*", *above))

    children = nodes.groupBy(*(F.col(f"parent_{n}").alias(n) for n in NODE)).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", zero))
    parents = renamed(nodes.select(*NODE, "conversation"), "parent").withColumnRenamed("parent_conversation", "parent")
    nodes = saved(nodes.join(parents, [f"parent_{n}" for n in NODE], "left"))

    # What each conversation owns, summed over the members of every node in the same two steps.
    owned = nodes.groupBy("conversation").agg(F.sum("words").alias("owned_words"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    owned = saved(owned.join(ends.select("conversation", F.col("words_so_far").alias("own_path")), "conversation"))
    amounts = ["owned_words", "leaves"]
    by_group = members.join(owned, "conversation").groupBy(*(F.col(n).alias(f"group_{n}") for n in NODE)).agg(*(F.sum(x).alias(x) for x in amounts))
    by_node = shown.select(*NODE, *(f"group_{n}" for n in NODE)).join(by_group, [f"group_{n}" for n in NODE])
    by_node = by_node.groupBy(*NODE).agg(*(F.sum(x).alias(x) for x in amounts))
    whole_trie = owned.agg(*(F.sum(x).alias(x) for x in amounts)).select(*(zero.alias(n) for n in NODE), *amounts)
    nodes = nodes.join(by_node.union(whole_trie), NODE)
    own = owned.select("conversation", F.col("owned_words").alias("owner_words"), "own_path")
    before = F.col("words_so_far") - F.col("words")
    read = F.col("all_words") - F.col("n_members") * before
    distinct = F.col("owned_words") - F.col("owner_words") + F.col("own_path") - before
    nodes = nodes.join(own, "conversation").select(
        *NODE, "conversation", "parent", "n_members", "n_children", F.col("leaves").alias("n_leaves"), (read - distinct).alias("saved_words")
    )
    return Trie(nodes, ends.select("conversation", *NODE))
