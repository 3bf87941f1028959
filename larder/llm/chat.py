"""Chat formatting: collapse cumulative snapshots of conversations and render what is left.

Chat services often log the whole conversation after every exchange, so each
log entry is a prefix of the next. A rolling hash over a conversation's turns
gives each prefix a key; conversations whose key equals a proper prefix of
another one are dropped, and so are all but one of equal conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.session import stored
from larder.sources.tables import read_table

#: Turn numbers rendered into one row; longer conversations come in several parts.
TURNS_PER_PART = 256


def _turn_hash() -> Column:
    return F.xxhash64("turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def _part() -> Column:
    return F.floor(F.coalesce("turn", F.lit(0)) / TURNS_PER_PART).cast("bigint")


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, rolling, last_turn`` for every prefix of every conversation, and whether it is ``whole``.

    The rolling hash is the sum of the hashes of the numbered turns, so it is
    computed within parts first and carried from part to part: not even a
    conversation that holds most of the log has to fit into one task.
    """
    marks = turns.select("conv_id", "turn", _part().alias("part"), _turn_hash().alias("turn_hash")).distinct()
    value = F.col("turn_hash").cast("decimal(38,0)")
    totals = marks.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    conversation = Window.partitionBy("conv_id")
    earlier = conversation.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                            F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"),
                            (F.max("part").over(conversation) == F.col("part")).alias("last_part"))
    within = Window.partitionBy("conv_id", "part").orderBy("turn", "turn_hash")
    return (marks.select("conv_id", "part", F.col("turn_hash").alias("last_turn"),
                         F.row_number().over(within).alias("n"),
                         F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("sum"),
                         F.lead("turn_hash").over(within).isNull().alias("part_end"))
            .join(carried, ["conv_id", "part"])
            .select("conv_id", (F.col("n") + F.col("n_before")).alias("n_turns"),
                    (F.col("sum") + F.col("before")).alias("rolling"), "last_turn",
                    (F.col("part_end") & F.col("last_part")).alias("whole")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_copies`` of the conversations that no longer one begins with; the first of equal ones."""
    key = ["n_turns", "rolling", "last_turn"]
    prefixes = stored(turn_prefixes(turns), "turn-prefixes")
    conversations = prefixes.filter("whole").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    continued = prefixes.filter("not whole").select(*key).distinct()
    return conversations.join(continued, key, "left_anti").select("conv_id", "n_turns", "n_copies")


def render_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, part, text``: the turns in order, each between start and end marks with its role."""
    message = F.struct("turn", _turn_hash().alias("turn_hash"), "role", "text")
    return (turns.groupBy("conv_id", _part().alias("part")).agg(F.array_sort(F.collect_set(message)).alias("messages"))
            .select("conv_id", "part", F.array_join(F.transform("messages", lambda m: F.concat(
                F.lit("<|im_start|>"), F.coalesce(m["role"], F.lit("unknown")), F.lit("\n"),
                F.coalesce(m["text"], F.lit("")), F.lit("<|im_end|>\n"))), "").alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of ``conv_id, turn, role, text``.

    One row per part of up to 256 turn numbers: ``conv_id, part, n_turns,
    n_copies, text``, where ``n_turns`` and ``n_copies`` describe the whole conversation.
    Repeated rows count once; different messages with one turn number are
    ordered by a hash. A null role is written as "unknown" and a null text as
    empty. Rows without a conv_id belong to no conversation and are left out.
    """
    turns = turns.select("conv_id", "turn", "role", "text").filter("conv_id is not null")
    return (render_turns(turns).join(maximal_conversations(turns), "conv_id")
            .select("conv_id", "part", "n_turns", "n_copies", "text"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maximal conversations of the whole log as training text."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
