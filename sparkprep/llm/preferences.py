"""Preference pairs for training: one shared prompt, two masked completions.

Chosen and rejected conversations come as rows of turns.  The turns that both have before they first
differ are the prompt and are rendered once; the rest becomes the chosen and the rejected completion.
The output keeps one row per rendered turn, so a conversation of any length needs no large row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """Rendered turns of every pair of conversations with the same id.

    Columns: pair_id, part ("prompt", "chosen" or "rejected"), turn, role, rendered, loss_from.  A part's
    text is its rendered turns joined in order of turn, role and text.  loss_from is the 0-based character
    from which a turn counts for the loss, null where it does not: only turns of ``trained_role`` in the
    completions do, and their header does not.

    Exact repeats of a turn count once.  Null texts are empty and null roles are "user".  A conversation on
    one side only is all completion; equal conversations are all prompt.  Rows without id or turn number
    are no turns.  Template marks inside a text are defused.  Empty tables give an empty result.
    """
    def turns(df: DataFrame, side: int) -> DataFrame:
        return df.select(F.col(id_col).alias("pair_id"), F.col(turn_col).alias("turn"),
                         F.coalesce(role_col, F.lit("user")).alias("role"),
                         F.coalesce(text_col, F.lit("")).alias("text"), F.lit(side).alias("side")) \
                 .where("pair_id is not null and turn is not null")

    place = F.struct("turn", "role", "text")
    both = (turns(chosen, 1).unionByName(turns(rejected, 2)).groupBy("pair_id", "turn", "role", "text")
            .agg(F.bit_or("side").alias("sides")))
    split = both.where("sides < 3").groupBy("pair_id").agg(F.min(place).alias("split"))
    part = F.when(F.col("split").isNull() | (place < F.col("split")), F.array(F.lit("prompt"))).otherwise(
        F.filter(F.array(F.when(F.col("sides") != 2, "chosen"), F.when(F.col("sides") != 1, "rejected")),
                 lambda x: x.isNotNull()))
    head = F.concat(F.lit(TURN_START), "role", F.lit("\n"))
    safe = F.regexp_replace("text", r"<\|(im_start|im_end)\|>", "< |$1| >")
    return (both.join(split, "pair_id", "left").withColumn("part", F.explode(part))
                .select("pair_id", "part", "turn", "role",
                        F.concat(head, safe, F.lit(TURN_END + "\n")).alias("rendered"),
                        F.when((F.col("part") != "prompt") & (F.col("role") == trained_role), F.length(head))
                         .alias("loss_from")))
