"""Training examples from conversations, one for the point of view of every speaker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"


def rotate_perspectives(conversations: DataFrame, turns_per_part: int = 500) -> DataFrame:
    """Each conversation rendered once for every participant, who takes the assistant's place.

    Returns conv_id, perspective (the speaker), part, n_messages, text and loss_spans: start and end (in characters) of
    what the assistant says, the only text to learn from. Other speakers are users with a name; system messages stay.
    Long conversations come in parts of `turns_per_part` turn numbers; joined in order they give the whole dialogue.

    Rows: conv_id, turn, role (the speaker), text. Repeated rows count once; ties in turn are ordered by role and text.
    Messages without a turn come first. A NULL role is a user without a perspective of their own, a NULL text is empty,
    and rows without a conv_id are left out. Markers inside a text are broken up. Other columns are ignored.
    """
    messages = (conversations.select("conv_id", F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"), F.col("role").cast("string"),
                                     F.replace(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit("<|"), F.lit("< |")).alias("said"))
                .where("conv_id is not null").distinct())
    speakers = messages.where(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("perspective")).distinct()
    own = F.col("role").eqNullSafe(F.col("perspective"))
    head = (F.when(own, F.lit("assistant")).when(F.col("role") == SYSTEM, F.lit(SYSTEM))
            .otherwise(F.concat(F.lit("user name="), F.coalesce("role", F.lit("unknown")))))
    shown = messages.join(speakers, "conv_id").select(
        "conv_id", "perspective", F.floor(F.greatest("turn", F.lit(0)) / turns_per_part).alias("part"),
        F.struct("turn", "role", "said", own.alias("own"), F.concat(F.lit(START), head, F.lit("\n")).alias("head")).alias("m"))
    parts = shown.groupBy("conv_id", "perspective", "part").agg(F.sort_array(F.collect_list("m")).alias("m"))
    # every message ends where the one before it ended plus its own length
    ends = F.aggregate("m", F.array(F.lit(0)), lambda a, m: F.concat(a, F.array(
        F.element_at(a, -1) + F.length(m.head) + F.length(m.said) + len(END))))
    spans = F.filter(F.transform("m", lambda m, i: F.struct((F.get("ends", i) + F.length(m.head)).alias("start"),
                                                            (F.get("ends", i + 1) - F.lit(1)).alias("end"), m.own.alias("own"))), lambda s: s.own)
    return parts.withColumn("ends", ends).select(
        "conv_id", "perspective", "part", F.size("m").alias("n_messages"),
        F.array_join(F.transform("m", lambda m: F.concat(m.head, m.said, F.lit(END))), "").alias("text"),
        F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"))).alias("loss_spans"))
