"""Multi-party dialogues from every participant's point of view.

For each participant, the dialogue is rendered with that speaker as the
assistant and all others as named users; only the assistant's turns are to be
learned. System turns stay what they are and belong to no participant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ranking import global_position


def _header(turn: Column) -> Column:
    name = F.when(turn["role"] == "user", F.concat(F.lit(" name="), turn["name"])).otherwise("")
    return F.concat(F.lit("<|"), turn["role"], name, F.lit("|>\n"))


def _spans(turns: Column) -> Column:
    """Start and end, in characters of the rendered text, of what the assistant says."""
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_header(turn))
        end = start + F.length(turn["content"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(turn["learn"], F.concat(state["spans"], own)).otherwise(
            state["spans"]).alias("spans"))

    return F.aggregate(turns, zero, add, lambda s: s["spans"])


def perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                 text_col: str = "text", system: str = "system", part_turns: int = 256) -> DataFrame:
    """One row for each conversation, participant and part: ``speaker``, ``part``, ``turns`` (role, name, content,
    learn), ``text`` (the rendered dialogue) and ``learn_spans`` (what to learn, as character ranges of ``text``).

    A conversation of more than ``part_turns`` turns is rendered in several parts, so that no task holds a long one whole.
    Turns with the same number are ordered by speaker and text; repeated rows are repeated turns. A null speaker is
    called ``unknown``, a null text is empty, and rows with a null conversation id are one conversation. A conversation
    with system turns only has no participant and gives no row.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown")).alias("who"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("content"))
    placed = global_position(rows, [F.col(c) for c in ("conv", "turn", "who", "content")])
    speakers = placed.where(F.col("who") != system).groupBy("conv", "who").agg(F.lit(1)).select(F.col("conv").alias("c"), F.col("who").alias("speaker"))
    begins = placed.groupBy("conv").agg(F.min("position").alias("begin")).withColumnRenamed("conv", "b")
    placed = (placed.join(begins, F.col("conv").eqNullSafe(F.col("b")))
              .withColumn("part", F.floor((F.col("position") - F.col("begin")) / part_turns).cast("int")))
    seen = placed.join(speakers, F.col("conv").eqNullSafe(F.col("c")))
    learn = F.col("who") == F.col("speaker")
    role = F.when(learn, "assistant").when(F.col("who") == system, "system").otherwise("user")
    views = seen.groupBy("conv", "speaker", "part").agg(F.sort_array(F.collect_list(F.struct(
        "position", role.alias("role"), F.col("who").alias("name"), "content", learn.alias("learn")))).alias("turns"))
    views = views.withColumn("turns", F.transform("turns", lambda t: t.dropFields("position")))
    text = F.array_join(F.transform("turns", lambda t: F.concat(_header(t), t["content"], F.lit("\n"))), "")
    return views.select(F.col("conv").alias(conv_col), "speaker", "part", "turns", text.alias("text"), _spans(F.col("turns")).alias("learn_spans"))
