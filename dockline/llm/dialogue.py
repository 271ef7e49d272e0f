"""Render dialogues from the view of each participant, in Spark's own functions.

A dialogue between several speakers gives one training text per speaker: that speaker's turns
become the assistant's, all others become users that carry their names, and only the
assistant's words are marked for training.

Turns begin with marks such as ``<|assistant|>`` and end with ``<|end|>``. What looks like a mark inside a
text or a name gets a backslash after its first character, so that nobody can speak for others; leaving
one backslash out there gives the original back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns of the text before that each further text of a split dialogue repeats as context.
BEFORE = 16


def _escaped(text: Column) -> Column:
    """``<|`` and ``|>`` with a backslash inside, in addition to any that are there."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def _context(said: DataFrame, parts: DataFrame, system: str) -> DataFrame:
    """(conv_id, part, context): what each further text of a split dialogue repeats from before."""
    numbered = parts.where("part >= 0")
    order = Window.partitionBy("conv_id").orderBy("part")
    blocks = numbered.select("conv_id", "part").withColumn("last", F.lag("part").over(order)).where("last IS NOT NULL")
    recent = numbered.select("conv_id", F.col("part").alias("last"), F.slice(
        "said", F.greatest(F.lit(1), F.size("said") - BEFORE + 1), F.lit(BEFORE)).alias("recent"))
    rules = (said.where((F.col("speaker") == system) & (F.col("turn") >= 0))
             .select("conv_id", F.col("part").alias("since"), F.struct("turn", "speaker", "text").alias("rule"))
             .join(blocks, "conv_id").where("since < part").groupBy("conv_id", "part").agg(F.collect_list("rule").alias("rules")))
    return (blocks.join(recent, ["conv_id", "last"]).join(rules, ["conv_id", "part"], "left")
               .select("conv_id", "part", F.sort_array(F.array_union("recent", F.coalesce("rules", F.slice("recent", 1, 0)))).alias("context")))


def rotate_perspectives(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", system: str = "system", turns_per_text: int | None = None) -> DataFrame:
    """(conv_id, speaker, part, rendered, trained, n_turns) for every participant and dialogue.

    ``trained`` lists the [start, end) character ranges of ``rendered`` that the speaker said,
    each with its end mark. Turns of ``system`` stay instructions and have no view of their own.
    A dialogue is one text, part 0, with all its ``n_turns`` turns. If ``turns_per_text`` is given, a text
    holds that many turn numbers at most. Before them it repeats all earlier system turns and the last 16
    turns of the text before, as context that is not trained, and every speaker has all texts of the
    dialogue, also where they say nothing; rows without a turn number are then rendered apart (part below 0),
    while they come first in a whole dialogue. Rows repeated in full count once; several rows with
    one turn number follow each other by speaker and text. A null speaker is called "unknown", a null text is
    empty, and rows without a conversation are left out. Dialogues with system turns only give no text.
    """
    unnumbered = -1 - F.pmod(F.xxhash64("speaker", "text"), F.lit(1024))
    part = F.coalesce(F.floor(F.col("turn") / turns_per_text), unnumbered) if turns_per_text else F.lit(0).cast("long")
    said = (turns.where(F.col(conv_id).isNotNull())
            .select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                    F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"), _escaped(F.coalesce(F.col(text), F.lit(""))).alias("text"))
            .distinct().withColumn("part", part))
    parts = said.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("said"))
    speakers = said.where(F.col("speaker") != system).select("conv_id", "speaker").distinct()
    views = parts.join(speakers, "conv_id").withColumn("context", F.slice("said", 1, 0))
    if turns_per_text:
        views = views.drop("context").join(_context(said, parts, system), ["conv_id", "part"], "left").withColumn(
            "context", F.coalesce("context", F.slice("said", 1, 0)))
    me = F.col("speaker")
    head = lambda t: F.when(t.speaker == me, "<|assistant|>\n").when(t.speaker == system, "<|system|>\n").otherwise(
        F.concat(F.lit("<|user name="), _escaped(t.speaker), F.lit("|>\n")))
    piece = lambda t, own: F.struct(head(t).alias("head"), F.concat(t.text, F.lit("<|end|>")).alias("body"), own.alias("own"))
    pieces = F.concat(F.transform("context", lambda t: piece(t, F.lit(False))), F.transform("said", lambda t: piece(t, t.speaker == me)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    end = lambda a, p: a.at + F.length(p.head) + F.length(p.body)
    spans = F.aggregate("pieces", start, lambda a, p: F.struct(
        (end(a, p) + 1).alias("at"),
        F.when(p.own, F.array_append(a.spans, F.struct((a.at + F.length(p.head)).alias("start"), end(a, p).alias("end"))))
        .otherwise(a.spans).alias("spans")))
    return (views.withColumn("pieces", pieces)
            .select("conv_id", "speaker", "part",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p.head, p.body)), "\n").alias("rendered"),
                    spans["spans"].alias("trained"), F.size("said").alias("n_turns")))
