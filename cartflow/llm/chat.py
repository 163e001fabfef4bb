"""Chat training examples from dialogues, one for each participant's point of view.

For every participant the dialogue is rendered anew: what that speaker says is the assistant's, all
others are users under their own names. A mask marks the assistant's words, which a model is trained
to say. Everything is joined and added up in Spark, so a dialogue may be longer than a task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(
    turns: DataFrame, dialogue: str, turn: str, speaker: str, text: str, narrator: str = "system"
) -> DataFrame:
    """One row for each turn and point of view: (dialogue, assistant, position, role, content, start, stop, trained).

    The ``content`` of a point of view's rows, joined in order of ``position``, is the rendered dialogue;
    ``start`` and ``stop`` are the turn's place in it in characters. ``trained`` holds the (start, stop)
    within ``content`` of the words to learn with the mark that ends them, and is null for other turns.
    The ``narrator`` sets the scene: it keeps its role and has no point of view of its own.

    A null text is an empty turn. Turns without a speaker are a user's without a name. Turns without a
    number come first. Turns with the same number follow in the order of speaker and text, and rows that
    repeat a whole turn count once. Marks of the format within a text are broken up by a space, so
    that no text can end its turn. Dialogues without any speaker but the narrator give no rows.
    """
    marks = lambda c: F.replace(F.replace(c, F.lit(OPEN), F.lit("<| im_start|>")), F.lit(CLOSE), F.lit("<| im_end|>"))
    rows = turns.select(
        F.col(dialogue).alias("dialogue"),
        F.col(turn).alias("turn"),
        F.col(speaker).cast("string").alias("speaker"),
        marks(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("text"),
    ).distinct()
    views = rows.filter(
        F.col("speaker").isNotNull() & (F.col("speaker") != narrator)
    ).select("dialogue", F.col("speaker").alias("assistant")).distinct()
    seen = rows.join(views.withColumnRenamed("dialogue", "of"), F.col("dialogue").eqNullSafe(F.col("of"))).drop("of")

    own = F.coalesce(F.col("speaker") == F.col("assistant"), F.lit(False))
    role = F.when(own, "assistant").when(F.col("speaker") == narrator, narrator).otherwise("user")
    name = F.when(
        (role == "user") & F.col("speaker").isNotNull(),
        F.concat(F.lit(" name="), marks(F.regexp_replace("speaker", r"\s+", "_"))),
    ).otherwise("")
    head = F.concat(F.lit(OPEN), role, name, F.lit("\n"))
    content = F.concat(head, "text", F.lit(CLOSE + "\n"))
    learnt = F.struct(F.length(head).alias("start"), (F.length(content) - 1).alias("stop"))

    order = Window.partitionBy("dialogue", "assistant").orderBy("turn", "speaker", "text")
    so_far = F.sum(F.length("content").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = seen.select("*", role.alias("role"), content.alias("content"), F.when(own, learnt).alias("trained"))
    placed = placed.withColumn("position", F.row_number().over(order) - 1).withColumn("stop", so_far)
    start = (F.col("stop") - F.length("content")).alias("start")
    return placed.select("dialogue", "assistant", "position", "role", "content", start, "stop", "trained")
