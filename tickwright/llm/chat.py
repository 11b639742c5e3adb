"""Chat transcripts for training, from logs that save a conversation after each turn.

Such logs hold every conversation many times, as prefixes of its last state. A
rolling hash over the turns names each prefix; a conversation whose hash is a
proper prefix of another one is left out before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers whose hashes are summed up together.
PART_TURNS = 1000
#: A transcript of more characters than this goes on in another row.
ROW_CHARS = 1 << 24
#: Characters that a turn has beside its text, about.
MARK_CHARS = 32


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``part``, the row of the
    transcript that it belongs in, ``place`` (from 1), two hashes of all turns up to
    this one, and ``turns``, the conversation's count.

    A turn's hash holds its place, so their exclusive or depends on the order. A
    conversation is summed up in sections of PART_TURNS, so a long one isn't sorted in
    one task."""
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    turns = turns.withColumn("section", F.floor(F.coalesce("turn", F.lit(-1)) / PART_TURNS))
    chars = F.coalesce(F.char_length("text"), F.lit(0)) + MARK_CHARS
    sizes = turns.groupBy("conv_id", "section").agg(F.count("*").alias("n"), F.sum(chars).alias("chars"))
    parts = Window.partitionBy("conv_id").orderBy("section")
    earlier = parts.rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "conv_id", "section", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
        F.floor(F.coalesce(F.sum("chars").over(earlier), F.lit(0)) / ROW_CHARS).alias("part"),
        F.sum("n").over(Window.partitionBy("conv_id")).alias("turns"),
    )
    within = Window.partitionBy("conv_id", "section").orderBy("turn", "role", "text")
    placed = (
        turns.withColumn("own", F.row_number().over(within))
        .join(starts, ["conv_id", "section"])
        .withColumn("place", F.col("start") + F.col("own"))
    )
    content = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashes = {"hash_a": F.xxhash64("place", *content), "hash_b": F.xxhash64(*content, "place")}
    so_far = Window.partitionBy("conv_id", "section").orderBy("place")
    placed = placed.select("*", *[F.bit_xor(h).over(so_far).alias(f"in_{n}") for n, h in hashes.items()])
    ends = placed.groupBy("conv_id", "section").agg(*[F.max_by(f"in_{n}", "place").alias(n) for n in hashes])
    carried = ends.select(
        "conv_id", "section", *[F.coalesce(F.bit_xor(n).over(earlier), F.lit(0)).alias(f"to_{n}") for n in hashes]
    )
    return placed.join(carried, ["conv_id", "section"]).select(
        "conv_id", "turn", "role", "text", "part", "place", "turns",
        *[F.col(f"in_{n}").bitwiseXOR(F.col(f"to_{n}")).alias(n) for n in hashes],
    )


def _turn_text() -> Column:
    """A turn between marks. Marks inside a text are broken by a space, so that it
    can't pretend to be another turn."""
    role, text = (F.replace(F.coalesce(c, F.lit(d)), F.lit("<|"), F.lit("< |")) for c, d in (("role", "user"), ("text", "")))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def maximal_transcripts(turns: DataFrame) -> DataFrame:
    """(conv_id, part, n_turns, text): the rendered conversations of ``turns`` that are
    no prefix of a longer one.

    Of equal conversations, the smallest conv_id stays. Turns follow their number,
    then role and text; exact repeats count once and a null number comes first. A
    null role is a user, a null text is empty. A conversation is one row with
    ``part`` 0. Only one of over ROW_CHARS characters, too long for a single value, goes on
    in rows of higher ``part``. Turns without conv_id belong to no known conversation
    and are left out.
    """
    known = prefix_hashes(turns)
    name = ["place", "hash_a", "hash_b"]
    whole = known.where("place = turns").groupBy(*name).agg(F.min("conv_id").alias("conv_id"))
    inner = known.where("place < turns").select(*name).distinct()
    kept = whole.join(inner, name, "left_anti").select("conv_id")
    return (
        known.join(kept, "conv_id")
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("place", _turn_text().alias("t")))), lambda x: x["t"]), ""
            ).alias("text"),
        )
    )
