"""Document fingerprints from closed syncmers.

A text is a sequence of tokens, and K of them in a row are a k-mer. A k-mer is kept
if the smallest hash among its tokens is the first or the last. That depends on the
k-mer alone, so the same passage keeps the same k-mers wherever it stands: anchors
by which texts are compared and passages located.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.sequence import previous_in_order

#: Tokens of a k-mer. Two of K k-mers are kept on average.
K = 5

#: Scripts written without spaces: each sign is a token, as are up to 64 other
#: characters between white space.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_TOKEN = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]{{1,64}}"


def token_hashes(text: Column) -> Column:
    """32-bit hashes of the tokens of a text, in order. Where white space alone
    parts the tokens, the text is simply split."""
    spaced = F.filter(F.split(text, r"\s+"), lambda t: t != "")
    cut = F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))
    return F.transform(
        F.when(text.rlike(rf"[{_UNSPACED}]|\S{{65}}"), cut).otherwise(spaced), lambda t: F.hash(t)
    )


def anchors(hashes: Column) -> Column:
    """The kept k-mers of an array of token hashes, as structs of a hash and the
    position of its first token, in text order. Fewer tokens than K are one k-mer,
    and no tokens have none."""

    def at(i: Column, offset: int) -> Column:
        return F.get(hashes, i + offset)

    def closed(i: Column) -> Column:
        inner = F.least(*[at(i, j) for j in range(1, K - 1)])
        return (at(i, 0) <= inner) | (at(i, K - 1) < inner)

    kept = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(hashes) - K), closed),
        lambda i: F.struct(F.hash(*[at(i, j) for j in range(K)]).alias("hash"), i.alias("position")),
    )
    whole = F.array(F.struct(F.hash(hashes).alias("hash"), F.lit(0).alias("position")))
    return F.when(F.size(hashes) >= K, kept).when(F.size(hashes) > 0, whole).otherwise(F.slice(whole, 1, 0))


def likeness(a: Column, b: Column) -> Column:
    """Share of the different anchor hashes of two texts that both have, from 0 to 1.
    Two texts without anchors are alike."""
    a, b = F.array_distinct(a), F.array_distinct(b)
    return F.coalesce(F.try_divide(2.0 * F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)), F.lit(1.0))


def fingerprint(text: Column) -> Column:
    """Anchor hashes of a text in order, as an array. The array around the token
    hashes makes Spark compute them once, not for every k-mer."""
    return F.get(
        F.transform(F.array(token_hashes(text)), lambda h: F.transform(anchors(h), lambda a: a["hash"])), 0
    )


def with_next_text(documents: DataFrame, together: int = 256) -> DataFrame:
    """(doc_id, text, next_text) with the text of the next document by doc_id, and of
    the first after the last; null texts are empty.

    Documents travel once, in runs of neighbouring ids. Only the first text of each
    run is sent to the run before it. Rows without doc_id come before the others.
    """
    run = F.floor(F.coalesce("doc_id", F.lit(-1)) / together)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), run.alias("run"))
    firsts = rows.groupBy("run").agg(F.min_by(F.struct("text"), F.struct("doc_id", "text")).alias("first"))
    order = previous_in_order(rows.select("run").distinct(), [], "run", ["run"], chunk_size=1 << 16)
    last = rows.agg(F.max("run")).first()[0]
    after = order.withColumn("prev_run", F.coalesce("prev_run", F.lit(last)))
    following = firsts.join(after, "run").select(F.col("prev_run").alias("run"), "first.text")
    inside = Window.partitionBy("run").orderBy("doc_id", "text")
    return (
        rows.withColumn("inner_next", F.lead("text").over(inside))
        .join(following.withColumnRenamed("text", "outer_next"), "run", "left")
        .select("doc_id", "text", F.coalesce("inner_next", "outer_next").alias("next_text"))
    )
