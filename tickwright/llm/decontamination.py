"""Find benchmark items inside documents, allowing for edits.

An item with at most e edits, cut into e + 1 pieces, keeps one piece whole. One
automaton finds the pieces of all items in a single pass over a text, and the
place around a hit is verified by edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.edits import best_match
from tickwright.llm.text import in_slices, words

#: Characters of item text held by a task at a time.
BLOCK_CHARS = 4_000_000


def normal(text: str | None) -> str:
    """Lower case, runs of white space turned into one space."""
    return " ".join((text or "").lower().split())


class ItemSearch:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[str], error_rate: float):
        self.items, self.pieces = items, ahocorasick.Automaton()
        self.errors = [int(len(text) * error_rate) for text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, text in enumerate(items):
            count = self.errors[number] + 1
            cuts = [len(text) * i // count for i in range(count + 1)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(text[start:end], []).append((number, end))
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        if places:
            self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int, int]]:
        """By item number, (distance, start, end) of its closest place in ``text``."""
        starts: dict[int, set[int]] = {}
        for end, places in self.pieces.iter(text) if len(self.pieces) else ():
            for number, offset in places:
                starts.setdefault(number, set()).add(end + 1 - offset)
        found = {}
        for number, places in starts.items():
            item, errors = self.items[number], self.errors[number]
            seen = None
            for place in sorted(places):
                if seen is not None and place <= seen + errors:
                    continue  # the window of the last place covers this one
                seen = place
                low = max(0, place - errors)
                window = text[low : place + len(item) + 2 * errors]
                missed, end = best_match(item, window)
                if missed <= errors and (number not in found or missed < found[number][0]):
                    back = best_match(item[::-1], window[:end][::-1])[1]
                    found[number] = (missed, low + end - back, low + end)
        return found


def contaminated(
    documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, min_words: int = 5
) -> DataFrame:
    """(doc_id, item_id, distance, start, end): every item of ``benchmark``
    (item_id, text) found in a row of ``documents`` (doc_id, text) with at most
    ``error_rate`` of its length in edits, at its closest place.

    Texts are compared in lower case with single spaces, and start and end count
    characters of that form. Items of fewer than ``min_words`` words are in any
    text and are left out, null and empty ones with them; each sign of a script
    written without spaces is a word. Null and empty documents hold no item. Repeated rows and items each give their rows. Items
    are taken in blocks of about BLOCK_CHARS characters, one pass over the
    documents for each.
    """
    kinds = dict(documents.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, distance int, start long, end long"

    def over_block(block: int) -> DataFrame:
        rows = (
            benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
            .where("text is not null")
            .select("item_id", "text")
            .toArrow()
            .combine_chunks()
        )
        items = [normal(t) for t in rows.column(1).to_pylist()]
        long = [i for i, item in enumerate(items) if len(words(item)) >= max(1, min_words)]
        items, ids = [items[i] for i in long], rows.column(0).take(pa.array(long, pa.int64()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(items, error_rate)
            for batch in in_slices(batches):
                found = [
                    (row, number, *place)
                    for row, text in enumerate(batch.column(1).to_pylist())
                    for number, place in search.find(normal(text)).items()
                ]
                if found:
                    row, number, missed, start, end = map(list, zip(*found))
                    yield pa.record_batch(
                        [
                            batch.column(0).take(pa.array(row)),
                            ids.take(pa.array(number)).combine_chunks(),
                            pa.array(missed, pa.int32()),
                            pa.array(start, pa.int64()),
                            pa.array(end, pa.int64()),
                        ],
                        names=["doc_id", "item_id", "distance", "start", "end"],
                    )

        return documents.select("doc_id", "text").mapInArrow(run, schema)

    found = over_block(0)
    for block in range(1, blocks):
        found = found.union(over_block(block))
    return found


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold an item of ``benchmark``. A document
    without doc_id can't be named by the search and stays."""
    found = contaminated(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti")
