"""Small helpers that the corpus operators share."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa

#: Scripts written without spaces: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = (
    "\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u2fdf\u3005-\u3007\u3021-\u3029\u3031-\u303b\u3041-\u30ff"
    "\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af"
)
_SIGN = re.compile(f"[{_UNSPACED}]")
_WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")


def words(text: str) -> list[str]:
    """The words of a text. Each sign of a script written without spaces is one."""
    return text.split() if text.isascii() or not _SIGN.search(text) else _WORD.findall(text)


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``rows`` rows, so that what a
    task holds as Python objects stays small when texts are long."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(frames: Iterable[pd.DataFrame], keys: list[str], rows: int = 200_000) -> Iterator[pd.DataFrame]:
    """Join frames that are sorted by ``keys`` into frames of about ``rows`` rows
    that never split a group, so that small groups are worked on together."""
    held, count = [], 0
    for frame in frames:
        held.append(frame)
        count += len(frame)
        if count >= rows:
            joined = pd.concat(held, ignore_index=True)
            last = (joined[keys] == joined[keys].iloc[-1]).all(axis=1).to_numpy()
            cut = int(last.argmax())
            if cut:
                yield joined.iloc[:cut]
            held, count = [joined.iloc[cut:]], len(joined) - cut
    if count:
        yield pd.concat(held, ignore_index=True)
