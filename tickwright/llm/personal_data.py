"""Find email and IP addresses, card and phone numbers in texts.

Rules find what is written as it should be. A linear-chain conditional random field
adds what they miss: card numbers with a wrong digit, phone numbers without a
country, addresses that avoid the @ sign. It reads a line as a row of words, each
known by its shape and that of its neighbours, and learns from a small labelled
table. The best labels of many lines are found together with Viterbi's algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwright.llm.personal_examples import EXAMPLES
from tickwright.llm.text import in_slices

KINDS = ("email", "ip", "card", "phone")
#: No personal data, then the first word and the further words of each kind.
LABELS = 1 + 2 * len(KINDS)
#: Signs of the words that a Python worker remembers the scores of, each word counting as
#: 50 more. That is about 100 MB.
REMEMBERED = 20_000_000

LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, place in KINDS, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_SIGNS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = at = domain.end() if domain else at + 1
        if domain:
            yield start, 0, at


def rule_spans(text: str) -> list[Span]:
    """What the rules find, by start and then kind. Each kind is searched by itself,
    from the left; a find that has a wrong number in it is dropped whole."""
    found = list(_emails(text))
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


# -- words ---------------------------------------------------------------------

#: A line without any of these holds nothing that the model could find.
SIGNS = re.compile(r"[0-9@]|[(\[{] ?at ?[)\]}]")
OUTER = ".,;:!?\"'<>|*#$%&=~`_"
RUN = re.compile(r"[0-9]+|[^\W\d_]+")
#: Up to so many digits in a row are told apart one by one, above it by these steps.
DIGIT_STEPS = (4, 7, 11, 19)


def _digits(count: int) -> str:
    return str(count) if count <= DIGIT_STEPS[0] else f"<{next((s for s in DIGIT_STEPS if count <= s), 'more')}"


def features(word: str) -> list[str]:
    """What the model knows of a word."""
    if not word:
        return ["edge"]
    core = word.strip(OUTER)
    shape = RUN.sub(lambda m: _digits(len(m[0])) if m[0][0].isdecimal() else "a", core)
    digits = sum(map(str.isdecimal, core))
    found = ["any", f"shape {shape}", f"digits {_digits(digits)}", f"signs {''.join(sorted(set(re.sub(r'\w', '', core))))}"]
    if core.isalpha():
        found.append("letters")
    if re.search(r"[^\W\d_]", core) and digits:
        found.append("mixed")
    if core.lower().strip("()[]{}") in ("at", "dot"):
        found.append("spelt sign")
    return found


class Tagger:
    """Labels the words of lines. ``weights`` has a row for each feature: its score for
    every label of the word itself, of the word after and of the word before it."""

    def __init__(self, names: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.names, self.weights, self.moves = names, weights, moves
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.zeros((1024, 3, LABELS))
        self.size = 0

    def place(self, word: str) -> int:
        """Row of ``scores`` that holds the word's."""
        at = self.places.get(word)
        if at is None:
            at = self.places[word] = len(self.places)
            self.size += len(word) + 50
            if at == len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            known = [self.names[f] for f in features(word) if f in self.names]
            self.scores[at] = self.weights[known].sum(axis=0)
        return at

    def labels(self, lines: list[list[str]]) -> list[np.ndarray]:
        """The best labels of each line's words."""
        if self.size > REMEMBERED:
            self.forget()
        order = sorted(range(len(lines)), key=lambda i: -len(lines[i]))
        sizes = np.array([len(lines[i]) for i in order], np.int64)
        places = np.fromiter((self.place(w) for i in order for w in ("", *lines[i], "")), np.int64)
        starts = np.cumsum(sizes + 2) - sizes - 1  # the words have an edge on both sides
        scores = self.scores[places, 0]
        scores[1:] += self.scores[places[:-1], 1]
        scores[:-1] += self.scores[places[1:], 2]
        going = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")  # lines with a word there
        best, came = scores[starts[sizes > 0]], []
        for step, count in enumerate(going[1:], 1):
            ways = best[:count, :, None] + self.moves
            came.append(ways.argmax(axis=1).astype(np.uint8))
            best[:count] = ways.max(axis=1) + scores[starts[:count] + step]
        found = np.zeros(len(places), np.uint8)
        label = best.argmax(axis=1)
        for step in range(len(going) - 1, -1, -1):
            count = going[step]
            found[starts[:count] + step] = label[:count]
            if step:
                label[:count] = came[step - 1][np.arange(count), label[:count]]
        result = [found[:0]] * len(lines)
        for i, start, size in zip(order, starts, sizes, strict=True):
            result[i] = found[start : start + size]
        return result

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Personal data in each text, by start."""
        lines, where = [], []
        for number, text in enumerate(texts):
            start = 0
            for line in text.split("\n") if SIGNS.search(text) else ():
                if SIGNS.search(line):
                    lines.append(line.split())
                    where.append((number, start, line))
                start += len(line) + 1
        found: list[list[Span]] = [[] for _ in texts]
        for (number, start, line), labels in zip(where, self.labels(lines), strict=True):
            if labels.any():
                found[number] += [(start + a, kind, start + b) for a, kind, b in _joined(line, labels.tolist())]
        return found


def _joined(line: str, labels: list[int]) -> Iterator[Span]:
    """The spans that the labels of a line's words make, without signs around them."""
    open_span, spans = None, []
    for word, label in zip(re.finditer(r"\S+", line), labels, strict=True):
        kind = (label - 1) // 2 if label else None
        if open_span and kind == open_span[1] and label % 2 == 0:
            open_span[2] = word.end()
        else:
            open_span = [word.start(), kind, word.end()] if label else None
            spans += [open_span] if label else []
    for start, kind, end in spans:
        words = line[start:end]
        inner = words.strip(OUTER + "()[]{}") if kind < 2 else words.strip(OUTER + "[]{}-/")
        if kind == 3 and inner.endswith(")") or kind == 2:
            inner = inner.strip("()")
        if inner:
            start += words.index(inner)
            yield start, kind, start + len(inner)


# -- learning ------------------------------------------------------------------

MARK = re.compile(r"\{(%s):([^{}]*)\}" % "|".join(KINDS))


def labelled(lines: Iterable[str]) -> list[tuple[list[str], list[int]]]:
    """Words and labels of lines that mark personal data as ``{kind:words}``."""
    table = []
    for line in lines:
        text, spans, end = "", [], 0
        for m in MARK.finditer(line):
            text += line[end : m.start()]
            spans.append((len(text), KINDS.index(m[1]), len(text) + len(m[2])))
            text, end = text + m[2], m.end()
        words = list(re.finditer(r"\S+", text + line[end:]))
        labels = [0] * len(words)
        for start, kind, stop in spans:
            inside = [i for i, w in enumerate(words) if w.start() < stop and w.end() > start]
            for i in inside:
                labels[i] = 1 + 2 * kind + (i > inside[0])
        table.append(([w[0] for w in words], labels))
    return table


def learn(table: Iterable[tuple[list[str], list[int]]], rounds: int = 300, decay: float = 0.02) -> Tagger:
    """A tagger that makes the labels of ``table`` (words and labels of each line) likely.

    Adam on the penalised likelihood of all lines at once."""
    table = [(words, labels) for words, labels in table if words]
    names = {f: i for i, f in enumerate(sorted({f for words, _ in table for w in ("", *words) for f in features(w)}))}
    length, count = max(len(words) for words, _ in table), len(table)
    there = np.zeros((count, length), bool)
    truth = np.zeros((count, length), np.int64)
    known = np.zeros((count, length, 3, len(names)), np.float32)
    for i, (words, labels) in enumerate(table):
        there[i, : len(words)], truth[i, : len(words)] = True, labels
        rows = [[names[f] for f in features(w)] for w in ("", *words, "")]
        for j in range(len(words)):
            for side, k in enumerate((j + 1, j, j + 2)):
                known[i, j, side, rows[k]] = 1
    flat = known[there].reshape(-1, 3 * len(names))
    target = np.eye(LABELS)[truth]
    pairs = np.einsum("ija,ijb->ab", target[:, :-1] * there[:, 1:, None], target[:, 1:] * there[:, 1:, None])
    values = [np.zeros((3 * len(names), LABELS)), np.zeros((LABELS, LABELS))]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, rounds + 1):
        scores = np.zeros((count, length, LABELS))
        scores[there] = flat @ values[0]
        moves = values[1]
        ahead, after = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for j in range(1, length):
            ahead[:, j] = scores[:, j] + np.logaddexp.reduce(ahead[:, j - 1, :, None] + moves, axis=1)
        for j in range(length - 2, -1, -1):
            ways = np.logaddexp.reduce(moves + (scores[:, j + 1] + after[:, j + 1])[:, None], axis=2)
            after[:, j] = np.where(there[:, j + 1, None], ways, 0)
        total = np.logaddexp.reduce(ahead[:, 0] + after[:, 0], axis=1)[:, None]
        shares = np.exp(ahead + after - total[:, None])
        both = ahead[:, :-1, :, None] + moves + (scores + after)[:, 1:, None] - total[:, None, None]
        slopes = [
            flat.T @ (target - shares)[there] - decay * values[0],
            pairs - np.exp(both[there[:, 1:]]).sum(axis=0) - decay * values[1],
        ]
        for value, mean, square, slope in zip(values, means, squares, slopes, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Tagger(names, values[0].reshape(3, len(names), LABELS).transpose(1, 0, 2), values[1])


# -- documents -----------------------------------------------------------------


def as_text(spans: Iterable[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Personal data in every row of ``documents`` (doc_id, text): doc_id, n_email, n_ip,
    n_card and n_phone (finds of the rules), base_sha256 (of these finds, written as in
    spans) and spans (all finds as ``kind:start:end``, joined by commas, by start and
    then kind; places count signs of the text and the end is the place after the last one).

    A find of the model that overlaps one of the rules is left out. A null text is
    empty, and a text without personal data has no spans. Rows that repeat or have no
    doc_id count like any other. ``tagger`` is learnt from EXAMPLES unless given.
    """
    shared = tagger or learn(labelled(EXAMPLES))
    kind = dict(documents.dtypes)["doc_id"]
    counts = [f"n_{k}" for k in KINDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            rows = []
            for text, more in zip(texts, shared.spans(texts), strict=True):
                rules = rule_spans(text)
                if more:
                    more = [m for m, taken in zip(more, overlaps(more, rules), strict=True) if not taken]
                own = [k for _, k, _ in rules]
                base = as_text(rules)
                rows.append(
                    [*map(own.count, range(len(KINDS))), sha256(base.encode()).hexdigest(),
                     as_text(sorted(rules + more)) if more else base]
                )
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.record_batch([batch.column(0), *columns], names=["doc_id", *counts, "base_sha256", "spans"])

    schema = ", ".join([f"doc_id {kind}", *[f"{c} long" for c in counts], "base_sha256 string", "spans string"])
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def overlaps(spans: list[Span], others: list[Span]) -> list[bool]:
    """Whether each span shares a sign with one of ``others``. Both are sorted by start."""
    result, at, reach = [], 0, 0
    for start, _, end in spans:
        while at < len(others) and others[at][0] < end:
            reach = max(reach, others[at][2])
            at += 1
        result.append(reach > start)
    return result
