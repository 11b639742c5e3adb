"""Personal data against plain patterns and on held-out lines. All people, addresses
and numbers are made up for the test."""

from __future__ import annotations

import itertools
import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tickwright.llm import personal_data as found_by

COLUMNS = "doc_id long, text string, n_email string, spans string"
HELD_OUT = """
write to ({email:bob@x.example.org}), or call {phone:(303) 555-0187} now
born 1987-05-03 in the city
pay {card:4716108999716531} now
und {card:4716 1089 9971 6532} war falsch
der 12. Mai 2020
ruf {phone:030 5550 7788} an
{email:max [at] web [dot] example}
from {ip:192.0.2.44} and {ip:198.51.100.3} it came
la 3.5. de
{phone:+44 20 7946 0000}
tel {phone:555-0111}.
1,2,3,4
it cost 25 euros and 50 cents
300 400 500
at 17:45:12 on 2026-02-03T12:00:05Z
id 8f14e45fceea167a5a36dedd4bea2543 was
chapter 7, page 212
""".strip().splitlines()


@pytest.fixture(scope="module")
def tagger():
    return found_by.learn(found_by.labelled(found_by.EXAMPLES))


def plain_spans(text):
    """The rules as plain patterns."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [(m.start(), 1, m.end())] if max(map(int, m[0].split("."))) <= 255 else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()][::-1]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))
        found += [(m.start(), 2, m.end())] if 12 <= len(digits) <= 19 and total % 10 == 0 else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [(m.start(), 3, m.end())] if 9 <= sum(map(str.isdigit, m[0])) <= 15 else []
    return sorted(found)


def test_rules_equal_plain_patterns():
    chosen = random.Random(1)
    for signs in ("ab.@- ", "019. ", "0123456789 -", "+019() .-", "a1@.+-_ é\n"):
        for _ in range(3000):
            text = "".join(chosen.choices(signs, k=chosen.randrange(40)))
            assert found_by.rule_spans(text) == plain_spans(text), text


def test_rules_take_linear_time_on_long_texts():
    for text in ("a" * 1_000_000, "1" * 1_000_000, "1." * 500_000, "+1" * 500_000, "a@" * 500_000, "0" * 9000 + "1.1.1.1"):
        found_by.rule_spans(text)


def test_held_out_lines_are_labelled_right(tagger):
    table = found_by.labelled(HELD_OUT)
    right = [labels == got.tolist() for (_, labels), got in zip(table, tagger.labels([words for words, _ in table]), strict=True)]
    assert sum(right) >= len(right) - 1


def test_the_best_labels_equal_trying_all(tagger):
    words = ["call", "+1", "555-0143", "2001"]
    scores = [
        tagger.scores[tagger.place(w), 0] + tagger.scores[tagger.place(a), 1] + tagger.scores[tagger.place(b), 2]
        for a, w, b in zip(["", *words], words, [*words[1:], ""])
    ]

    def score(labels):
        return sum(s[i] for s, i in zip(scores, labels)) + sum(tagger.moves[a, b] for a, b in itertools.pairwise(labels))

    best = max(itertools.product(range(found_by.LABELS), repeat=len(words)), key=score)
    # Other lines beside it, shorter and longer ones, change nothing.
    got = tagger.labels([[], words, ["a"], ["b"] * 9])
    assert tuple(got[1]) == best and [len(g) for g in got] == [0, 4, 1, 9]


def test_documents_get_all_spans(spark):
    texts = [
        "Ask ana@mail.example.com or\n(202) 555-0143.", None, "", "no data here", "4111111111111112", "4111111111111111", "é 192.0.2.1",
        "word " * 50_000 + "+1 (202) 555-0143",
    ]
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[6], None, None)]
    found = found_by.personal_data(spark.createDataFrame(rows, COLUMNS)).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert len(found) == len(rows) and len([r for r in found if r["doc_id"] == 0]) == 2
    assert by_id[0]["spans"] == "email:4:24,phone:28:42" and by_id[0]["n_email"] == 1 and by_id[0]["n_phone"] == 0
    assert by_id[0]["base_sha256"] == sha256(b"email:4:24").hexdigest()
    assert [by_id[i]["spans"] for i in (1, 2, 3)] == [""] * 3
    assert [by_id[i]["spans"] for i in (4, 5, 6, None)] == ["card:0:16", "card:0:16", "ip:2:11", "ip:2:11"]
    assert [by_id[i]["n_card"] for i in (4, 5)] == [0, 1] and by_id[7]["spans"] == "phone:250000:250017"
    assert found_by.personal_data(spark.createDataFrame([], COLUMNS)).count() == 0


def test_overlaps_are_found():
    spans = [(0, 1, 5), (6, 1, 9), (12, 0, 20), (30, 2, 31)]
    assert found_by.overlaps(spans, [(4, 0, 5), (9, 0, 12), (10, 0, 40)]) == [True, False, True, True]
    assert np.all(found_by.labelled(["a {ip:1.1.1.1 b}. c"])[0][1] == np.array([0, 3, 4, 0]))
