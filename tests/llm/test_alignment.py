"""Token alignment against a plain version over whole texts, on rows made up here."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickwright.llm import alignment

COLUMNS = "doc_id long, text string, block string, part string, n_a string"


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts, paths):
    """n_a, n_b, groups, n_best, count_sum and digest of each text."""
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    alphabet = alignment.byte_level_alphabet()
    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append((0, 0, "", []))
            continue
        ends = {sum(map(len, a_bytes[: i + 1])): i for i in range(len(a))}
        links, groups, at, since = [], [], 0, (0, 0)
        for j, part in enumerate(b_bytes):
            at += len(part)
            if at in ends:
                links.append((a[ends[at]], b[j]))
                groups.append(",".join(map(str, a[since[0] : ends[at] + 1])) + "|" + ",".join(map(str, b[since[1] : j + 1])))
                since = ends[at] + 1, j + 1
        counts.update(links)
        found.append((len(a), len(b), sha256(";".join(groups).encode()).hexdigest(), links))
    highest = defaultdict(int)
    for (_, b), count in counts.items():
        highest[b] = max(highest[b], count)
    return [
        (n_a, n_b, len(links), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links), digest)
        for n_a, n_b, digest, links in found
    ]


def test_links_and_counts_equal_a_plain_version(spark, paths, monkeypatch):
    chosen = random.Random(1)
    signs = ["a", "the", " ", "  ", "\n", "\t", "\r\n", "é", "漢字", "🙂", "1", "23", "<s>", "</s>", "<|endoftext|>", "'s", " ", " ", "ing", ".", "\0"]
    texts = ["".join(chosen.choices(signs, k=chosen.randrange(30))) for _ in range(300)]
    texts += [None, "", " ", "\n", "one▁two", "x" * 5000, "word " * 3000, "same text", "same text", "﻿a", "é"]
    rows = [(i % 290 or None, t, "x", None, "y") for i, t in enumerate(texts)]
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    found = alignment.token_links(spark.createDataFrame(rows, COLUMNS).repartition(6), *paths).collect()
    want = Counter((i, *w) for (i, *_), w in zip(rows, plain(texts, paths), strict=True))
    assert Counter(
        (r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups_sha256"]) for r in found
    ) == want


def test_no_rows_give_no_rows(spark, paths):
    assert alignment.token_links(spark.createDataFrame([], COLUMNS), *paths).count() == 0
    nothing = alignment.token_links(spark.createDataFrame([(1, None, None, None, None)], COLUMNS), *paths).first()
    assert tuple(nothing) == (1, 0, 0, 0, 0, 0, 0, "")


def test_common_stretches_stay_known_when_rare_ones_are_forgotten(paths, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 80)
    aligner = alignment.Aligner(*paths)
    align, asked = aligner.aligned, []
    monkeypatch.setattr(aligner, "aligned", lambda text, *ids: asked.append(text) or align(text, *ids))
    for number in range(20):
        aligner.learn([" the", f" rare{number}"])
        assert aligner[" the"] == align(b" the", aligner.first.encode(" the").ids, aligner.second.encode("\n the")[2:])
    assert asked.count(b" the") == 1 and len(asked) == 21
