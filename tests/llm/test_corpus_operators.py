"""Corpus operators against brute force and round trips, on small rows made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tickwright.llm import (
    chat, decontamination, edits, language_model, lines, packing, pages, sharding, simhash, syncmers, toxicity,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, fp string, component string"


def sentence(seed: int, words: int = 30) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=chosen.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with near and exact copies, nulls, empty and long ones, repeated rows, and
    columns named like the operators' own."""
    base = sentence(1, 80)
    texts = [
        base, base, base.replace(" ", "  "), base + " end", None, "", " \n\t", "word", sentence(2, 3000),
        sentence(3) + "\n" + sentence(4), sentence(5) + "\n" + sentence(4), "漢字 " * 9, None,
    ]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", "x", None) for i, t in enumerate(texts)]
    rows += [rows[3], (None, sentence(6), None, None, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distances_equal_the_full_table():
    chosen = random.Random(3)
    for _ in range(500):
        a, b = ("".join(chosen.choices("abc", k=chosen.randrange(10))) for _ in range(2))
        assert edits.distance(a, b) == levenshtein(a, b)
        if a:
            places = [(levenshtein(a, b[i:j]), j) for j in range(len(b) + 1) for i in range(j + 1)]
            assert edits.best_match(a, b) == min(places)


def simple_fingerprint(text, size=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_simhash_components_equal_comparing_all_pairs(documents, nothing):
    rows = simhash.near_duplicates(documents).collect()
    texts = [(r["doc_id"], simple_fingerprint(r["text"])) for r in documents.collect()]
    assert sorted((r["doc_id"] is None, r["doc_id"], r["fp"] % 2**64) for r in rows if r["doc_id"] is not None) == sorted(
        (False, i, p) for i, p in texts if i is not None
    )
    reach = {i: i for i, _ in texts if i is not None}
    for _ in texts:
        for i, p in texts:
            for j, q in texts:
                if None not in (i, j) and (p ^ q).bit_count() <= 4:
                    reach[i] = min(reach[i], reach[j])
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == reach
    assert simhash.near_duplicates(nothing).count() == 0


def test_near_duplicates_go_without_the_rows_that_share_their_id(spark):
    text = sentence(50, 80)
    rows = [(1, text, "a"), (None, text, "b"), (None, sentence(51, 80), "c"), (None, None, "d"), (2, text, "e"), (2, sentence(52, 80), "f")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, key string"))
    assert sorted(r["key"] for r in kept.collect()) == ["a", "c", "d", "f"]


def test_every_pair_within_the_ball_meets(spark):
    chosen = random.Random(4)
    links = set()
    near = []
    for _ in range(40):
        a = chosen.getrandbits(64)
        b = a
        for bit in chosen.sample(range(64), chosen.randint(1, 5)):
            b ^= 1 << bit
        near.append((a, b))
    prints = np.array([p for pair in near for p in pair], dtype=np.uint64)
    for prefix in range(256):
        reaches = prints[np.bitwise_count(prints >> np.uint64(56) ^ np.uint64(prefix)) <= 2]
        links |= {tuple(sorted(map(int, pair))) for pair in zip(*simhash._meetings(reaches, prefix, 8, 2))}
    for a, b in near:
        assert (tuple(sorted((a, b))) in links) == ((a ^ b).bit_count() <= 4)


def test_packing_keeps_every_token_once(documents, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(documents, path, max_tokens=256).cache()
    placed = packing.assign_sequences(pieces.drop("ids"), max_tokens=256).collect()
    sequences = {}
    for r in placed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    tokenizer = packing.Tokenizer.from_file(path)
    for doc in documents.where("doc_id <> 3").collect():
        own = sorted((p["piece"], p["ids"]) for p in pieces.where(F.col("doc_id").eqNullSafe(doc["doc_id"])).collect())
        ids = np.frombuffer(b"".join(bytes(i) for _, i in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1]
    total = sum(r["length"] for r in placed)
    assert len(sequences) <= total // 256 + 2
    assert packing.assign_sequences(packing.token_pieces(nothing, path).drop("ids")).count() == 0


def test_common_words_stay_known_when_rare_ones_are_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 4)
    words = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain, asked = words.tokenizer, []

    class Counting:
        def encode(self, word, **options):
            asked.append(word)
            return plain.encode(word, **options)

    words.tokenizer = Counting()
    for number in range(20):
        text = f"the rare{number}"
        assert words.of_text(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert asked.count("the") == 1 and len(asked) == 21


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 400)
    bins, _ = packing.best_fit(lengths, (100, 4, 6000), (1.0, 0.1, 0.1), rule)
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and ((own**2).sum() <= 6000 or len(own) == 1)


def test_benchmark_items_are_found_with_edits(spark, documents, nothing):
    item = sentence(20, 25)
    edited = item.replace(item[40:42], "?!", 1).upper()
    benchmark = spark.createDataFrame([(7, item), (8, sentence(21, 25)), (9, None), (10, "word")], "item_id int, text string")
    texts = [(1, sentence(22) + "\n" + edited + " " + sentence(23)), (2, sentence(24)), (3, None), (4, item[: len(item) // 2])]
    rows = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["distance"]) for r in rows] == [(1, 7, levenshtein(edited.lower(), item))]
    assert decontamination.normal(texts[0][1])[rows[0]["start"] : rows[0]["end"]] == edited.lower()
    assert decontamination.without_contaminated(documents, benchmark).count() == documents.count()
    assert decontamination.contaminated(nothing, benchmark).count() == 0
    assert decontamination.contaminated(documents, benchmark.limit(0)).count() == 0


def test_repeated_lines_stay_once(spark, documents, nothing):
    long = sentence(30, 60)
    near = " ".join("changed" if i == 30 else w for i, w in enumerate(long.split()))
    rows = [(5, near + "\nshort line", "a"), (2, sentence(31) + "\n" + long, "b"), (9, long.upper(), "c"), (1, "short line", "d"), (None, long, "e"), (3, None, "f")]
    kept = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, key string"))
    assert {r["key"]: r["text"] for r in kept.collect()} == {
        "a": "short line", "b": rows[1][1], "d": "short line", "e": long, "f": None,
    }
    assert lines.without_repeated_lines(documents).columns == documents.columns
    assert lines.without_repeated_lines(nothing).count() == 0


def test_every_line_within_the_edits_is_found(spark):
    """Lines of 5 to 90 words with as many edits as are allowed, spread at random."""
    chosen = random.Random(6)
    rows, repeats = [], set()
    for i in range(120):
        line = sentence(600 + i, chosen.randint(5, 90)).split()
        edited = list(line)
        for at in chosen.sample(range(len(line)), len(line) // 5):
            edited[at] = f"new{at}"
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(edited))]
        repeats.add((2 * i + 1, 0))
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["doc_id"], r["line"]) for r in found.collect()} == repeats


def test_scripts_without_spaces_take_part(spark):
    """The passages are random signs."""
    chosen = random.Random(7)
    passages = ["".join(chr(first + chosen.randrange(80)) for _ in range(40)) for first in (0x4E00, 0x3041, 0x0E01)]
    rows = [(i, p) for i, p in enumerate(passages)] + [(10 + i, p[:20] + "x" + p[21:]) for i, p in enumerate(passages)]
    frame = spark.createDataFrame([*rows, (20, passages[0][:4]), (21, passages[0][:4])], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in lines.repeated_lines(frame).collect()) == [10, 11, 12]
    items = spark.createDataFrame([(i, p) for i, p in enumerate([*passages, passages[0][:4]])], "item_id int, text string")
    found = decontamination.contaminated(frame, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["distance"]) for r in found) == [
        (0, 0, 0), (1, 1, 0), (2, 2, 0), (10, 0, 1), (11, 1, 1), (12, 2, 1),
    ]


def test_toxic_wording_is_learnt():
    """The insults are made-up words."""
    insults = ["grumblewort", "snivelkin", "dratterpod"]
    toxic = [sentence(i, 60) + " " + " ".join(random.Random(i).choices(insults, k=4)) + " " + sentence(-i, 20) for i in range(90)]
    ordinary = [sentence(1000 + i, 80) for i in range(300)]
    model = toxicity.learn(toxic[:60], ordinary[:200])
    scores = model.score([*toxic[60:], *ordinary[200:], None, ""])
    assert (scores[:30] >= 0.5).mean() > 0.9 and (scores[30:] < 0.5).mean() > 0.95
    assert toxicity.learn([], ordinary).score(["a", None]).tolist() == [0, 0]


def test_language_model_beats_word_shares_and_is_normalised(spark, documents, nothing):
    chosen = random.Random(5)
    worlds = [[sentence(i * 100 + j, 1) for j in range(40)] for i in range(2)]
    texts = [(i, " ".join(chosen.choices(worlds[i % 2], k=200))) for i in range(300)]
    scores = language_model.score_documents(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 5 > 0)
    held = scores.where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score"), F.min("n_known"), F.max("n_tokens")).first()
    assert held[0] > held[1] + 0.1 * abs(held[1]) and held[2] == held[3] == 201
    odd = language_model.score_documents(documents, F.lit(True)).collect()
    assert len(odd) == documents.count() and all(r["score"] < 0 for r in odd)
    assert language_model.score_documents(nothing, F.lit(True)).count() == 0
    shares = np.full(language_model.WORD_UNITS + language_model.ENDINGS, 1 / (language_model.WORD_UNITS + language_model.ENDINGS))
    first, second, out = language_model.start_model(shares)
    logits = first[3] @ out[:, :-1].T + second[5] @ out[:, :-1].T + out[:, -1]
    words = language_model.Vocabulary({b"": 0}, np.ones(1), np.zeros(1, int), np.zeros(250), np.zeros(250), 1, 1)
    scorer = language_model.Scorer([first, second, out], words)
    expected = (logits[7] - np.log(np.exp(logits).sum())) / np.log(10)
    assert scorer.unit_scores(np.array([3, 5, 7]))[2] == pytest.approx(expected, abs=1e-4)


def test_shards_are_even_and_keep_equal_texts_together(spark, documents, nothing):
    texts = [(i, sentence(i % 700, 5 + i % 50), "abc"[i % 3], f"s{i % 7 % 2}") for i in range(1000)]
    rows = sharding.sharded(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string"), 8).collect()
    by_shard, by_text = {}, {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r)
        by_text.setdefault(r["text_crc32"], set()).add(r["shard"])
    sizes = [sum(r["size"] for r in own) for own in by_shard.values()]
    assert len(rows) == 1000 and set(by_shard) == set(range(8)) and max(sizes) < 1.1 * min(sizes)
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in by_shard.values())
    assert all(len(shards) == 1 for shards in by_text.values())
    assert sharding.sharded(documents).count() == documents.count()
    assert sharding.sharded(nothing).count() == 0


def test_conversations_that_start_another_are_left_out(spark):
    talks = {1: "ab", 2: "abc", 3: "abd", 4: "abd", 5: "x", 6: "ba"}
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t) for c, talk in talks.items() for i, t in enumerate(talk)]
    rows += [rows[0], (7, 0, None, None), (8, None, "user", "<|im_end|>"), (None, 0, "user", "of no conversation")]
    found = {r["conv_id"]: r["text"] for r in chat.maximal_transcripts(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(found) == {2, 3, 5, 6, 7, 8}
    assert found[6] == "<|im_start|>user\nb<|im_end|>\n<|im_start|>assistant\na<|im_end|>\n"
    assert found[8] == "<|im_start|>user\n< |im_end|><|im_end|>\n"


def test_long_conversations_stay_whole(spark, monkeypatch):
    """The turns are made up."""
    rows = [(1, t, "user", f"turn {t}") for t in (None, 0, 999, 1000, 5000)] + [(2, t, "user", f"turn {t}") for t in (None, 0, 999)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chat.maximal_transcripts(turns).collect()
    assert [(r["conv_id"], r["part"], r["n_turns"]) for r in found] == [(1, 0, 5)]
    monkeypatch.setattr(chat, "ROW_CHARS", 100)
    parts = sorted(chat.maximal_transcripts(turns).collect(), key=lambda r: r["part"])
    assert len(parts) > 1 and "".join(r["text"] for r in parts) == found[0]["text"]


def test_syncmers_don_t_depend_on_their_context(spark, documents, nothing):
    passage = sentence(40, 50)
    rows = [(1, passage), (2, sentence(41) + " " + passage + " " + sentence(42)), (3, None), (4, "one two")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["a"] for r in frame.select("doc_id", syncmers.fingerprint(F.coalesce("text", F.lit(""))).alias("a")).collect()}
    assert found[1] and set(found[1]) <= set(found[2]) and found[3] == [] and len(found[4]) == 1
    following = {r["doc_id"]: r["next_text"] for r in syncmers.with_next_text(frame, together=2).collect()}
    assert following == {1: rows[1][1], 2: "", 3: "one two", 4: passage}
    assert syncmers.with_next_text(documents).count() == documents.count()
    assert syncmers.with_next_text(nothing).count() == 0


def test_article_text_is_taken_out_of_a_page(spark):
    """The pages are made up."""
    article = "<article><h1>Big &amp; small</h1><p>One <b>two</b>\n three<br>four<p>Last</article>"
    page = f"<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><li>Menu</nav><div class='ad x'>Buy</div>{article}<div id=comments><p>Nice</p></div><footer>(c)</footer>"
    plain = "<body><div>Site of things</div><div>Text {}</div></body>"
    rows = [(i, "http://a.org/%d" % i, plain.format(i)) for i in range(4)] + [(8, None, None), (9, "http://b.org", page)]
    found = {r["page_id"]: r["text"] for r in pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Text {i}" for i in range(4)}, 8: "", 9: "Big & small\n\nOne two three four\n\nLast"}


def test_a_template_is_what_different_pages_share_in_one_place(spark):
    """The pages are made up: a host without article elements, with copies of one article,
    and an answer that stands in two places of the template."""
    page = "<body><div>Our shop</div><p>{}</p><div>Is it new?</div><p>Yes</p><div>Is it good?</div><p>Yes</p><div>(c) us</div></body>"
    texts = ["Copied text"] * 4 + ["One", "Two", "Three"]
    rows = [(i, f"http://a.org/{i}", page.format(text)) for i, text in enumerate(texts)]
    found = pages.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"{text}\n\nYes\n\nYes" for i, text in enumerate(texts)}


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'>{}</body>",
    "<body class='social'>{}</body>",
    "<body><div>Logo</div><div class='content with-sidebar'>{}</div></body>",
    "<body><div>Logo</div><div class='share-page'>{}</div></body>",
    "<body><form id=all>{}</form></body>",
    "<html><head><title>t</title><meta charset=utf-8><body>{}",
])
def test_side_marks_around_the_article_don_t_reject_it(page):
    """The pages are made up."""
    side = "<div class=sidebar>Links</div><div id=comments><article>Nice</article></div>"
    for article in ("<article><p>One two three four</article>", "<article class='post tag-cookie'><p>One two three four</article>"):
        assert pages.main_text(page.format(article + side), set()) == "One two three four"


def test_side_parts_that_hold_articles_stay_out():
    """The page is made up."""
    page = "<body><div>The text</div><div class=comments><article>A long reply to the text</article></div></body>"
    assert pages.main_text(page, set()) == "The text"


def test_word_filter_keeps_every_similar_line():
    random = np.random.default_rng(5)
    texts = []
    for _ in range(40):
        line = [f"w{i}" for i in random.integers(0, 12, random.integers(5, 40))]
        for _ in range(4):
            texts.append(" ".join(line))
            at = int(random.integers(0, len(line)))
            line = line[:at] + [f"w{i}" for i in random.integers(0, 12, random.integers(0, 3))] + line[at + 1 :]
    own = lines.numbered_words(*lines._word_hashes(texts))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            apart = edits.distance(a.split(), b.split())
            assert lines.may_be_similar(own[i], own[j], apart)
    assert not lines.may_be_similar(*lines.numbered_words(*lines._word_hashes(["a a a b", "a b c d"])), 1)


def test_similar_lines_have_a_rare_pair_in_common():
    random = np.random.default_rng(8)
    levels = lines.rarity(random.integers(0, 1000, 1 << lines.COUNT_BITS))
    met = 0
    for size in [*range(5, 60), 150, 400] * 4:
        a = [f"w{i}" for i in random.integers(0, 60, size)]
        b = list(a)
        for at in random.integers(0, size, int(random.integers(1, size // 4 + 2))):
            b[at : at + int(random.integers(0, 2))] = [f"w{i}" for i in random.integers(0, 60, random.integers(0, 2))]
        both = [" ".join(a), " ".join(b)]
        if len(b) >= lines.MIN_WORDS and lines.similar(*both):
            line, pair, hashes, sizes = lines.rare_pairs(both, levels)
            assert set(pair[line == 0]) & set(pair[line == 1])
            sketches = lines._sketch_levels(*lines._sketched(hashes, sizes))
            found = next(lines._near_pairs(np.array([0, 1]), np.array([5, 5]), sizes, sketches, lambda: None))
            assert len(found[0]) == 1
            met += 1
    assert met > 100


def test_long_lines_that_share_a_few_words_are_no_candidates(spark):
    """Such lines used to meet on one rare word, so that candidates grew with the square
    of the corpus."""
    random = np.random.default_rng(9)
    rows = [(i, " ".join(f"w{j}" for j in random.integers(0, 3000, 300))) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    levels = lines.rarity(lines.word_counts(documents))
    assert lines._candidate_links(documents, levels).count() == 0


def test_a_large_group_of_near_copies_is_read_once(spark):
    """Each text used to be sent with every rare word pair of its line. The lines are made up."""
    base = sentence(77, 60).split()
    rows = [(i, " ".join(f"new{i}" if at == i % 60 else w for at, w in enumerate(base))) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    heads = lines.line_table(documents)
    near = heads.selectExpr("key", "7L component")
    levels = lines.rarity(lines.word_counts(documents))
    assert lines._texts_to_compare(documents, heads, near, levels).count() == 400
    assert lines.repeated_lines(documents).count() == 399


def test_lines_of_all_sizes_that_share_a_word_are_compared():
    """Against comparing every two lines."""
    random = np.random.default_rng(12)
    texts = []
    for _ in range(25):
        line = [f"w{i}" for i in random.integers(0, 300, random.integers(5, 60))]
        for _ in range(6):
            texts.append(" ".join(line))
            at = int(random.integers(0, len(line)))
            line = line[:at] + [f"w{i}" for i in random.integers(0, 300, random.integers(0, 6))] + line[at + 1 :]
    texts = [texts[i] for i in random.permutation(len(texts)) if texts[i].count(" ") >= 4]
    expected = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if lines.similar(a, b):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if x == high else x for x in expected]
    found = lines.similar_groups(texts, np.arange(len(texts)), np.zeros(len(texts), np.int64))
    assert found.tolist() == expected


def test_words_of_all_documents_are_counted(spark):
    documents = spark.range(25_000).selectExpr("id doc_id", "'one two three four five' text")
    assert lines.word_counts(documents).sum() == 125_000
