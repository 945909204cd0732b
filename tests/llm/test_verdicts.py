"""Benchmark passages, quality, toxicity and language on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from scriptscope.llm import decontamination, language, quality, toxicity
from tests.llm.conftest import prose


def test_benchmark_passages_with_replaced_words(spark, odd_docs, no_docs):
    item = prose(90, 30).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    rows = [
        (1, prose(91, 40) + " " + " ".join(item).upper() + ", " + prose(92, 10)),
        (2, prose(93, 7) + " " + " ".join(changed)),
        (3, prose(94, 500)),
        (4, " ".join(item[:8]) + " " + prose(95, 40)),
        (5, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id bigint, text string")
    got = decontamination.benchmark_overlaps(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.start, r.matched_words) for r in got} == {(1, 7, 40, 30), (2, 7, 7, 26)}
    assert decontamination.benchmark_overlaps(odd_docs, bench).count() == 0
    assert decontamination.benchmark_overlaps(no_docs, bench).count() == 0


def test_short_benchmark_passages_with_any_three_words_replaced(spark):
    # Documents made up for this test: each holds an edited copy of one item.
    items = {n: prose(600 + n, n).split() for n in (12, 14, 15, 20)}
    edits = [(15, gone) for gone in combinations(range(15), 3)]
    edits += [(20, (*gone, 15, 17, 19)) for gone in combinations(range(15), 3)]
    edits += [(12, ()), (14, (3, 9))]
    too_many = [(12, (5,)), (14, (0, 5, 9)), (15, (2, 6, 9, 12)), (20, (5, 8, 11, 14))]
    rows = []
    for i, (n, gone) in enumerate(edits + too_many):
        copy = " ".join("other" if k in gone else w for k, w in enumerate(items[n]))
        rows.append((i, f"{prose(2000 + i, i % 5)} {copy} {prose(4000 + i, i % 3)}"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs, bench).collect()}
    assert got == {(i, n) for i, (n, _) in enumerate(edits)}


def test_repeated_words_match_in_linear_time(spark):
    # One document and one item of a single word, repeated: every alignment is a match.
    docs = spark.createDataFrame([(1, "again " * 100_000), (2, prose(97, 50))], "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, "again " * 40)], "item_id bigint, text string")
    got = decontamination.benchmark_overlaps(docs, bench).collect()
    assert [(r.doc_id, r.item_id, r.start, r.matched_words) for r in got] == [(1, 1, 99_960, 40)]


def test_word_counts_equal_plain_ones(spark):
    r = random.Random(8)
    texts = ["".join(r.choices(["a", "b ", "c\n", " ", "d\t", "é$ ", "|", "\n\n", "\x0b", "a b c "], k=r.randint(0, 300))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in quality.word_counts(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [x for x in texts[row.doc_id].split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in texts[row.doc_id])
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))


def test_rare_languages_are_judged_together(spark):
    rows = [(i, prose(i, 120), f"lang {i % 20}", "s") for i in range(60)]
    rows.append((100, " ".join(f"{w}$$$" for w in prose(200, 120).split()), "a language of its own", None))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    got = quality.quality_verdicts(docs).collect()
    assert all(r.distance is not None for r in got)
    assert [r.doc_id for r in got if not r.kept] == [100]


def test_quality_rejects_junk_among_its_own_kind(spark, odd_docs, odd_rows, no_docs):
    rows = [(i, prose(i, 120), "aa", "s") for i in range(80)]
    rows.append((100, " ".join(f"{w}$$$" for w in prose(200, 120).split()), "aa", "s"))
    rows.append((101, "again and again " * 40, "aa", "s"))
    rows.append((102, "too short", "aa", "s"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    got = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    assert {i for i, r in got.items() if not r.kept} == {100, 101, 102}
    assert not got[100].base_failed and got[101].n_repeat_words == 120 and got[100].n_symbols == 360
    odd = quality.quality_verdicts(odd_docs).collect()
    assert len(odd) == len(odd_rows)
    assert {(r.n_words, r.kept) for r in odd if r.doc_id in (0, 1, 2)} == {(0, False)}
    assert quality.quality_verdicts(no_docs).count() == 0


def test_toxicity_catches_unseen_spellings_in_long_texts(odd_docs, no_docs):
    # "grumblok" is an insult invented for this test.
    texts = [prose(i, 150) + (" grumblok " + prose(i + 500, 50) if i % 2 else "") for i in range(120)]
    model = toxicity.train(texts, [i % 2 for i in range(120)], 0.1)
    assert model.score(prose(900, 300) + " you grumbloks " + prose(901, 300)) > 0.7
    assert max(model.score(prose(i, 300)) for i in range(902, 912)) < 0.7
    assert model.score(None) == model.score("12 !") == 0.1
    scores = [r.score for r in toxicity.score_toxicity(odd_docs, model).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    assert toxicity.train([], [], 0.0).score("any text") == 0.5


def test_language_network_learns_and_its_slopes_are_right(odd_docs, no_docs):
    params = {k: v.astype(float) for k, v in language.new_params(2, 3).items()}
    codes = np.frombuffer(b"abcabdac\xff", np.uint8).reshape(3, 3)
    read = codes.T != language.FILLER
    chosen = np.array([0, 1, 1])

    def loss():
        return -np.log(language.label_positions(codes, params)[:, range(3), chosen])[read].sum() / 9

    for name, slope in language.slopes_of(codes, chosen, params).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = params[name][at]
        params[name][at] = before + 0.01
        up = loss()
        params[name][at] = before - 0.01
        down = loss()
        params[name][at] = before
        assert abs((up - down) / 0.02 - slope[at]) < 1e-3
    model = language.train(["thing that when then"] * 3 + ["être même où déjà"] * 3, ["en"] * 3 + ["fr"] * 3, 60)
    assert model.predict(["that thing", "même où", None, "12 ²"]) == [
        ("en", model.predict(["that thing"])[0][1]), ("fr", model.predict(["même où"])[0][1]), ("und", 0.0), ("und", 0.0)
    ]
    assert language.identify_languages(odd_docs, model).where("lang_pred = 'und'").count() == 4
    assert language.identify_languages(no_docs, model).count() == 0


def test_language_labels_see_the_words_around_them_and_cover_long_texts():
    params = language.new_params(2)
    alone, within = (
        language.label_positions(np.frombuffer(raw, np.uint8)[None], params)[:, 0]
        for raw in (b"    word    ", b"one word two")
    )
    assert np.abs(alone[4:8] - within[4:8]).max() > 1e-4
    # The languages are made up for this test: one is written with a to m, the other with n to z.
    texts = [prose(i, 60).translate({c: c - 13 for c in range(ord("n"), ord("z") + 1)}) for i in range(8)]
    other = [t.translate({c: c + 13 for c in range(ord("a"), ord("m") + 1)}) for t in texts]
    model = language.train(texts + other, ["first"] * 8 + ["second"] * 8, 80)
    for few, many in ((0, 3), (3, 0), (1, 8)):
        text = " ".join(texts[:few] + other[:many])
        best, score = model.predict([None, text, "1" * 1000])[1]
        share = sum(map(str.isalpha, " ".join(texts[:few]))) / sum(map(str.isalpha, text))
        assert best == ("first" if few > many else "second")
        assert abs(score - max(share, 1 - share)) < 0.05


def test_language_windows_label_every_byte_once():
    for size in (0, 1, 31, 32, 33, 56, 57, 500):
        data = bytes(i % 251 for i in range(size))
        cut = language.cut_windows(data, 32, 4)
        inner = [row[4 if i else 0 : 28 if i < len(cut) - 1 else 32] for i, row in enumerate(cut)]
        assert np.concatenate(inner).tobytes().rstrip(b"\xff") == data
