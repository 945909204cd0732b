"""Repeated lines, similar texts and repeated strings against brute force on small rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np

from scriptscope.llm import components, line_dedup, near_duplicates, substring_dedup
from scriptscope.llm.corpus import broadcast_if_small
from scriptscope.llm.components import connected_components
from scriptscope.llm.suffix_merge import common_prefix, front_code, front_decode, merge_runs
from tests.llm.conftest import prose

STRIP = " \t\n\x0b\x0c\r"
FIRST = -(2**63)


def _key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(STRIP))


def test_shared_lines_stay_in_the_largest_document(odd_docs, odd_rows):
    found = defaultdict(set)
    for doc_id, text, *_ in odd_rows:
        for line in (text or "").split("\n"):
            found[_key(line)].add(FIRST if doc_id is None else doc_id)
    expected = []
    for doc_id, text, *_ in odd_rows:
        lines = (text or "").split("\n")
        own = FIRST if doc_id is None else doc_id
        kept = [
            x
            for x in lines
            if len(_key(x)) < 40 or len(found[_key(x)]) < 5 or max(found[_key(x)]) == own
        ]
        expected.append((str(doc_id), len(lines), len(lines) - len(kept), "\n".join(kept)))
    result = line_dedup.drop_shared_lines(odd_docs)
    got = [(str(r.doc_id), r.n_lines, r.n_dropped, r.text or "") for r in result.collect()]
    assert sorted(got) == sorted(expected)
    assert sum(x[2] for x in expected) == 5
    assert set(result.columns) == {*odd_docs.columns, "n_lines", "n_dropped"}


def test_few_changed_documents_do_not_move_the_texts_of_all(spark, odd_docs):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = line_dedup.drop_shared_lines(odd_docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_similar_texts_share_a_class(odd_docs, odd_rows):
    got = defaultdict(set)
    for r in near_duplicates.near_duplicate_classes(odd_docs).collect():
        got[r.doc_id].add((r.class_id, r.n_links, r.n_copies))
    # 5 and 6 are copies (5 twice), 7 differs in a word, the null id has one word more.
    assert got[5] == got[6] == {(FIRST, 2, 3)}
    assert got[7] == got[None] == {(FIRST, 2, 1)}
    assert got[0] == {(0, 0, 1)} and got[8] == {(8, 0, 1)}


def test_blocks_of_a_large_group_find_the_same_links(spark, monkeypatch):
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words[:50], f"x{i}", *words[50:]])) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 3)
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 11)}


def _linked_pairs(texts):
    """Brute force: ids of text pairs whose shingle sets have a similarity of at least 0.8."""
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)})
    for i, one in enumerate(sets):
        for j in range(i):
            if len(one & sets[j]) >= 0.8 * len(one | sets[j]):
                yield j, i


def test_links_equal_all_pairs(spark):
    r, texts = random.Random(3), []
    for group in range(30):
        base = prose(500 + group, 150).split()
        for _ in range(r.randint(1, 8)):
            words = base.copy()
            for place in r.sample(range(150), r.randint(0, 5)):
                words[place] = f"x{r.random()}"
            texts.append(" ".join(words))
    texts = list(dict.fromkeys(texts))
    links, same = [0] * len(texts), list(range(len(texts)))
    for i, j in _linked_pairs(texts):
        links[i] += 1
        links[j] += 1
        one, other = sorted((same[i], same[j]))
        same = [one if x == other else x for x in same]
    assert max(links) > 3 and len(set(same)) > 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: (same[i], links[i]) for i in range(len(texts))}


def test_weak_likeness_does_not_chain_texts(spark):
    # Each text shares half of its words with the next one, so none of them are near duplicates.
    words = prose(9, 60 * 61).split()
    texts = [" ".join(words[60 * i : 60 * i + 120]) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    signatures = near_duplicates._signatures(docs)
    assert near_duplicates.candidate_groups(signatures).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(50, i) for i in range(51, 60)]
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {tuple(r) for r in got} == {(i, 10) for i in range(10, 31)} | {(i, 50) for i in range(50, 60)}


def test_components_that_are_stars_take_no_round(spark, monkeypatch):
    rounds = []
    step = components._towards_smallest
    monkeypatch.setattr(
        components, "_towards_smallest", lambda *a, **b: rounds.append(1) or step(*a, **b)
    )
    stars = [(1, 5), (6, 1), (1, 6), (9, 8), (7, 7)]
    found = connected_components(spark.createDataFrame(stars, "a bigint, b bigint"))
    assert sorted(map(tuple, found.collect())) == [(1, 1), (5, 1), (6, 1), (8, 8), (9, 8)]
    assert not rounds
    path = spark.createDataFrame([(1, 2), (2, 3)], "a bigint, b bigint")
    assert sorted(map(tuple, connected_components(path).collect())) == [(1, 1), (2, 1), (3, 1)]
    assert rounds


def _without_repeats(data):
    """Brute force: bytes removed, removed runs and what is left of each text."""
    seen = defaultdict(int)
    for d in data:
        for i in range(len(d) - 399):
            seen[d[i : i + 400]] += 1
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone[i : i + 400] = True
        runs = int(gone[:1].sum()) + int((np.diff(gone.astype(int)) == 1).sum())
        yield int(gone.sum()), runs, bytes(np.frombuffer(d, np.uint8)[~gone])


def test_repeated_strings_are_removed_everywhere(odd_docs, odd_rows):
    data = [(text or "").encode() for _, text, *_ in odd_rows]
    expected = [
        (str(doc_id), len(d), *found)
        for (doc_id, *_), d, found in zip(odd_rows, data, _without_repeats(data), strict=True)
    ]
    got = [
        (str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
        for r in substring_dedup.remove_repeated(odd_docs).collect()
    ]
    assert sorted(got) == sorted(expected)


def test_a_long_repeated_passage_is_one_span(spark):
    passage = prose(60, 2_000)
    rows = [(i, f"{prose(61 + i, 90)} {passage} {prose(71 + i, 90)}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = substring_dedup.repeated_spans(docs).collect()
    assert [(len(r.starts), len(r.ends)) for r in found] == [(1, 1)] * 3
    assert {r.ends[0] - r.starts[0] for r in found} == {len(f" {passage} ".encode())}


def test_joined_spans_cover_the_same_bytes(spark):
    r = random.Random(5)
    spans = [(t, 0, s, s + r.randint(1, 9)) for t in range(40) for s in r.choices(range(60), k=1 + t // 3)]
    found = substring_dedup.joined_spans(
        spark.createDataFrame(spans, "text_a bigint, text_b bigint, start bigint, end bigint")
    ).collect()
    assert len(found) == 40
    for row in found:
        covered = {i for t, _, start, end in spans if t == row.text_a for i in range(start, end)}
        firsts = sorted(i for i in covered if i - 1 not in covered)
        lasts = sorted(i + 1 for i in covered if i + 1 not in covered)
        assert (row.starts, row.ends) == (firsts, lasts)


def test_passages_quoted_by_many_documents(spark):
    # One passage long enough for equal surroundings of its middle, one that just reaches the limit.
    long, short = prose(70, 300), prose(71, 90)
    short = short.encode()[:400].decode("utf-8", "ignore")
    texts = [prose(300 + i, 30 + i) + "|" + (long if i % 2 else short) + "|" + prose(400 + i, 40) for i in range(40)]
    texts += [long[-450:], short[:-1], texts[0][-600:] + "!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    expected = {i: row for i, row in enumerate(_without_repeats([t.encode() for t in texts]))}
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in substring_dedup.remove_repeated(docs).collect()}
    assert got == expected


def test_large_groups_of_suffixes_agree_with_pairs(monkeypatch):
    r = np.random.default_rng(1)
    core = b"c" * 200
    rows = sorted(
        (core + bytes(r.integers(97, 99, 1)) * int(r.integers(0, 200)), b"b" * int(r.integers(0, 199)))
        for _ in range(40)
    )
    shared = np.array([0, *[common_prefix(a[0], b[0]) for a, b in zip(rows, rows[1:], strict=False)]])
    before = [b for _, b in rows]
    pairs = substring_dedup.repeated_offsets(shared, before)
    monkeypatch.setattr(substring_dedup, "SMALL_GROUP", 2)
    hashes = substring_dedup.repeated_offsets(shared, before)
    hit = pairs[1] >= 0
    assert (hit == (hashes[1] >= 0)).all() and hit.any()
    assert (pairs[0][hit] == hashes[0][hit]).all() and (pairs[1][hit] == hashes[1][hit]).all()


def test_merged_runs_are_sorted_with_their_common_prefixes():
    r = np.random.default_rng(2)
    runs = [sorted(bytes(r.integers(97, 99, int(r.integers(0, 12)))) for _ in range(n)) for n in (0, 1, 7, 30, 31)]
    given = [iter(run) for run in runs]
    merged = [(next(given[k]), n) for k, n in merge_runs([front_code(run) for run in runs])]
    assert [s for s, _ in merged] == sorted(sum(runs, []))
    for (a, _), (b, n) in zip(merged, merged[1:], strict=False):
        assert n == common_prefix(a, b)
    assert [s for _, s in front_decode(front_code(runs[3]))] == runs[3]


def test_empty_tables(no_docs):
    assert line_dedup.drop_shared_lines(no_docs).count() == 0
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0
    assert substring_dedup.remove_repeated(no_docs).count() == 0


def test_long_arrays_count_against_the_broadcast_limit(spark):
    rows = [(1, list(range(100))), (2, None), (3, [])]
    stored = spark.createDataFrame(rows, "id int, places array<int>")

    def is_broadcast(*args):
        plan = broadcast_if_small(stored, *args)._jdf.queryExecution().logical().toString()
        return "broadcast" in plan.lower()

    assert is_broadcast(3) and not is_broadcast(2)
    assert is_broadcast(16, "places") and not is_broadcast(15, "places")
