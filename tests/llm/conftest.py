from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, start int, id int"


def prose(seed: int, words: int) -> str:
    """Made-up words, different for every seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgäé", k=r.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Texts made up for the tests: nulls, empty and long texts, copies, repeated ids and lines."""
    base = prose(1, 200)
    near = base.split()
    near[100] = "changed"
    line = "A line that many of the documents have in common"
    texts = [None, "", " ", "\n\n", "word", base, base, " ".join(near), prose(2, 20_000)]
    texts += [f"{prose(10 + i, 60)}\n {line.upper() if i % 2 else line}\t\n{prose(30 + i, 8)}" for i in range(6)]
    texts += [prose(50, 90) + " " + " ".join(near[:90]) + " 漢字 😀  $$ |"]
    rows = [(i, t, "aa" if i % 3 else None, "s", len(t or ""), 1, 2) for i, t in enumerate(texts)]
    return [*rows, rows[5], (3, "another text under a used id", None, None, None, None, None), (None, base + " end", None, None, None, 0, 0)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows, with extra columns whose names operators use themselves."""
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
