"""Stages of the corpus pipeline on made-up documents without ids or with repeated ones."""

from __future__ import annotations

import corpus_pipeline
from scriptscope.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.conftest import prose

SCHEMA = ", ".join(f"{name} {kind}" for name, kind in DOCUMENT_COLUMNS.items())


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "aa", "s", len(t or "")) for i, t in rows], SCHEMA)


def _rows(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_all_stages_on_odd_and_on_no_documents(spark, odd_dir, tmp_path):
    done = corpus_pipeline.run(spark, odd_dir)
    total = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert done.columns == ["doc_id", "ids"] and total / 2 < done.count() < total
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_one_row_of_similar_texts_stays_whatever_the_ids(spark):
    a, b, c, d, e = (prose(700 + i, 80) for i in range(5))
    rows = [(1, a), (1, a), (2, a + " end"), (3, a), (3, b), (4, b + " end"), (3, c)]
    rows += [(None, d), (None, d), (None, d + " end"), (9, d), (None, e), (7, None), (7, None), (8, "")]
    got = corpus_pipeline.keep_one_of_similar(spark, _documents(spark, rows), "")
    with_id = [r for r in _rows(got) if r[0] is not None]
    assert with_id == sorted([(1, a), (3, b), (3, c), (7, None), (8, "")], key=str)
    without_id = {t for i, t in _rows(got) if i is None}
    assert len(_rows(got)) == 7 and without_id in ({d, e}, {d + " end", e})


def test_only_the_rows_with_benchmark_text_go(spark, tmp_path):
    item, a, b = (prose(710 + i, 40) for i in range(3))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    rows = [(None, item), (None, a), (5, f"{a} {item}"), (5, b), (6, None)]
    got = corpus_pipeline.drop_benchmark_text(spark, _documents(spark, rows), str(tmp_path))
    assert _rows(got) == sorted([(None, a), (5, b), (6, None)], key=str)
