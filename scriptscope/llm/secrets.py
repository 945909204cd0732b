"""Find passwords, keys and tokens that were left in texts.

All rules run at once: their combined automaton (see ``byte_automaton``) reads every text once, byte
by byte, and yields the spans of every rule. Rules are plain data, so a caller can pass its own.

Null and empty texts have no spans. Rows are scanned one by one, so repeated rows, ids or other
columns change nothing. Positions count code points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptscope.llm.byte_automaton import Rule, ValueScanner
from scriptscope.llm.corpus import documents

# A value assigned to a telling name, access keys of a cloud provider, and long hexadecimal numbers.
ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
BASE_RULES = (
    Rule("assign", ASSIGNED, "[A-Za-z0-9+/_.=-]", 12, any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "", "[0-9a-f]", 16),
)
# Published prefixes of code hosting, chat, mapping and payment tokens, signed web tokens, key files,
# and passwords inside addresses.
FORMAT_RULES = (
    Rule("code_host", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("chat", "xox[abeoprs]-", "[A-Za-z0-9-]", 20),
    Rule("maps", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("payment", "[rs]k_(live|test)_", "[A-Za-z0-9]", 16),
    Rule("web_token", "eyJ", "[A-Za-z0-9_.-]", 60),
    Rule("key_file", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY", "-", 5),
)
RULES = BASE_RULES + FORMAT_RULES
_SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``spans``, structs of ``kind, start, end`` (exclusive).

    Spans are ordered by start, then by the order of ``rules``. Those of one rule never overlap.
    """
    scanner = ValueScanner(rules)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = scanner.start()
        for batch in batches:
            spans = [_code_point_spans(text or "", scanner, start) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "spans": spans})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id bigint, spans {_SPANS}")


def _code_point_spans(text: str, scanner: ValueScanner, start: list) -> list[dict]:
    data = text.encode("utf-8", "replace")
    found = scanner.scan(data, start)
    if found and len(data) != len(text):
        # Every byte but the continuation bytes of UTF-8 begins a code point.
        begins = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
        place = np.append(0, np.cumsum(begins))
        found = [(int(place[a]), int(place[b]), number) for a, b, number in found]
    return [{"kind": scanner.rules[number].kind, "start": a, "end": b} for a, b, number in found]


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(kinds))


def _listed(spans: Column) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.concat_ws(",", parts)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Spans in every document of ``folder``: the number of each base kind, a digest of the base
    spans, and all spans as ``kind:start:end`` joined by commas."""
    found = find_secrets(documents(spark, folder))
    kinds = [rule.kind for rule in BASE_RULES]
    counts = [F.size(_of_kinds([kind])).cast("bigint").alias(f"n_{kind}") for kind in kinds]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed(_of_kinds(kinds)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
