"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions and labels every position with a
probability per language, with the words on both sides as context. A text's probabilities are the
average over the positions of all its letters. The network is trained in numpy by backpropagation
through time. Its gates use the soft sign ``x / (1 + |x|)``, which costs a fraction of ``tanh``.

Texts are lower-cased and read whole, in overlapping windows: of two windows that share bytes, each
labels those that it has more context for. Training takes at most ``LEARN_ROWS`` rows per language,
picked by a hash of their id, with texts of at most ``LEARN_BYTES`` bytes. Null texts and texts
without letters are ``und`` with score 0, as is everything if there is no labelled row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptscope.llm.corpus import documents, fold

UNKNOWN = "und"
LEARN_ROWS = 150
LEARN_BYTES = 50_000
# Bytes read at once, and how many at each inner end are context only.
WINDOW = 256
MARGIN = 16
# Bytes of a training example, which is read in one go.
LEARN_WINDOW = 32
HIDDEN = 8
STEPS = 600
BATCH = 192
RATE = 0.02
STEEPEST = 0.5
SEED = 5
# Fills windows up; no UTF-8 text has this byte. The network starts afresh after it.
FILLER = 255
# Most windows labelled together.
BLOCK = 1500
_LETTER = re.compile(r"[^\W\d_]")
# Bytes of letters; all parts of characters beyond ASCII count.
_LETTER_BYTES = np.array([b != FILLER and (b >= 128 or chr(b).isalpha()) for b in range(256)])

Params = dict[str, np.ndarray]


def _soft_sign(x: np.ndarray) -> np.ndarray:
    return x / (1 + np.abs(x))


def _gate(x: np.ndarray) -> np.ndarray:
    return 0.5 * _soft_sign(x) + 0.5


def _gate_slope(gate: np.ndarray) -> np.ndarray:
    return 0.5 * (1 - np.abs(2 * gate - 1)) ** 2


def _read(codes: np.ndarray, params: Params, side: str, trace: list | None = None) -> np.ndarray:
    """States of one direction for windows of equal length: (position, window, hidden)."""
    into, again = params[f"in_{side}"], params[f"again_{side}"]
    columns = np.ascontiguousarray(codes.T)
    state = np.zeros((len(codes), again.shape[2]), into.dtype)
    states = np.empty((*columns.shape, again.shape[2]), into.dtype)
    order = range(len(columns)) if side == "forward" else range(len(columns) - 1, -1, -1)
    for t in order:
        seen = [table.take(columns[t], axis=0) for table in into]
        update, reset = _gate(seen[0] + state @ again[0]), _gate(seen[1] + state @ again[1])
        kept = state @ again[2]
        fresh = _soft_sign(seen[2] + reset * kept)
        if trace is not None:
            trace.append((t, state, update, reset, fresh, kept))
        state = fresh + update * (state - fresh)
        state[columns[t] == FILLER] = 0
        states[t] = state
    return states


def _unread(
    codes: np.ndarray, params: Params, side: str, trace: list, slopes: np.ndarray, out: Params
) -> None:
    """Backpropagate ``slopes`` (as the states of ``_read``) through time into ``out``."""
    again = params[f"again_{side}"]
    out[f"again_{side}"] = again_slope = np.zeros_like(again)
    seen, carried = [], np.zeros_like(slopes[0])
    for t, state, update, reset, fresh, kept in reversed(trace):
        carried = carried + slopes[t]
        carried[codes[:, t] == FILLER] = 0
        d_update = carried * (state - fresh) * _gate_slope(update)
        d_fresh = carried * (1 - update) * (1 - np.abs(fresh)) ** 2
        d_reset = d_fresh * kept * _gate_slope(reset)
        seen.append(np.hstack([d_update, d_reset, d_fresh]))
        carried = carried * update
        for gate, d_kept in enumerate((d_update, d_reset, d_fresh * reset)):
            again_slope[gate] += state.T @ d_kept
            carried += d_kept @ again[gate].T
    read = np.concatenate([codes[:, t] for t, *_ in reversed(trace)])
    order = read.argsort(kind="stable")
    values, starts = np.unique(read[order], return_index=True)
    sums = np.add.reduceat(np.concatenate(seen)[order], starts)
    out[f"in_{side}"] = into_slope = np.zeros_like(params[f"in_{side}"])
    into_slope[:, values] = np.stack(np.split(sums, 3, axis=1))


def label_positions(codes: np.ndarray, params: Params) -> np.ndarray:
    """Language probabilities for every byte of equally long windows: (position, window, language)."""
    forward, backward = np.split(params["out"], 2)
    logits = _read(codes, params, "forward") @ forward
    logits += _read(codes, params, "backward") @ backward
    # Languages first, so that sums over them run along whole rows.
    logits = np.ascontiguousarray(np.moveaxis(logits + params["bias"], 2, 0))
    chance = np.exp(logits - logits.max(0))
    return np.moveaxis(chance / chance.sum(0), 0, 2)


def slopes_of(codes: np.ndarray, languages: np.ndarray, params: Params) -> Params:
    """Gradient of the mean cross-entropy over all positions."""
    traces: dict[str, list] = {"forward": [], "backward": []}
    both = np.concatenate([_read(codes, params, s, traces[s]) for s in traces], 2)
    logits = both @ params["out"] + params["bias"]
    error = np.exp(logits - logits.max(2, keepdims=True))
    error /= error.sum(2, keepdims=True)
    error[:, np.arange(len(codes)), languages] -= 1
    error[codes.T == FILLER] = 0
    error /= codes.size
    out = {"out": np.einsum("tnh,tnk->hk", both, error), "bias": error.sum((0, 1))}
    back = error @ params["out"].T
    size = back.shape[2] // 2
    _unread(codes, params, "forward", traces["forward"], back[:, :, :size], out)
    _unread(codes, params, "backward", traces["backward"], back[:, :, size:], out)
    return out


def new_params(languages: int, hidden: int = HIDDEN) -> Params:
    random = np.random.default_rng(SEED)
    params = {"out": random.normal(0, 0.1, (2 * hidden, languages)), "bias": np.zeros(languages)}
    for side in ("forward", "backward"):
        params[f"in_{side}"] = random.normal(0, 0.3, (3, 256, hidden))
        params[f"again_{side}"] = random.normal(0, hidden**-0.5, (3, hidden, hidden))
    return {name: value.astype(np.float32) for name, value in params.items()}


def cut_windows(data: bytes, size: int, margin: int) -> np.ndarray:
    """``data`` as rows of ``size`` bytes; neighbours share twice ``margin``, ``FILLER`` fills the last."""
    step = size - 2 * margin
    count = max(1, -(-(len(data) - 2 * margin) // step))
    padded = np.frombuffer(data.ljust((count - 1) * step + size, bytes([FILLER])), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, size)[::step]


def _has_letters(text: str) -> bool:
    # The pattern also finds numerals such as a raised two.
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


def _bytes(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


class LanguageModel:
    """The trained network and the languages it tells apart."""

    def __init__(self, languages: list[str], params: Params):
        self.languages = languages
        self.params = params

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The most probable language and its probability for every text."""
        known = [i for i, text in enumerate(texts) if text and _has_letters(text)]
        if not known or not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        cut = [cut_windows(_bytes(texts[i]), WINDOW, MARGIN) for i in known]
        owner = np.repeat(known, [len(own) for own in cut])
        windows = np.concatenate(cut)
        follows = np.diff(owner, prepend=-1) == 0
        followed = np.append(follows[1:], False)
        sums, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for rows in np.array_split(np.arange(len(windows)), -(-len(windows) // BLOCK)):
            counted = _LETTER_BYTES[windows[rows]]
            counted[follows[rows], :MARGIN] = False
            counted[followed[rows], WINDOW - MARGIN :] = False
            chance = label_positions(windows[rows], self.params)
            np.add.at(sums, owner[rows], np.einsum("tnk,nt->nk", chance, counted.astype(chance.dtype)))
            np.add.at(letters, owner[rows], counted.sum(1))
        out = [(UNKNOWN, 0.0)] * len(texts)
        for i in known:
            best = int(sums[i].argmax())
            # Further digits depend on which texts were labelled together.
            score = round(float(sums[i, best] / letters[i]), 5)
            out[i] = (self.languages[best], min(1.0, score))
        return out


def train(texts: list[str], labels: list[str], steps: int = STEPS) -> LanguageModel:
    """Fit the network on windows of labelled texts, drawing all languages equally often."""
    cut: dict[str, list[np.ndarray]] = {}
    for text, label in zip(texts, labels, strict=True):
        if _has_letters(text):
            cut.setdefault(label, []).append(cut_windows(_bytes(text), LEARN_WINDOW, LEARN_WINDOW // 4))
    languages = sorted(cut)
    params = new_params(len(languages))
    if not languages:
        return LanguageModel([], params)
    windows = [np.concatenate(cut[language]) for language in languages]
    random = np.random.default_rng(SEED)
    first = {name: np.zeros_like(value) for name, value in params.items()}
    second = {name: np.zeros_like(value) for name, value in params.items()}
    for step in range(1, steps + 1):
        picked = random.integers(len(languages), size=BATCH)
        codes = np.stack([windows[k][random.integers(len(windows[k]))] for k in picked])
        rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        slopes = slopes_of(codes, picked, params)
        # Slopes through many positions can explode; steep ones are scaled to STEEPEST in all.
        steep = max(1.0, float(np.sqrt(sum((s**2).sum() for s in slopes.values()))) / STEEPEST)
        for name, slope in slopes.items():
            slope = slope / steep
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.01 * (slope**2 - second[name])
            move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
            params[name] -= (rate * move).astype(np.float32)
    return LanguageModel(languages, params)


def fit(docs: DataFrame, learn: Column, rows: int = LEARN_ROWS) -> LanguageModel:
    """Train on the rows of ``docs`` that meet ``learn`` and have a language."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where(learn & F.col("lang").isNotNull())
    picked = (
        known.where(F.octet_length("text") <= LEARN_BYTES)
        .select("doc_id", "lang")
        .withColumn("nth", F.row_number().over(order))
        .where(F.col("nth") <= rows)
        .select("doc_id", "lang")
        .distinct()
    )
    sample = sorted(
        docs.where(F.octet_length("text") <= LEARN_BYTES)
        .select("doc_id", "text")
        .join(picked, "doc_id")
        .select("doc_id", "lang", "text")
        .collect()
    )
    return train([r["text"] for r in sample], [r["lang"] for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row: ``doc_id``, ``lang_pred`` and ``score``, the probability of that language."""
    # The network is a few hundred kilobytes whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for start in range(0, len(batch), 200):
                found += shared.value.predict(batch["text"].iloc[start : start + 200].tolist())
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64").to_numpy(),
                    "lang_pred": [language for language, _ in found],
                    "score": [score for _, score in found],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document of ``folder``, learning from three quarters of them.

    ``held_out`` marks the documents that were never learned from.
    """
    docs = documents(spark, folder)
    model = fit(docs, fold(F.col("doc_id"), 4) != 2)
    return identify_languages(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score"
    )
