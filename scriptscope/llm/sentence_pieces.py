"""SentencePiece BPE ids in linear time from a table of last tokens.

The usual encoder merges neighbouring symbols again and again. Here every prefix of a word gets
one entry instead: the last token of that prefix's encoding. An automaton finds all pieces that
end at a position; the longest one that is compatible with the last token before it is the entry.
Two tokens are compatible if merging their joined text gives just those two back, which the
merges along their common border decide; a token sequence is the encoding exactly if all its
neighbours are compatible. Ids are then read from the
end of the table backwards.

Pieces hold spaces (written as a low bar) only at their start, so words are encoded one by one, and
those met before are remembered until the task ends. Characters outside the vocabulary become bytes. Null and
empty texts have no ids. The model file is opened on the executors, so it must have the same path
on every machine.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from scriptscope.llm.byte_pair import LATIN, tokenizer_path
from scriptscope.llm.corpus import documents

MODEL = "piece_bpe_32k.model"
BAR = "▁"
# Words and token pairs remembered at a time (about 60 and 20 MB); beyond, all are forgotten.
REMEMBERED = 250_000
PAIRS = 200_000
# Marks that the vocabulary never joins to a letter before them (checked when a model is loaded)
# end a chunk of letters; other chunks reach up to the next bar or line end.
MARKS = ",.;:!?|)*%$&#"
_CHUNKS = re.compile(
    f"{BAR}*[{LATIN}]+(?=[{BAR}\n{MARKS}]|$)|{BAR}*[^{BAR}\n]+|{BAR}+|\n"
)
_WHOLE_CHUNKS = re.compile(f"{BAR}*[^{BAR}\n]+|{BAR}+|\n")


class PieceEncoder:
    """Encodes and decodes like the library does with the BPE model in ``path``."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        model = self.model
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [
            i
            for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        self.pieces = {model.id_to_piece(i): i for i in plain}
        self.text = {i: piece for piece, i in self.pieces.items()}
        self.score = {piece: model.get_score(i) for piece, i in self.pieces.items()}
        self.runs = sorted((len(p) for p in self.pieces if not p.strip(BAR)), reverse=True)
        self.automaton = ahocorasick.Automaton()
        # What stands at a token's left and right border, from its first symbol to itself.
        self.left: dict[int, list[str]] = {}
        self.right: dict[int, list[str]] = {}
        for piece, i in sorted(self.pieces.items(), key=lambda item: len(item[0])):
            halves = self._halves(piece)
            if halves is None or (len(piece) > 1 and not piece.strip(BAR)):
                continue
            a, b = (self.pieces.get(half) for half in halves)
            self.left[i] = [*(self.left[a] if len(piece) > 1 else []), piece]
            self.right[i] = [*(self.right[b] if len(piece) > 1 else []), piece]
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        joined = re.compile(f"[{LATIN}][{MARKS}]")
        self.chunks = _WHOLE_CHUNKS if any(map(joined.search, self.pieces)) else _CHUNKS
        self.decimal = [str(i) for i in range(model.vocab_size())]
        self.compatible: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts that form ``piece`` in the last merge; None if merging ends elsewhere.

        Merges take the best-scored neighbours, leftmost first.
        """
        parts = list(piece)
        while len(parts) > 2:
            score, at = max(
                (self.score.get(a + b, float("-inf")), -i)
                for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
            )
            if score == float("-inf"):
                return None
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts[0], parts[-1]

    def _never_joined(self, ends: list[str], starts: list[str]) -> bool:
        """Replay the merges at the border of two tokens, best score first.

        A part's score is always below those of its own parts, so each side grows in order. The
        tokens are compatible if no merge across the border ever comes before the next one on
        either side; of equal scores the leftmost goes first.
        """
        never = float("-inf")
        score = self.score
        i = j = 0
        while True:
            grow_left = score[ends[i + 1]] if i + 1 < len(ends) else never
            grow_right = score[starts[j + 1]] if j + 1 < len(starts) else never
            across = score.get(ends[i] + starts[j], never)
            if across > grow_left and across >= grow_right:
                return False
            if grow_left == grow_right == never:
                return True
            if grow_left >= grow_right:
                i += 1
            else:
                j += 1

    def _word(self, word: str) -> list[int]:
        """Ids of a chunk with at most one bar, which is at its start."""
        tokens = [-1] * len(word)  # the last token of each prefix; -1: a character as bytes
        lengths = [1] * len(word)
        compatible = self.compatible
        done = -1
        for end, (token, length) in self.automaton.iter(word):  # longest first at each end
            if end == done:
                continue
            before = tokens[end - length] if end >= length else -1
            if before >= 0:
                pair = before << 32 | token
                fits = compatible.get(pair)
                if fits is None:
                    fits = self._never_joined(self.right[before], self.left[token])
                    compatible[pair] = fits
                if not fits:
                    continue
            tokens[end] = token
            lengths[end] = length
            done = end
        ids: list[int] = []
        at = len(word) - 1
        while at >= 0:
            token = tokens[at]
            if token < 0:
                ids.extend(self.bytes[b] for b in reversed(word[at].encode("utf-8", "replace")))
            else:
                ids.append(token)
            at -= lengths[at]
        return ids[::-1]

    def _chunk(self, chunk: str) -> bytes:
        """Bars before a word merge last: the word takes one if it can, the rest form runs."""
        word = chunk.lstrip(BAR)
        bars = len(chunk) - len(word)
        ids = self._word(chunk[bars - 1 :] if word and bars else word)
        if bars > 1 or (bars and not word):
            if word and self.text.get(ids[0]) == BAR:
                ids = ids[1:]
            elif word:
                bars -= 1
            run = []
            for size in self.runs:
                run += [self.pieces[BAR * size]] * (bars // size)
                bars %= size
            ids = run + ids
        return array("I", ids).tobytes()

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        chunks = self.chunks.findall(BAR + text.replace(" ", BAR))
        known = self.known
        new = set(chunks).difference(known)
        if new:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = set(chunks)
            if len(self.compatible) > PAIRS:
                self.compatible.clear()
            for chunk in new:
                known[chunk] = self._chunk(chunk)
        return array("I", b"".join(map(known.__getitem__, chunks))).tolist()

    def forget(self) -> None:
        """Free the memory of words and pairs; Spark keeps a worker for later stages."""
        self.known = {}
        self.compatible = {}

    def joined(self, ids: list[int]) -> str:
        """The ids as decimal numbers, separated by commas."""
        return ",".join(map(self.decimal.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids) if ids else ""


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for ``path``, shared by all tasks that the worker runs."""
    return PieceEncoder(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Per row: ``doc_id`` and ``ids`` (array of int)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(path)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start : start + 200]
                ids = [np.array(encoder.encode(text), np.int32) for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").to_numpy(), "ids": ids})
        encoder.forget()

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """Per row of ``doc_id, ids``: ``doc_id`` and the ``text`` that the ids stand for."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(path)
        for batch in batches:
            texts = ["" if ids is None else encoder.decode(ids.tolist()) for ids in batch["ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64").to_numpy(), "text": texts})

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id bigint, text string")


def encode_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per row: ``doc_id, n_tokens, ids_sha256, decoded_sha256``, without storing the ids."""

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8")).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(path)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = encoder.encode(text)
                rows.append((len(ids), digest(encoder.joined(ids)), digest(encoder.decode(ids))))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out
        encoder.forget()

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document of ``folder``."""
    return encode_digests(documents(spark, folder), tokenizer_path(MODEL))
