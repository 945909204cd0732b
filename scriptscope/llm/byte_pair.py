"""Token ids of a byte-level BPE tokenizer, computed once per distinct word.

A byte-level BPE tokenizer first cuts a text into words, and no token crosses their borders. Each
Python worker therefore keeps the ids of the words it has met and asks the tokenizer only for new
ones, in batches. The tokenizer file is opened on the executors, so it must have the same path on
every machine.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
# Words a worker remembers (about 200 bytes each); beyond, it forgets them all and starts again.
REMEMBERED = 800_000
# Characters of text whose new words go to the tokenizer together.
GROUP_CHARS = 500_000
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
# One space belongs to the word after it, and a mark after letters starts a new word. The
# tokenizer's own pattern cuts further inside these pieces, and cuts them alike whether it sees
# one alone or in its text.
_WORDS = re.compile(
    rf" ?[{LATIN}]+(?=[{_SPACE},.;:!?|)*%$&#]|$)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)


def tokenizer_path(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR gives."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordIds:
    """Encodes texts with the tokenizer in ``path``, remembering the ids of words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.kind = "H" if self.size <= 1 << 16 else "I"
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        new = list(words.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(words)
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False) if new else []
        for word, encoding in zip(new, found, strict=True):
            self.known[word] = array(self.kind, encoding.ids).tobytes()

    def packed(self, texts: Iterable[str]) -> Iterator[bytes]:
        """For each text, its ids as native unsigned integers of type ``kind``."""
        for group in _groups(texts):
            split = [_WORDS.findall(text) for text in group]
            self._learn(set().union(*split))
            for text, words in zip(group, split, strict=True):
                if any(token in text for token in self.special):
                    ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                    yield array(self.kind, ids).tobytes()
                else:
                    yield b"".join(map(self.known.__getitem__, words))


def _groups(texts: Iterable[str]) -> Iterator[list[str]]:
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The worker's encoder for ``path``, shared by all tasks that the worker runs."""
    return WordIds(path)
