"""Token ids of whole texts, encoding most distinct words once per worker.

The tokenizer's own library encodes; nothing it does reaches across ASCII white
space (checked by the tests), so a text's ids are those of its words in a row.
A full stop or comma after a Latin letter or a digit is a word of its own to it.
Words repeat far more often than they are new, which saves most of the work.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

MOST_WORDS = 400_000  # words remembered by a worker
LATIN_END = "\u0250"  # below it, a letter followed by letters only is left as it is by normalisation


def _byte_letters() -> list[str]:
    """The printable character that byte-level models use for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordTokenizer:
    """Encodes texts as little-endian unsigned 32-bit ids.

    ``definition`` is the content of a ``tokenizers`` file, so that only the
    machine which plans a job has to have the file. Words are remembered in two
    generations: when the younger is full it becomes the older, whose words are
    forgotten unless they are met again before the next change.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._letters = _byte_letters()
        self._ids: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The packed ids of each text, without special tokens."""
        # lower case is what the tokenizer makes of A-Z, except in a special token's own string
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        new = self._unknown(set().union(*split))
        ends = {w for w in new if w[-1] in b".," and _ends_in_letter(w[:-1])}
        self._learn(self._unknown(new - ends | {w[:-1] for w in ends} | {b".", b","}))
        self._ids.update((w, self._ids[w[:-1]] + self._ids[w[-1:]]) for w in ends)
        packed = [b"".join(map(self._ids.__getitem__, words)) for words in split]
        if len(self._ids) > MOST_WORDS // 2:
            self._older, self._ids = self._ids, {}
        return packed

    def _unknown(self, words: set[bytes]) -> set[bytes]:
        """Those of ``words`` that neither generation has; the older's move to the younger."""
        new = words.difference(self._ids)
        again = new & self._older.keys()
        self._ids.update((w, self._older[w]) for w in again)
        return new - again

    def _learn(self, words: set[bytes]) -> None:
        # a word of small Latin letters alone reaches the tokenizer's model byte by byte as it is
        pieces, rest = self._tokenizer.model.tokenize, []
        for word in words:
            if word.isalpha() and word.islower():
                text = word.decode()
            elif (text := word.decode()).isalpha() and text == text.lower() and max(text) < LATIN_END:
                text = "".join(map(self._letters.__getitem__, word))
            else:
                rest.append(word)
                continue
            self._ids[word] = array("I", [t.id for t in pieces(text)]).tobytes()
        for k in range(0, len(rest), 10_000):
            part = rest[k : k + 10_000]
            encoded = self._tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self._ids.update((w, array("I", e.ids).tobytes()) for w, e in zip(part, encoded))


def _ends_in_letter(word: bytes) -> bool:
    """Whether a full stop or comma after ``word`` is a word of its own to the tokenizer."""
    if word[-1:] < b"\x80":
        return word[-1:].isalnum()
    last = word.decode()[-1]
    return last.isalpha() and last < LATIN_END


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's own tokenizer, which keeps its words from task to task."""
    return WordTokenizer(definition)


def read_tokenizer(path: str | None = None) -> str:
    """The content of a ``tokenizers`` file, by default the word-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
