"""Token ids of whole texts, by the ``tokenizers`` library, as little-endian bytes."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import chain
from unicodedata import is_normalized

import numpy as np

from tidemark.llm.worker_memory import kept

#: Encoded words kept per worker before the cache starts anew.
CACHED_WORDS = 1_500_000
#: A full stop or comma between a letter or digit and white space is a token of its own.
#: Not so after İ, which ends in a combining dot once it is in lower case.
_STOP = re.compile(r"\.(?<=[^\W_İ]\.)(?=\s)")
_COMMA = re.compile(r",(?<=[^\W_İ],)(?=\s)")


def _words(text: str) -> list[str]:
    """The words of ``text``, in lower case where that can't change their ids."""
    if "Σ" not in text and "<|" not in text and is_normalized("NFC", text):
        lower = text.lower()
        text = lower if is_normalized("NFC", lower) else text
    return _COMMA.sub(" ,", _STOP.sub(" .", text)).replace("\n", " ").split(" ")


class WordEncoder:
    """Encodes texts with a lower-case vocabulary whose tokens never cross white space.

    Such a vocabulary gives a text the ids of its words, one after the other,
    so each distinct word is encoded once and looked up afterwards. ``width`` is
    the number of bytes per id: the smallest unsigned type that holds them all.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.size = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._ends_word = np.zeros(self.size, bool)
        self._ends_word[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; none for NULL or blank text. New words are encoded together."""
        words = [_words(text) if text else [""] for text in texts]
        known = self._known
        new = set(chain.from_iterable(words)).difference(known)
        if len(known) + 2 * len(new) > CACHED_WORDS:
            known.clear()
            new = set(chain.from_iterable(words))
        if new:
            self._learn(new)
        return [b"".join(map(known.__getitem__, own)) for own in words]

    def _learn(self, words: set[str]) -> None:
        # Words of letters are encoded in one go: each ends with the one token that closes a word.
        known, letters = self._known, [word for word in words if word.isalpha()]
        whole = list(words.difference(letters))
        ids = self._ids([" ".join(letters)])[0]
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) == len(letters):
            packed, bounds = ids.tobytes(), (ends * ids.itemsize).tolist()
            known.update((word, packed[a:b]) for word, a, b in zip(letters, [0, *bounds], bounds, strict=False))
        else:
            whole += letters
        known.update((word, found.tobytes()) for word, found in zip(whole, self._ids(whole), strict=True))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype) for x in found]


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary; a worker keeps it, and the words it knows, from task to task."""
    return kept(("word encoder", path), lambda: WordEncoder(path))


def default_vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
