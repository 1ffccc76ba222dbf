"""Token ids of texts with a tokenizer file, each different word encoded once."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Characters that Python's split() takes for white space and tokenizers don't.
NOT_SPACE = re.compile("[\x1c-\x1f]")
#: ASCII punctuation that ends a run of letters or digits for every tokenizer that parts words.
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_letters() -> dict[int, str]:
    """The characters by which byte-level models name bytes: printable ones name themselves, the rest follow from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class WordIds(dict):
    """The packed ids of words, found when first asked for; at ``max_words`` it starts anew."""

    def __init__(self, tokenizer: Tokenizer, typecode: str, by_letters: bool, max_words: int):
        self.tokenizer, self.typecode, self.by_letters, self.max_words = tokenizer, typecode, by_letters, max_words

    def __missing__(self, word: str) -> bytes:
        body = word.rstrip(PUNCTUATION)
        if body and len(body) < len(word) and body[-1].lower()[-1].isalnum():  # "İ" ends in a mark in lower case
            found = self[body] + self[word[len(body) :]]
        elif self.by_letters and word.isalpha() and (word.isascii() or max(word) <= "ÿ"):
            if (letters := word.lower()) != word:
                found = self[letters]
            else:
                if not word.isascii():
                    letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
                found = array(self.typecode, [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        else:
            found = array(self.typecode, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= self.max_words:
            self.clear()
        self[word] = found
        return found


class Encoder:
    """Encodes whole texts, without special tokens around them.

    Some tokenizers drop white space, part words from punctuation and never
    join characters across either.  The ids of a text are then those of its
    words in turn, and words are kept with their ids, up to ``max_words`` of
    them.  Other tokenizers encode each text as it is, and so does every
    tokenizer a text that spells out one of its markers.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.dtype, self.typecode = (np.dtype("<u2"), "H") if small else (np.dtype("<u4"), "I")
        probe = ["Ab", "c1", "'s", "de", "."]
        alone = [i for w in probe for i in self._whole(w)]
        self.by_word = all(self._whole(s.join(probe)) == alone for s in (" ", "\n", "\t  ", "\xa0"))
        self.by_word &= self._whole("Ab c1 's de.") == alone
        # Words of Latin letters can go straight to a byte-level model that sees them in lower case.
        by_letters = self.by_word and all(
            self._whole(w) == [t.id for t in self.tokenizer.model.tokenize(x)]
            for w, x in (("Ab", "ab"), ("THE", "the"), ("seventeenfold", "seventeenfold"), ("Éa", "Ã©a"))
        )
        self.known = WordIds(self.tokenizer, self.typecode, by_letters, max_words)
        #: Tokens such as ``<|endoftext|>`` that the tokenizer finds before it parts words.
        self.markers = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian integers of ``dtype``; none for null."""
        text = text or ""
        if not self.by_word or NOT_SPACE.search(text) or any(m in text for m in self.markers):
            return array(self.typecode, self._whole(text)).tobytes()
        return b"".join(map(self.known.__getitem__, text.split()))

    def count(self, text: str) -> int:
        return len(self.encode(text)) // self.dtype.itemsize


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept with its words for the later tasks of a Python worker."""
    return Encoder(path)
