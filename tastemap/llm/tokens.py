"""Token ids of whole texts, with the ids of each word kept for its next occurrence.

This suits tokenizers that never join characters across white space, as the byte-level and
word-level ones do: a text is then the words' ids in a row. A text whose white space is more
than single spaces and line breaks between words is given to the tokenizer as it is.
"""

from __future__ import annotations

import functools
import struct

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids a Python worker keeps (some 100 MB); then it starts anew.
MOST_WORDS = 400_000


#: ASCII marks that never join the letters before them; an apostrophe can.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

#: Latin letters lie below this code point; none of them combines with its neighbours.
_LATIN_END = 0x250


class _SpaceInside(Exception):
    """The text can't be cut into words here."""


class _Pieces(dict):
    """Ids by word, each as little-endian unsigned 32-bit integers."""

    def __init__(self, letters, latin: frozenset, marks, encode, before: str, normalize):
        super().__init__()
        self.letters, self.latin, self.marks, self.encode, self.before = letters, latin, marks, encode, before
        self.normalize = normalize

    def __missing__(self, word: str) -> bytes:
        if word and self.latin.issuperset(word):
            ids = self.letters(word)
        elif not word or word[0].isspace() or word[-1].isspace():
            raise _SpaceInside
        else:
            letters = word.rstrip(_MARKS)
            # marks after letters are tokens of their own, unless a letter becomes one with a combining mark, which joins them
            if letters != word and letters.isalpha() and self.normalize(letters).isalpha():
                ids = self[letters] + self.marks(word[len(letters):])
            else:
                ids = self.encode(self.before + word)
        self[word] = ids
        return ids


class _Breaks(dict):
    """Ids of a number of line breaks in front of a word."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, lines: int) -> bytes:
        self[lines] = ids = self.encode("\n" * lines + "a").removesuffix(self.encode("a"))
        return ids


class Encoder:
    """Encodes texts with a tokenizer given as its JSON description."""

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True
        marks = functools.lru_cache(maxsize=10_000)(self._whole)
        space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0].removesuffix("a")
        forms = self._letter_forms()
        normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        latin = frozenset(map(chr, forms))
        self.first = _Pieces(self._letters("", forms), latin, marks, self._whole, "", normalize)
        self.later = _Pieces(self._letters(space, forms), latin, marks, self._whole, " ", normalize)
        self.breaks = _Breaks(self._whole)

    def _letter_forms(self) -> dict[int, str]:
        """Each Latin letter as the tokenizer's model gets it, where it is a letter by itself there too."""
        forms, normalizer = {}, self.tokenizer.normalizer
        for letter in filter(str.isalpha, map(chr, range(_LATIN_END))):
            plain = normalizer.normalize_str(letter) if normalizer else letter
            if plain.isalpha():
                forms[ord(letter)] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
        return forms

    def _letters(self, before: str, forms: dict[int, str]):
        """Encodes Latin letters, one word to the tokenizer's model, which is asked directly."""
        tokenize = self.tokenizer.model.tokenize

        def encode(word: str) -> bytes:
            ids = [t.id for t in tokenize(before + word.translate(forms))]
            return struct.pack(f"<{len(ids)}I", *ids)
        return encode

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; none for a null."""
        if not text:
            return b""
        if len(self.first) + len(self.later) > MOST_WORDS:
            self.first.clear()
            self.later.clear()
        try:
            out, empty, later = [], 0, self.later.__getitem__
            for line in text.split("\n"):
                if not line:
                    empty += 1
                    continue
                if out or empty:
                    out.append(self.breaks[empty + bool(out)])
                empty = 0
                words = line.split(" ")
                out.append(self.first[words[0]])
                out.extend(map(later, words[1:]))
            return self._whole(text) if empty else b"".join(out)
        except _SpaceInside:
            return self._whole(text)


@functools.lru_cache(maxsize=2)
def encoder(description: str) -> Encoder:
    """This Python worker's encoder for a tokenizer."""
    return Encoder(description)


def description(path: str) -> str:
    """The tokenizer file at a path on the driver, as text to send to all tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
