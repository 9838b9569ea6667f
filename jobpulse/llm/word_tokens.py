"""Tokenizing word by word, with a cache of words in each Python worker.

Byte-level BPE tokenizers cut a text into words before they merge anything, so
a text's tokens are those of its words. A cached word costs one lookup; a new
word of letters goes straight to the merges, and anything else through the
whole tokenizer.
"""

from __future__ import annotations

import os
import unicodedata
from typing import Any

#: Entries of a worker's cache before it is emptied, and the longest word kept in it.
CACHE_ENTRIES, CACHED_CHARS = 1 << 19, 64


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte: itself if it prints in Latin-1, else the next one from U+0100 on."""
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printing)
    return {b: chr(b) for b in printing} | {b: chr(0x100 + i) for i, b in enumerate(others)}


_LETTERS = byte_letters()


def load_tokenizer(path: str) -> Any:
    """The tokenizer without truncation or padding, on one thread as its task has one core."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordTokens(dict):
    """Maps a word to what ``value`` makes of its token ids; ``lead`` stands before every word.

    ``lowers`` tells that the tokenizer lower-cases and composes characters first,
    so that a word which isn't so already takes the long way.
    """

    def __init__(self, path: str, value, lead: str = "", lowers: bool = False):
        super().__init__()
        self.tokenizer, self.value, self.lead, self.lowers = load_tokenizer(path), value, lead, lowers
        self.model = self.tokenizer.model
        self.space = lead.translate(_LETTERS)
        self.marks = {x: self.encode(x) for x in ",."}

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def ids(self, word: str) -> list[int]:
        letters, mark = (word[:-1], self.marks[word[-1]]) if word[-1] in ",." else (word, [])
        if self.lowers and letters.isascii():
            letters = letters.lower()
        if not letters.isalpha() or self.lowers and not letters.isascii() and (letters != letters.lower() or not unicodedata.is_normalized("NFC", letters)):
            return self.encode(self.lead + word)
        return [x.id for x in self.model.tokenize(self.space + letters.encode().decode("latin-1").translate(_LETTERS))] + mark

    def __missing__(self, word: str) -> object:
        made = self.value(self.ids(word))
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[word] = made
        return made
