"""Token ids of whole texts, by a tokenizer file of the tokenizers library.

The vocabularies used here never join characters across white space, so a text's ids are the ids
of its white-space separated words in a row. Each Python worker keeps the ids of words it has met,
which spares the library most of the work; ``encode_whole`` is the plain call for comparison.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer, pre_tokenizers

MAX_KNOWN_WORDS = 200_000
# Characters that Python's split() takes for white space, but the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.special = tuple(t["content"] for t in json.loads(vocabulary)["added_tokens"])
        split = json.loads(vocabulary)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts = regex.compile(split)
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # The characters that stand for each Latin-1 character's UTF-8 bytes in the vocabulary.
        self.to_bytes = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(256)}
        self.known_parts: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        """Ids of one run of letters, digit or run of signs, in lower case.

        Words that differ in case or in the signs around them share their parts.
        """
        encoded = self.known_parts.get(part)
        if encoded is None:
            mapped = part if part.isascii() and part.isprintable() else part.translate(self.to_bytes)
            encoded = array("I", [t.id for t in self.model.tokenize(mapped)]).tobytes()
            if len(self.known_parts) < MAX_KNOWN_WORDS:
                self.known_parts[part] = encoded
        return encoded

    def __missing__(self, word: str) -> bytes:
        # Latin-1 letters have one lower-case form each and are composed already; other words
        # and those with a special token go through the library's own normaliser.
        if word.isascii() and word.isalpha():
            encoded = self.part(word.lower())
        elif word.isascii() and word[:-1].isalpha():  # a word before a comma or full stop
            encoded = self.part(word[:-1].lower()) + self.part(word[-1])
        elif max(word) < "Ā" and not any(s in word for s in self.special):
            parts = self.parts.findall(word.lower())
            encoded = b"".join(map(self.part, parts))
        else:
            encoded = self.encode_whole(word)
        if len(self) < MAX_KNOWN_WORDS:  # frequent words come early; later rare ones aren't kept
            self[word] = encoded
        return encoded

    def encode(self, text: str | None) -> bytes:
        """The text's ids, 4 bytes each; none for a null or blank text."""
        if not text:
            return b""
        if any(c in text for c in SEPARATORS) or not unicodedata.is_normalized("NFC", text):
            return self.encode_whole(text)
        return b"".join(map(self.__getitem__, text.split()))

    def encode_whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """This Python worker's encoder, kept between tasks."""
    return WordEncoder(vocabulary)
