"""Token ids of whole texts, one lookup per word.

The tokenizers used here lower-case a text, split it at white space and between
letters and other signs, and never merge across a split. So the ids of a text
are the ids of its space-separated words in a row. Each worker keeps the ids of
the words it has met; a repeated word costs one dictionary lookup.

A control string inside a text, such as an end-of-text mark, becomes its control id,
as the tokenizer's own call has it. Escape such strings first where that matters.
"""

from __future__ import annotations

import re
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

# Words kept by a worker before it starts afresh, and the longest word kept:
# together they bound the memory of the cache.
CACHED_WORDS = 400_000
LONGEST_CACHED = 64
# Western letters, then ASCII signs other than apostrophes: the tokenizer only
# lower-cases and splits such a word, so its parts may go to the model directly.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


class WordIds(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.parts: dict[str, bytes] = {"": b""}
        # The model reads each byte as one printable character.
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: spelled.pre_tokenize_str(chr(c))[0][0] for c in range(33, 256)}

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if plain:
            packed = self._part(plain[1].lower()) + self._part(plain[2])
        else:
            packed = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def _part(self, part: str) -> bytes:
        packed = self.parts.get(part)
        if packed is None:
            packed = _packed([t.id for t in self.model.tokenize(part.translate(self.letters))])
            if len(part) <= LONGEST_CACHED:
                if len(self.parts) >= CACHED_WORDS:
                    self.parts = {"": b""}
                self.parts[part] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """All ids of a text, four bytes each; a null text has none."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _packed(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The worker's own encoder for a tokenizer file."""
    return WordIds(path)
