"""Token ids of whole texts, with each word encoded once per Python worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from tokenizers import Tokenizer

#: Words that a worker remembers, with about 400 bytes for each; most frequent words are among the first.
#: Longer pieces, like whole texts, are never remembered.
KEPT_WORDS, KEPT_LENGTH = 1_000_000, 50
#: Texts whose new words are encoded together.
TEXTS_AT_ONCE = 256

#: A text can be cut before a space or line break that stands alone, and where Latin letters meet an
#: ASCII character that is none: no token reaches over these places.
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_UNITS = re.compile(rf"\n| ?[{_LATIN}]+(?=[\x00-@\[-`{{-\x7f]|\Z)| ?[^ \n]+| ")
_WORDS = re.compile(rf"[{_LATIN}]+(?=[\x00-@\[-`{{-\x7f]|\Z)|[^ \n]+")
_SPACES_MEET = re.compile(r"\s\s")


class Encoder:
    """Little-endian unsigned 32-bit ids of texts under one tokenizer definition (JSON text).

    For byte-pair tokenizers that split text into words before merging, with white space either
    dropped or joined to the word behind it. Texts with adjacent white space are encoded whole.
    """

    def __init__(self, definition: str, kept_words: int = KEPT_WORDS):
        self._kept_words = kept_words
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks already use all cores
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {}
        same = [len({tuple(self._tokenizer.encode(x, add_special_tokens=False).ids) for x in pair}) == 1 for pair in (("a", " a\n"), ("a", "A"))]
        self._drops_space, self._lowers = same

    def _split(self, text: str) -> list[str]:
        """Cut a text where no token reaches over, into pieces that repeat as often as possible."""
        if self._lowers and "<|" not in text:
            text = text.encode().lower().decode()
        if self._drops_space:
            return _WORDS.findall(text)
        return [text] if _SPACES_MEET.search(text) else _UNITS.findall(text)

    def _learn(self, units: list[str]) -> None:
        for unit, found in zip(units, self._tokenizer.encode_batch_fast(units, add_special_tokens=False)):
            self._known[unit] = array("I", found.ids).tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            split = [self._split(text or "") for text in texts[at : at + TEXTS_AT_ONCE]]
            new = list(set(chain.from_iterable(split)).difference(self._known))
            self._learn(new)
            known = self._known.__getitem__
            for units in split:
                yield b"".join(map(known, units))
            full = len(self._known) > self._kept_words
            for unit in new:
                if full or len(unit) > KEPT_LENGTH:
                    del self._known[unit]


@lru_cache(maxsize=2)
def encoder(definition: str, kept_words: int) -> Encoder:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    return Encoder(definition, kept_words)


def definition(name: str, folder: str | None = None) -> str:
    """The JSON text of tokenizer file name in folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded(batch: pa.RecordBatch, tokenizer: str, end: int, kept_words: int = KEPT_WORDS) -> Iterator[bytes]:
    """The ids of each text of a batch, followed by the end id; null texts are empty."""
    tail = array("I", [end]).tobytes()
    texts = batch.column("text")
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        for ids in encoder(tokenizer, kept_words).encode(texts.slice(at, TEXTS_AT_ONCE).to_pylist()):
            yield ids + tail
