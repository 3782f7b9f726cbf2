"""Token ids of whole texts by a tokenizers file, word by word.

The vocabulary's tokens never cross white space, and its normaliser treats words alike
wherever they stand.  So each distinct word is encoded once and then looked up.
"""

from __future__ import annotations

import codecs
import functools
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
#: Words kept at once; the older half goes when they are more, and is encoded anew if met again.
#: Spark keeps Python processes for later stages, and these words with them.
REMEMBERED = 400_000
#: Python also splits at these, the tokenizer does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Words that the normaliser only lower-cases: letters, then perhaps one run of marks.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|%$&*#()-]*)")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@functools.cache
def byte_letters() -> dict[int, str]:
    """Printable stand-ins for bytes in byte-level vocabularies: themselves, or U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@functools.cache
def _letter_table() -> str:
    return "".join(byte_letters()[b] for b in range(256))


def as_letters(text: str) -> str:
    """The text's UTF-8 bytes, each as its printable stand-in."""
    return codecs.charmap_decode(text.encode(), "strict", _letter_table())[0]


def in_groups(batches: Iterable[pa.RecordBatch], most: int = 1 << 18) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts (null as empty) of the first two columns, in groups of about ``most`` characters."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(name)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= most or len(texts) >= 10_000:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def new_ones(found: set, known: dict) -> list:
    """Members of ``found`` that ``known`` lacks, at a cost that doesn't grow with ``known``."""
    return [x for x in found if x not in known]


def forget_half(known: dict) -> None:
    """Drop the older half of the entries."""
    for key in list(known)[:len(known) // 2]:
        del known[key]


def _lowered(text: str) -> str:
    """The text in lower case if all its letters are lower-cased one by one and never compose with others."""
    if not text.isascii():
        try:
            text.encode("latin-1")  # much faster than a pattern that looks for other letters
        except UnicodeEncodeError:
            return text
    return text.lower()


class WordEncoder:
    """Encodes texts to ids, given as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of the whole text, without special tokens."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of every text.  New words of all texts are learned together."""
        known = self._words
        if len(known) > REMEMBERED:
            forget_half(known)
        if len(self._pieces) > REMEMBERED:
            forget_half(self._pieces)
        words = [[] if any(s in t for s in _SEPARATORS) else _lowered(t).split() for t in texts]
        self._learn(set(new_ones(set().union(*words), known)))
        return [b"".join(map(known.__getitem__, own)) if own or not text
                else _packed(self._tokenizer.encode(text, add_special_tokens=False).ids) for text, own in zip(texts, words)]

    def _learn(self, words: set[str]) -> None:
        plain = {word: found.groups() for word in words if (found := _PLAIN.fullmatch(word))}
        pieces = self._pieces
        parts = {letters.lower() for letters, _ in plain.values()}.union(marks for _, marks in plain.values())
        for piece in new_ones(parts, pieces):
            pieces[piece] = _packed([t.id for t in self._model.tokenize(piece if piece.isascii() else as_letters(piece))])
        self._words.update({word: pieces[letters.lower()] + pieces[marks] for word, (letters, marks) in plain.items()})
        other = new_ones(words, plain)
        for word, found in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self._words[word] = _packed(found.ids)


class _Packers(dict):
    """For each length, a function that packs so many ids, little-endian and 32 bits each."""

    def __missing__(self, length: int) -> Callable[..., bytes]:
        pack = struct.Struct(f"<{length}I").pack
        if length < 64:
            self[length] = pack
        return pack


PACK = _Packers()


def _packed(ids: list[int]) -> bytes:
    return PACK[len(ids)](*ids)


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python process, so that it keeps its words between tasks."""
    return WordEncoder(path)
