"""Byte-level BPE of the tokenizers library, with every word encoded once.

The library spends most of its time on splitting a text and keeping its offsets. Here texts are cut where
the tokenizer splits them whatever else they hold: mostly into words, with the space before them, and
punctuation. These repeat, so the library's model merges the bytes of each new one only.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
import pyarrow as pa
import regex
import tokenizers

from rangebreak.llm.byte_bpe import PATTERN, byte_letters
from rangebreak.llm.text import flat

#: Bytes of words whose ids a worker remembers before it starts afresh.
REMEMBERED = 8_000_000
#: Latin letters have kept their classes for many versions of Unicode, so every library splits them alike.
_LATIN = re.compile("[\0-ɏ]*")

#: Kinds of bytes. Characters that are neither ASCII nor Latin letters are of the kind OTHER.
OTHER, LETTER, DIGIT, MARK, APOSTROPHE, SPACE, BREAK = range(7)
_KINDS = bytearray([OTHER] * 33 + [MARK] * 94 + [OTHER] + [LETTER] * 64 + [OTHER] * 3 + [LETTER] * 7 + [OTHER] * 54)
_KINDS[65:91] = _KINDS[97:123] = [LETTER] * 26
_KINDS[48:58], _KINDS[9:14], _KINDS[39], _KINDS[32] = [DIGIT] * 10, [BREAK] * 5, APOSTROPHE, SPACE


def _visible(kind: int) -> bool:
    return LETTER <= kind <= APOSTROPHE


def _splits(pair: int) -> int:
    """Where every text is split at two kinds, given as first << 3 | second: 1 between them, 2 before the first, 3 both."""
    a, b = pair >> 3, pair & 7
    if _visible(a):  # an apostrophe may belong to the letters behind it
        return int(b in (SPACE, BREAK) or _visible(b) and a != APOSTROPHE and min(a, MARK) != min(b, MARK))
    # The last white space before a word stands apart from the rest, and only a space is part of the word.
    return {SPACE: 2, BREAK: 3}.get(a, 0) if _visible(b) else 0


_SPLITS = bytes(map(_splits, range(64))).ljust(256, b"\0")


def _translated(values: np.ndarray, table: bytes) -> np.ndarray:
    """The table's entry for each byte; much faster than an index into an array."""
    return np.frombuffer(bytearray(values.tobytes().translate(table)), np.uint8)


def cut_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts, given as UTF-8 bytes and their bounds, can be cut without a change to their tokens.

    The ends of the texts are among them.
    """
    kinds = _translated(data, _KINDS)
    leads = np.flatnonzero(data >= 0xC2)
    first, second = data[leads], data[leads + 1]
    others = leads[(first > 0xC9) | (first == 0xC2) | (first == 0xC3) & ((second == 0x97) | (second == 0xB7))]  # × and ÷
    sizes = 2 + (data[others] >= 0xE0) + (data[others] >= 0xF0)
    for k in range(4):
        kinds[others[sizes > k] + k] = OTHER
    pairs = kinds[:-1] << 3 | kinds[1:]
    pairs[bounds[(bounds > 0) & (bounds < len(data))] - 1] = 0
    splits = _translated(pairs, _SPLITS)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = splits & 1
    cut[:-2] |= splits > 1
    cut[bounds] = True
    return np.flatnonzero(cut)


class WordEncoder:
    """Encodes texts as the tokenizer would, without special tokens; their strings are plain text.

    ``definition`` is the JSON of a byte-level tokenizer that splits by its usual pattern and does not
    normalise texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._split = regex.compile(PATTERN).findall
        self._letters = dict(enumerate(byte_letters()))
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids, self._ends = array("I"), array("q", [0])
        self._held = 0

    def _merge(self, part: str) -> list[int]:
        """The ids of what the tokenizer does not split further."""
        letters = part.encode().decode("latin-1").translate(self._letters)
        return [token.id for token in self._model.tokenize(letters)]

    def _learn(self, word: bytes) -> int:
        """Encode a new word; returns its number."""
        text = word.decode()
        name = text.removeprefix(" ")
        if name.isascii() and name.isalpha():  # the commonest kind, and the quickest to spell
            letters = name if name is text else self._letters[32] + name
            ids = [token.id for token in self._model.tokenize(letters)]
        elif not _LATIN.fullmatch(name):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        elif name.isalpha():
            ids = self._merge(text)
        else:
            ids = [number for part in self._split(text) for number in self._merge(part)]
        self._ids.extend(ids)
        self._ends.append(len(self._ids))
        self._held += len(word)
        self._known[word] = number = len(self._known)
        return number

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        if self._held > REMEMBERED:
            self._forget()
        data, bounds = flat(pa.array(texts, pa.large_string()))
        if not len(data):
            return [np.zeros(0, np.uint32) for _ in texts]
        cuts = cut_points(data, bounds)
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        numbers = [*map(self._known.get, different)]
        numbers = [self._learn(word) if number is None else number for word, number in zip(different, numbers, strict=True)]
        numbers = np.array(numbers)[words.indices.to_numpy()]
        ends = np.frombuffer(self._ends, np.int64)
        starts, sizes = ends[numbers], ends[numbers + 1] - ends[numbers]
        after = np.cumsum(sizes)
        ids = np.frombuffer(self._ids, np.uint32)[np.arange(after[-1]) + np.repeat(starts - after + sizes, sizes)]
        stops = np.concatenate([[0], after])[np.searchsorted(cuts, bounds)]
        return [ids[start:stop] for start, stop in zip(stops, stops[1:], strict=False)]


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a definition; a worker keeps it, with the words it knows, from task to task."""
    return WordEncoder(definition)
