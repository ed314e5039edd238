"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

The rank file lists byte strings with their merge ranks. Each byte is written as one printable
character, each string becomes a piece scored by its negative rank, and the serialised model
neither normalises text nor marks spaces, so the library merges exactly by rank. A text is first
split into pre-tokens; every pre-token is encoded on its own. Decoding maps pieces back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from rangebreak.llm.text import pieces

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of pre-tokens whose ids a worker remembers before it starts afresh.
REMEMBERED = 2_000_000


def byte_letters() -> list[str]:
    """One printable character for each byte: printable Latin-1 as it is, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = itertools.count(256)
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_ranks(lines: list[str]) -> list[bytes]:
    """Byte strings in order of rank, from the lines of a rank file."""
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(str.split, lines) if token)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must count up from 0 without gaps")
    return [token for _, token in ranked]


def _field(number: int, kind: int, body: bytes) -> bytes:
    """One protocol-buffer field; kind 2 carries its length."""
    return _varint(number << 3 | kind) + (_varint(len(body)) if kind == 2 else b"") + body


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks; the unknown piece comes last."""
    letters = byte_letters()
    model = bytearray()
    for rank, token in enumerate(tokens):
        piece = "".join(letters[b] for b in token).encode()
        model += _field(1, 2, _field(1, 2, piece) + _field(2, 5, struct.pack("<f", -float(rank))))
    model += _field(1, 2, _field(1, 2, b"<unk>") + _field(2, 5, struct.pack("<f", 0.0)) + _field(3, 0, _varint(2)))
    off = (1 << 64) - 1  # -1: the model has no such piece
    trainer = (_field(3, 0, _varint(2)) + _field(4, 0, _varint(len(tokens) + 1)) + _field(40, 0, _varint(len(tokens)))
               + b"".join(_field(n, 0, _varint(off)) for n in (41, 42, 43)))
    model += _field(2, 2, trainer)
    model += _field(3, 2, _field(1, 2, b"identity") + b"".join(_field(n, 0, b"\0") for n in (3, 4, 5)))
    return bytes(model)


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self._tokens = tokens
        self._split = regex.compile(pattern)
        self._letters = dict(enumerate(byte_letters()))
        self._model = sentencepiece.SentencePieceProcessor(model_proto=build_model(tokens))
        self._known: dict[str, list[int]] = {}
        self._held = 0

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text. Every pre-token not yet known is encoded once, for all texts together."""
        split = [self._split.findall(text) for text in texts]
        fresh = set(itertools.chain.from_iterable(split)) - self._known.keys()
        if self._held > REMEMBERED:
            self._known, self._held = {}, 0
            fresh = set(itertools.chain.from_iterable(split))
        words = list(fresh)
        spelled = [word.encode().decode("latin-1").translate(self._letters) for word in words]
        self._known.update(zip(words, self._model.encode(spelled, num_threads=1) if words else [], strict=True))
        self._held += sum(map(len, words))
        known = self._known.__getitem__
        return [list(itertools.chain.from_iterable(map(known, words))) for words in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, tokens: list[bytes], pattern: str = PATTERN,
                     id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Token ids of every whole text and what they decode to.

    Returns id_col, n_tokens, token_ids (only with ``keep_ids``), ids_sha256 (decimal ids joined by
    commas) and decoded_sha256 (the decoded bytes). Null and empty texts have no tokens. Every row
    gives one row, repeated ids included; other columns of ``docs`` are ignored.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(tokens, pattern)
        for piece in pieces(batches):
            out: dict[str, list] = {"id": piece.column("id"), "n": [], "ids": [], "ids_sha": [], "text_sha": []}
            for ids in bpe.encode([text or "" for text in piece.column("text").to_pylist()]):
                out["n"].append(len(ids))
                out["ids"].append(ids if keep_ids else None)
                out["ids_sha"].append(hashlib.sha256(str(ids)[1:-1].replace(" ", "").encode()).hexdigest())
                out["text_sha"].append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [out["id"], pa.array(out["n"], pa.int64()), pa.array(out["ids"], pa.list_(pa.int32())),
                 pa.array(out["ids_sha"], pa.string()), pa.array(out["text_sha"], pa.string())],
                ["id", "n_tokens", "token_ids", "ids_sha256", "decoded_sha256"])

    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(encode, f"id {kind}, n_tokens long, token_ids array<int>, "
                                      "ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)
    return encoded if keep_ids else encoded.drop("token_ids")
