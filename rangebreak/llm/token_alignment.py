"""How the tokens of two tokenizers correspond over the same texts.

Every text is tokenised whole by both. Where a token of each ends at the same byte, a group ends: the
smallest runs of tokens that cover the same bytes. Two tokens are linked if their bytes overlap.

Shared ends before a space or punctuation, and after a line break, cut a text into windows, mostly of one
word. What a window's groups and links are depends only on its token ids, so each different window is
aligned once. How many documents hold a pair of ids linked is counted for pages of documents first; only a
page's different pairs are shuffled, and one key gets at most a row from each page, however frequent its
pair is.
"""

from __future__ import annotations

import functools
import hashlib
import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangebreak.llm.byte_bpe import byte_letters
from rangebreak.llm.graph import saved
from rangebreak.llm.text import pieces
from rangebreak.llm.word_encoder import word_encoder

#: Bytes of text on a page; a longer text has a page of its own.
PAGE_BYTES = 2 << 20
#: Tokens of windows that a worker remembers before it starts afresh.
REMEMBERED = 4_000_000
#: First bytes of tokens that start a window: all of ASCII but letters and digits.
_APART = {bytes([byte]) for byte in range(128) if not chr(byte).isalnum()}


def byte_level_tokens(definition: str) -> dict[int, bytes]:
    """The bytes of every id of a byte-level tokenizer, from its JSON."""
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    return {number: bytes(map(byte_of.__getitem__, entry)) for entry, number in json.loads(definition)["model"]["vocab"].items()}


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes of every id of a sentencepiece model with byte fallback."""
    def content(number: int) -> bytes:
        piece = model.id_to_piece(number)
        return bytes([int(piece[3:-1], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()
    return {number: content(number) for number in range(model.get_piece_size())}


def _lengths(tokens: dict[int, bytes]) -> np.ndarray:
    lengths = np.zeros(max(tokens) + 1, np.int64)
    lengths[[*tokens]] = [*map(len, tokens.values())]
    return lengths


class Aligner:
    """Aligns texts tokenised by a byte-level tokenizer (its JSON) and a sentencepiece model (its bytes)."""

    def __init__(self, definition: str, model: bytes):
        self._encoder = word_encoder(definition)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._tokens = byte_level_tokens(definition), piece_tokens(self._model)
        self._lengths = tuple(map(_lengths, self._tokens))
        self._sizes = tuple(lengths.tolist() for lengths in self._lengths)  # for one token at a time
        self._opens, self._closes = np.zeros((2, len(self._lengths[0])), bool)
        self._opens[[number for number, token in self._tokens[0].items() if token[:1] in _APART]] = True
        self._closes[[number for number, token in self._tokens[0].items() if token[-1:] == b"\n"]] = True
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._held = 0
        self._texts: list[str] = []
        self._n_groups, self._link_ends, self._links = array("q"), array("q", [0]), array("q")

    def _tokenised(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text by both tokenizers; none where their bytes are not the text's."""
        whole = [" " + text if text else "" for text in texts]
        pairs = zip(whole, self._encoder.encode(whole), self._model.encode([text or "" for text in texts], num_threads=1), strict=True)
        none, a_ids, b_ids = np.zeros(0, np.int64), [], []
        for text, a, b in pairs:
            content = text.encode()
            same = all(b"".join(map(tokens.__getitem__, ids)) == content
                       for tokens, ids in zip(self._tokens, (a.tolist(), b), strict=True))
            a_ids.append(a.astype(np.int64) if same else none)
            b_ids.append(np.array(b, np.int64) if same else none)
        return a_ids, b_ids

    def _learn(self, key: bytes) -> int:
        """Align a new window: its ids by the first tokenizer, -1, and its ids by the second."""
        ids = np.frombuffer(key, np.int32).tolist()
        cut = ids.index(-1)
        a, b = ids[:cut], ids[cut + 1:]
        a_sizes, b_sizes = self._sizes
        i, j, a_end, b_end = 0, 0, a_sizes[a[0]], b_sizes[b[0]]
        groups, links, a_from, b_from = [], [], 0, 0
        while True:
            links.append(a[i] << 32 | b[j])
            if a_end < b_end:
                i += 1
                a_end += a_sizes[a[i]]
            elif b_end < a_end:
                j += 1
                b_end += b_sizes[b[j]]
            else:
                i, j = i + 1, j + 1
                groups.append(",".join(map(str, a[a_from:i])) + "|" + ",".join(map(str, b[b_from:j])))
                if i == len(a):
                    break
                a_from, b_from = i, j
                a_end += a_sizes[a[i]]
                b_end += b_sizes[b[j]]
        self._links.extend(links)
        self._texts.append(";".join(groups))
        self._n_groups.append(len(groups))
        self._link_ends.append(len(self._links))
        self._held += len(ids)
        self._known[key] = number = len(self._known)
        return number

    def _windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of every window of texts that follow each other, and the bytes at which they end."""
        a_ends, b_ends = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
        anchors = a_ends[np.append(self._opens[a[1:]] | self._closes[a[:-1]], True)] if len(a) else a_ends
        at = np.minimum(np.searchsorted(b_ends, anchors), max(len(b_ends) - 1, 0))
        anchors = anchors[b_ends[at] == anchors]
        a_cuts, b_cuts = np.searchsorted(a_ends, anchors) + 1, np.searchsorted(b_ends, anchors) + 1
        order = np.arange(len(anchors))
        ids = np.full(len(a) + len(b) + len(anchors), -1, np.int32)
        b_before = np.concatenate([[0], b_cuts[:-1]]) if len(order) else b_cuts
        ids[np.arange(len(a)) + np.repeat(b_before + order, np.diff(a_cuts, prepend=0))] = a
        ids[np.arange(len(b)) + np.repeat(a_cuts + order + 1, np.diff(b_cuts, prepend=0))] = b
        raw, stops = ids.tobytes(), (4 * (a_cuts + b_cuts + order + 1)).tolist()
        keys = [raw[start:stop] for start, stop in zip([0, *stops], stops, strict=False)]
        known = self._known.get
        return np.array([self._learn(key) if (number := known(key)) is None else number for key in keys], np.int64), anchors

    def align(self, texts: list[str | None], keep_groups: bool) -> tuple[dict[str, list], dict[str, np.ndarray]]:
        """Counts and groups of each text, and its links.

        The links are the arrays pair (the different pairs of ids, as a << 32 | b), held (how many texts
        hold each), and, text by text, number (of the pair), times (how often it is linked there) and
        ends (where each text's part ends).
        """
        if self._held > REMEMBERED:
            self._forget()
        a_ids, b_ids = self._tokenised(texts)
        windows, anchors = self._windows(np.concatenate(a_ids), np.concatenate(b_ids))
        text_ends = np.cumsum([self._lengths[0][ids].sum() for ids in a_ids])
        cuts = np.searchsorted(anchors, text_ends, "right")
        names = [*map(self._texts.__getitem__, windows.tolist())]
        groups = [";".join(names[start:stop]) for start, stop in zip([0, *cuts], cuts, strict=False)]

        n_groups, link_ends = np.array(self._n_groups), np.array(self._link_ends)
        widths = np.diff(link_ends)[windows]
        text_of = np.repeat(np.arange(len(texts)), np.diff(cuts, prepend=0))
        upto = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[cuts], prepend=0)
        places = np.arange(widths.sum()) + np.repeat(link_ends[windows] - np.cumsum(widths) + widths, widths)
        pair, number = np.unique(np.array(self._links)[places], return_inverse=True)
        held_by, times = np.unique(np.repeat(text_of, widths) << 32 | number, return_counts=True)
        number = held_by & 0xFFFFFFFF
        counts = {"n_a": [*map(len, a_ids)], "n_b": [*map(len, b_ids)], "n_groups": upto(n_groups[windows]), "n_links": upto(widths),
                  "groups": groups if keep_groups else [None] * len(texts),
                  "groups_sha256": [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups]}
        return counts, {"pair": pair, "held": np.bincount(number, minlength=len(pair)), "number": number, "times": times,
                        "ends": np.searchsorted(held_by >> 32, np.arange(len(texts)), "right")}


@functools.lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of two tokenizers; a worker keeps it, with the windows it knows, from task to task."""
    return Aligner(definition, model)


def _counted(pages: DataFrame) -> DataFrame:
    """For every page, how many documents hold each of its pairs, and whether no pair of the same first id has more."""
    held = pages.select("page", F.posexplode(F.arrays_zip("pair", "held")).alias("place", "of")).select("page", "place", "of.*")
    counted = held.groupBy("pair").agg(F.sum("held").alias("count"))
    # A first id has at most as many pairs as the second vocabulary has entries.
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    counted = counted.select("pair", "count", (F.col("count") == most).alias("best"))
    return held.select("page", "place", "pair").join(counted, "pair").groupBy("page") \
        .agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("known")) \
        .select("page", F.col("known.count").alias("count"), F.col("known.best").alias("best"))


def align_tokens(spark: SparkSession, docs: DataFrame, definition: str, model: bytes, keep_groups: bool = True,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every whole text by two tokenizers, without special tokens.

    ``definition`` is the JSON of a byte-level tokenizer, which gets the text with a space before it;
    ``model`` is a sentencepiece model that adds this space itself. Returns one row per row of ``docs``:
    id_col, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair of ids is linked in as many
    documents as any pair of that first id), count_sum (the number of such documents, over all links),
    groups_sha256 and, with ``keep_groups``, groups: ids as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer changes, have no tokens: zeros and an empty string.
    Repeated rows count as documents of their own. Other columns are ignored.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for number, piece in enumerate(pieces(batches, most_bytes=PAGE_BYTES)):
            counts, links = aligner(definition, model).align(piece.column("text").to_pylist(), keep_groups)
            texts = pa.StructArray.from_arrays(
                [piece.column("id"), *[pa.array(counts[name], pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")],
                 pa.array(counts["groups_sha256"], pa.string()), pa.array(counts["groups"], pa.string())],
                ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups"])
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            kinds = {"pair": pa.int64(), "held": pa.int64(), "number": pa.int32(), "times": pa.int32(), "ends": pa.int32()}
            yield pa.RecordBatch.from_pydict({"page": pa.array([part | number], pa.int64()), "texts": whole(texts),
                                              **{name: whole(pa.array(links[name], kind)) for name, kind in kinds.items()}})

    text_type = (f"struct<id: {id_type}, n_a: long, n_b: long, n_groups: long, n_links: long, "
                 "groups_sha256: string, groups: string>")
    pages = saved(spark, rows.mapInArrow(align, f"page long, texts array<{text_type}>, pair array<long>, held array<long>, "
                                                "number array<int>, times array<int>, ends array<int>"), "alignments")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                value = lambda name, k=k, batch=batch: batch.column(name)[k].values
                number, times, ends = (value(name).to_numpy() for name in ("number", "times", "ends"))
                known = [np.zeros(0, np.int64) if not batch.column(name)[k].is_valid else
                         value(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("best", "count")]
                sums = [np.diff(np.concatenate([[0], np.cumsum(of[number] * times)])[ends], prepend=0) for of in known]
                yield pa.RecordBatch.from_arrays([*value("texts").flatten(), *map(pa.array, sums)],
                                                 ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups", "n_best", "count_sum"])

    found = pages.select("page", "texts", "number", "times", "ends").join(_counted(pages), "page", "left").mapInArrow(
        add_up, f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
                "n_best long, count_sum long")
    return found.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
                        *["groups"] * keep_groups)
