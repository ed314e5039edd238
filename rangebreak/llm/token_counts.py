"""Token counts of the fields and lines of a document.

A document's fields are joined by line feeds and encoded once, as a training run would see them. Each
token covers a span of bytes; sections (the lines of every field) do too. A token inside one section
counts there. A token that crosses a boundary counts for the section that holds most of its bytes,
the earlier one if they are equal. The counts of a document add up to its number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebreak.llm.byte_bpe import PATTERN
from rangebreak.llm.text import pieces


def allot(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """The section of every token. Both arrays hold the end bytes of spans that follow each other from 0."""
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends - 1, "right")
    chosen = first.copy()
    for token in np.flatnonzero(first != last):
        edges = np.clip(section_ends[first[token]:last[token] + 1], starts[token], token_ends[token])
        chosen[token] += np.argmax(np.diff(edges, prepend=starts[token]))
    return chosen


def count_tokens(docs: DataFrame, tokens: list[bytes], fields: list[str], pattern: str = PATTERN,
                 id_col: str = "doc_id") -> DataFrame:
    """Tokens of every line of every field.

    ``tokens`` is a byte-level BPE vocabulary in order of rank. Returns id_col, field, line (from 0),
    n_chars and n_tokens. A line includes the line feed that ends it. Null fields count as empty; an
    empty field has one line without characters.
    """
    rows = docs.select(docs[id_col].alias("id"), *[F.coalesce(docs[name].cast("string"), F.lit("")).alias(f"field{k}")
                                                   for k, name in enumerate(fields)]) \
        .withColumn("text", F.concat_ws("\n", *[f"field{k}" for k in range(len(fields))])) \
        .select("id", "text", F.array(*[F.octet_length(f"field{k}") for k in range(len(fields))]).alias("sizes"))
    sizes = np.array([len(token) for token in tokens])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                                     mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
        for piece in pieces(batches):
            parts = []
            for row, (text, widths) in enumerate(zip(piece.column("text").to_pylist(), piece.column("sizes").to_pylist(), strict=True)):
                data = np.frombuffer(text.encode(), np.uint8)
                field_ends = np.cumsum(np.array(widths) + 1)
                field_ends[-1] -= 1
                breaks = np.setdiff1d(np.flatnonzero(data == 10) + 1, field_ends)
                # A field's last line ends with the field, even if it is empty.
                ends = np.concatenate([breaks, field_ends])
                field = np.concatenate([np.searchsorted(field_ends, breaks), np.arange(len(fields))])
                order = np.lexsort((field, ends))
                ends, field = ends[order], field[order]
                held = allot(np.cumsum(sizes[encoding.encode_ordinary(text)]), ends) if text else np.zeros(0, int)
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[ends]
                line = np.arange(len(ends)) - np.searchsorted(field, field)
                parts.append((np.full(len(ends), row), field, line, np.diff(chars, prepend=0), np.bincount(held, minlength=len(ends))))
            row, field, line, chars, n = map(np.concatenate, zip(*parts, strict=True))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(pa.array(row)), pa.array(np.array(fields, object)[field], pa.string()),
                 pa.array(line, pa.int32()), pa.array(chars, pa.int32()), pa.array(n, pa.int32())],
                ["id", "field", "line", "n_chars", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, field string, line int, n_chars int, n_tokens int").withColumnRenamed("id", id_col)
