"""Token shards and token alignment against plain versions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rangebreak.llm import token_alignment, token_shards
from rangebreak.llm.queries import tokenizer_file
from rangebreak.llm.wavelet import BLOCK, WaveletMatrix
from rangebreak.llm.word_encoder import WordEncoder, word_encoder

DOCS = "doc_id long, text string, id string, page int, number int"  # extra columns with names the operators use inside
TEXTS = ["plain words, twice: plain words", None, "", " ", "\n\n", "two  spaces\n and\tmore ", "été 日本語 😀", "x" * 20_000,
         "word " * 5_000, "<|endoftext|> </s> stay text", "a▁b", "same text", "same text", "don't 123,456"]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_file()


@pytest.fixture(scope="module")
def plain(definition):
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


def table(spark, texts):
    return spark.createDataFrame([(i, text, "other", 0, 0) for i, text in enumerate(texts)], DOCS).repartition(3)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from([*"ab Zé×÷ 19.,'\"( \n\t\r\x1c\x85\xa0\u2003\u3000日😀—Я\u0301²ªµ", "'s", "'ll", "<|endoftext|>"])).map("".join), max_size=4))
def test_words_encoded_on_their_own_give_the_tokens_of_the_text(definition, plain, texts):
    assert [ids.tolist() for ids in word_encoder(definition).encode(texts)] == [plain(text).ids for text in texts]


def test_a_word_is_encoded_once_whatever_stands_beside_it(definition):
    merged = []

    class Model:
        def tokenize(self, letters):
            merged.append(letters)
            return model.tokenize(letters)

    encoder = WordEncoder(definition)
    model, encoder._model = encoder._model, Model()
    encoder.encode(["a word, a word. a word; a word\nand été.\nand été,\nand (word) word"])
    encoder.encode(["a word! a word\tand"])
    assert len(merged) == len(set(merged))


def test_a_word_is_aligned_once_whatever_stands_beside_it(definition):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        aligner = token_alignment.Aligner(definition, file.read())
    aligner.align(["word, word. word; word! word\nand and, and"], True)
    assert {len(key) for key in aligner._known} == {12}  # an id of each tokenizer and what divides them


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 20), max_size=3 * BLOCK), st.integers(0, 31))
def test_wavelet_matrix_answers_like_the_sequence_itself(numbers, wanted):
    matrix = WaveletMatrix.of(np.array(numbers, np.uint32), 5)
    assert matrix.numbers().tolist() == numbers == matrix.access(np.arange(len(numbers))).tolist()
    assert matrix.find(wanted).tolist() == [at for at, number in enumerate(numbers) if number == wanted]
    half = len(numbers) // 2
    assert (matrix.count(wanted), matrix.count(wanted, half)) == (numbers.count(wanted), numbers[:half].count(wanted))


@pytest.mark.parametrize("shard_tokens", [300, 1 << 22])
def test_shards_hold_every_document_in_order(spark, definition, plain, tmp_path, shard_tokens):
    path = str(tmp_path / "shards")
    token_shards.write_shards(table(spark, TEXTS), definition, path, end_id=2, shard_tokens=shard_tokens)
    got, start = token_shards.read_documents(spark, path).orderBy("doc_id").collect(), 0
    assert len(got) == len(TEXTS)
    for row, text in zip(got, TEXTS, strict=True):
        ids = [*plain(text or "").ids, 2]
        assert (row.start, row.n_tokens, row.token_ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    wanted = plain(" word").ids[0]
    assert {(row.doc_id, row.position) for row in token_shards.find_token(spark, path, wanted).collect()} == {
        (doc, at) for doc, text in enumerate(TEXTS) for at, token in enumerate(plain(text or "").ids) if token == wanted}


def test_rows_that_share_an_id_or_have_none_are_all_kept(spark, definition, tmp_path):
    docs = spark.createDataFrame([(None, "first"), (7, "b"), (7, "b"), (7, None)], "doc_id long, text string")
    token_shards.write_shards(docs, definition, str(tmp_path / "some"), end_id=2)
    rows = token_shards.read_documents(spark, str(tmp_path / "some")).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, 7, 7, 7] and [row.start for row in rows] == [0, *np.cumsum([row.n_tokens for row in rows])[:-1]]
    token_shards.write_shards(docs.limit(0), definition, str(tmp_path / "none"), end_id=2)
    assert token_shards.read_documents(spark, str(tmp_path / "none")).count() == 0


def covered(tokens):
    """Start and end byte of tokens that follow each other."""
    ends = np.cumsum([len(token) for token in tokens]).tolist()
    return [*zip([0, *ends], ends, strict=False)]


def test_alignment_equals_comparing_all_tokens(spark, definition, plain):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    contents = token_alignment.byte_level_tokens(definition), token_alignment.piece_tokens(pieces)
    wanted, links = {}, {}
    for doc, text in enumerate(TEXTS):
        a, b = (plain(" " + text).ids, pieces.encode(text)) if text else ([], [])
        spelled = [[content[number] for number in ids] for content, ids in zip(contents, (a, b), strict=True)]
        if not text or any(b"".join(tokens) != (" " + text).encode() for tokens in spelled):
            wanted[doc], links[doc] = (0, 0, 0, 0, ""), []
            continue
        (a_spans, b_spans), groups = map(covered, spelled), []
        start = 0
        for end in sorted({end for _, end in a_spans} & {end for _, end in b_spans}):
            groups.append("|".join(",".join(str(number) for number, span in zip(ids, spans, strict=True) if start <= span[0] < end)
                                   for ids, spans in ((a, a_spans), (b, b_spans))) if len(text) < 1000 else "")
            start = end
        first = 0
        for i, (a_start, a_end) in enumerate(a_spans):
            first = next(j for j in range(first, len(b)) if b_spans[j][1] > a_start)
            for j in range(first, len(b)):
                if b_spans[j][0] >= a_end:
                    break
                links.setdefault(doc, []).append((a[i], b[j]))
        wanted[doc] = len(a), len(b), len(groups), len(links[doc]), ";".join(groups)
    held = Counter(pair for pairs in links.values() for pair in set(pairs))
    best = {}
    for (first, _), count in held.items():
        best[first] = max(best.get(first, 0), count)

    got = token_alignment.align_tokens(spark, table(spark, TEXTS), definition, model).collect()
    assert sorted(row.doc_id for row in got) == [*range(len(TEXTS))]
    for row in got:
        counts, groups = wanted[row.doc_id][:4], wanted[row.doc_id][4]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == counts
        if len(TEXTS[row.doc_id] or "") < 1000:
            assert row.groups == groups
        assert row.groups_sha256 == (hashlib.sha256(row.groups.encode()).hexdigest() if row.groups else "")
        pairs = links[row.doc_id]
        assert (row.n_best, row.count_sum) == (sum(held[pair] == best[pair[0]] for pair in pairs), sum(held[pair] for pair in pairs))
    assert wanted[10][0] == 0  # a text with the sign that marks spaces cannot be told from one with a space
    assert token_alignment.align_tokens(spark, table(spark, TEXTS).limit(0), definition, model).count() == 0
