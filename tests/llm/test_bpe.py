import base64
import hashlib
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rasterloom.llm import queries
from rasterloom.llm.arrays import RaggedArray
from rasterloom.llm.bpe import decode_ids, encode_texts
from rasterloom.llm.pair_merging import Encoder
from rasterloom.llm.pretokenizer import piece_offsets
from rasterloom.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def vocabulary(name=queries.TOKENIZER_RANKS):
    return Vocabulary.from_rank_file(queries.tokenizer_file(name))


@cache
def library(name=queries.TOKENIZER_RANKS):
    lines = queries.tokenizer_file(name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_utf8(texts):
    return RaggedArray.from_bytes(pa.array(texts, pa.string()))


@given(st.lists(st.text("''  \n\t \x1cstrevmldS1٣.é日🙂", max_size=14), max_size=5))
@settings(max_examples=1500, deadline=None)
def test_pretokenizer_matches_regex(texts):
    data = encode_utf8(texts)
    pieces = RaggedArray(data.values, piece_offsets(data)).to_binary().to_pylist()
    assert pieces == [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]


def test_code_point_encoding_matches_tiktoken():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x32400),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    texts = [
        "".join(f"{chr(p)}'s {chr(p)}1\n\n{chr(p)}" for p in code_points[k::50])
        for k in range(50)
    ]
    ids = Encoder(vocabulary()).encode(encode_utf8(texts)).to_lists().to_pylist()
    assert ids == [library().encode_ordinary(text) for text in texts]


@pytest.mark.parametrize(
    "name", [queries.TOKENIZER_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def test_short_long_and_cached_pieces_match_tiktoken(name):
    texts = [
        unit * n
        for unit in ("a", "the", "=", " ", "0", "日本")
        for n in (1, 7, 16, 48, 49, 700)
    ]
    texts += [random_text(1, 400).replace(" ", ""), *filter(None, EDGE_CASE_TEXTS)]
    encoder = Encoder(vocabulary(name))
    for batch in (texts * 2, texts[::-1], [""]):
        ids = encoder.encode(encode_utf8(batch)).to_lists().to_pylist()
        assert ids == [library(name).encode_ordinary(text) for text in batch]


def test_query_matches_tiktoken(spark, corpus, texts):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = (
        (doc_id, text or "", library().encode_ordinary(text or ""))
        for doc_id, text in texts
    )
    result = queries.token_round_trip(spark, corpus)
    assert count_rows(result) == Counter(
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    )
    assert "Exchange" not in get_executed_plan(result)


def test_round_trip_and_offsets_for_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(2, 200_000)]
    rows = [*enumerate(texts), (4, texts[4])]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result = decode_ids(encode_texts(docs_df, vocabulary()), vocabulary()).collect()
    assert sorted(row.doc_id for row in result) == sorted(doc_id for doc_id, _ in rows)
    for row in result:
        data = (texts[row.doc_id] or "").encode()
        assert (row.decoded, row.page) == (data, "theirs")
        slices = [
            data[start:end] for start, end in zip(row.offsets, [*row.offsets[1:], None])
        ]
        assert slices == library().decode_tokens_bytes(row.ids)


def test_decode_skips_unknown_and_null_ids(spark):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 10**6, 65])], "n int, ids array<int>"
    )
    assert count_rows(decode_ids(ids_df, vocabulary()), "n", "decoded") == {
        (1, b""): 1,
        (2, b"ab"): 1,
    }


def test_empty_table(spark):
    assert (
        decode_ids(
            encode_texts(documents(spark, []), vocabulary()), vocabulary()
        ).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_tokenizer_json(queries.tokenizer_file("word_bpe_49k.json"))
