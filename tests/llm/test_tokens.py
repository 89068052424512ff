"""Token counts match SentencePiece, and byte-level BPE matches tiktoken."""

import random
from functools import cache

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm import corpora
from tests.llm.corpora import to_multiset, documents, with_edge_case_rows
from tickloom.llm import byte_bpe
from tickloom.llm.byte_bpe import ByteVocabulary
from tickloom.llm.merging import merge_pairs
from tickloom.llm.queries import BYTE_RANKS, PIECE_MODEL, tokenizer_file
from tickloom.llm.token_counts import PieceVocabulary, count_tokens
from tickloom.llm.word_splitting import character_kinds, split_words

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "   \n\r\t''stremvlld aA1é٣日🙂.;)▁ \x1f"

kinds = cache(character_kinds)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_mixed_rows() -> list[tuple]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(80))) for _ in range(300)
    ]
    long_words = [
        " " + "".join(rng.choices("theorni", k=length))
        for length in (254, 255, 256, 5000)
    ]
    return with_edge_case_rows(
        [*random_texts, *long_words, " ".join(corpora.words(rng, 500) * 200)]
    )


def test_pairs_merge_by_rank_then_left_to_right():
    assert merge_pairs("aaa", {"aa": 0}) == (1, [2, 0, 3])
    assert merge_pairs("abc", {"ab": 1, "bc": 0}) == (1, [1, 3, 0])
    assert merge_pairs("abcd", {"ab": 0, "cd": 1, "abcd": 2}) == (3, [4, 0, 0, 0])
    assert merge_pairs("", {}) == (0, [])


def test_token_counts_match_sentencepiece(spark):
    rows = make_mixed_rows()
    vocabulary = PieceVocabulary.load(tokenizer_file(PIECE_MODEL))
    model = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))
    docs = documents(spark, rows).selectExpr("*", "'stale' AS n_tokens")
    result = count_tokens(docs, vocabulary)
    assert result.columns == docs.columns
    expected = [(doc_id, len(model.encode(text or ""))) for doc_id, text in rows]
    assert to_multiset(result.select("doc_id", "n_tokens")) == to_multiset(expected)
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS, max_size=12) | st.text(max_size=5),
        min_size=1,
        max_size=4,
    )
)
def test_split_words_matches_pretokenizer_regex(texts):
    words = split_words(pa.array(texts), kinds())
    decoded_words = [
        words.symbols[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    words_by_text = [
        decoded_words[a:b] for a, b in zip(words.offsets, words.offsets[1:])
    ]
    assert words_by_text == [regex.findall(PATTERN, text) for text in texts]


@pytest.mark.parametrize("shared_words", [0, 700])
def test_token_ids_match_tiktoken_and_round_trip(spark, shared_words):
    rows = make_mixed_rows()
    vocabulary = ByteVocabulary.load(tokenizer_file(BYTE_RANKS))
    reference = make_tiktoken_encoding(vocabulary.ranks)
    docs = documents(spark, rows)
    encoded = byte_bpe.encode(
        docs.selectExpr("*", "'stale' AS ids"), vocabulary, shared_words
    )
    assert encoded.columns == [*docs.columns, "ids"]
    result = byte_bpe.decode(encoded, vocabulary).select(
        "doc_id", "runs", "ids", "decoded"
    )
    assert to_multiset(result) == to_multiset(
        (doc_id, "runs", reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("scalar-subquery") == 2
    assert not regex.search(
        r"scalar-subquery#\d+ \[\] AS", plan
    ), "it is copied into every row"
    assert plan.count("aggregate(") == 1 and len(plan) < 100_000


def test_supports_ranks_that_differ_from_merge_order(spark):
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"aaa",
        b"abab",
        b"aa",
        b"ab",
        b"bbab",
    ]
    vocabulary = ByteVocabulary({token: rank for rank, token in enumerate(tokens)})
    rng = random.Random(2)
    reference = make_tiktoken_encoding(vocabulary.ranks)
    texts = [
        "bbab",
        *("".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(200)),
    ]
    encoded = byte_bpe.encode(documents(spark, enumerate(texts)), vocabulary)
    assert to_multiset(encoded.select("text", "ids")) == to_multiset(
        (t, reference.encode_ordinary(t)) for t in texts
    )
    assert byte_bpe.encode(documents(spark, []), vocabulary).collect() == []
    assert byte_bpe.encode(documents(spark, [(1, None)]), vocabulary).first().ids == []
