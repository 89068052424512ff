"""Tests for the query jobs on the sample tables and on empty tables."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import to_multiset
from tests.llm.test_tokens import make_tiktoken_encoding
from tickloom.llm import queries, queries_sql
from tickloom.llm.byte_bpe import ByteVocabulary
from tickloom.llm.fingerprints import IMatchSettings
from tickloom.llm.vector_codes import QuantizationSettings

WITH_SQL = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.embedding_duplicates: queries_sql.EMBEDDING_DUPLICATES,
    queries.warc_round_trip: queries_sql.WARC_ROUND_TRIP,
    queries.collocations: queries_sql.COLLOCATIONS,
}
WITHOUT_SQL = [
    queries.token_counts,
    queries.toxicity_scores,
    queries.repeated_substrings,
    queries.language_model_scores,
    queries.byte_bpe_round_trip,
    queries.document_languages,
    queries.document_fingerprints,
    queries.vector_codes,
]


@pytest.fixture(scope="module")
def larger_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.01"))


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("job", WITH_SQL)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), run_sql(WITH_SQL[job], sample_dir))


@pytest.mark.parametrize("job", [*WITH_SQL, *WITHOUT_SQL])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_repeated_substrings_summary_matches_brute_force(spark, sample_dir):
    docs = read(sample_dir, "documents")
    expected = brute_force.remove_repeated_spans(list(zip(docs.doc_id, docs.text)), 100)
    assert to_multiset(queries.repeated_substrings(spark, sample_dir)) == to_multiset(
        (doc_id, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, size, spans, kept_bytes in expected
    )


def test_byte_bpe_summary_matches_tiktoken(spark, sample_dir):
    docs = read(sample_dir, "documents")
    ranks = ByteVocabulary.load(queries.tokenizer_file(queries.BYTE_RANKS)).ranks
    encoded = make_tiktoken_encoding(ranks).encode_ordinary_batch(list(docs.text))
    assert to_multiset(queries.byte_bpe_round_trip(spark, sample_dir)) == to_multiset(
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(text.encode()),
        )
        for doc_id, text, ids in zip(docs.doc_id, docs.text, encoded)
    )


def test_tokens_and_bytes_are_counted(spark, sample_dir):
    docs = read(sample_dir, "documents")
    model = SentencePieceProcessor(
        model_file=str(queries.tokenizer_file(queries.PIECE_MODEL))
    )
    counts = [len(ids) for ids in model.encode(list(docs.text))]
    assert min(counts) < 4096 < max(counts)
    assert to_multiset(queries.token_counts(spark, sample_dir)) == to_multiset(
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in zip(docs.doc_id, docs.text, counts)
    )


def test_detects_injected_near_duplicate_embeddings(spark, sample_dir, tmp_path):
    vectors = read(sample_dir, "embeddings")
    rng = np.random.default_rng(1)
    perturbed = [
        x + np.float32(rng.normal(0, 0.2 * x.std(), len(x))) for x in vectors.embedding
    ]
    combined = pd.concat(
        [vectors, vectors.assign(vec_id=vectors.vec_id + 10**6, embedding=perturbed)]
    )
    combined.to_parquet(tmp_path / "embeddings.parquet", index=False)
    expected = run_sql(queries_sql.EMBEDDING_DUPLICATES, str(tmp_path))
    assert 0.2 < np.mean(expected["n_links"]) < 0.9
    assert_same_rows(queries.embedding_duplicates(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("job", "folds", "fold"),
    [
        (queries.toxicity_scores, 5, 0),
        (queries.language_model_scores, 7, 2),
        (queries.document_languages, 5, 0),
    ],
)
def test_held_out_rows_do_not_leak_into_training(
    spark, sample_dir, tmp_path, job, folds, fold
):
    """Overwriting held-out texts, languages and labels must not change training-row results."""
    overrides = {
        "documents": {"text": "made up " * 99, "lang": "xx"},
        "labels": {"toxic": 1},
    }
    for name, values in overrides.items():
        rows = read(sample_dir, name)
        is_held_out = [
            zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in rows.doc_id
        ]
        rows.loc[is_held_out, list(values)] = list(values.values())
        rows.to_parquet(tmp_path / f"{name}.parquet")
    assert_same_rows(
        *(job(spark, str(x)).where("NOT held_out") for x in (sample_dir, tmp_path))
    )


def test_held_out_toxicity_recall_and_false_positive_rate(spark, larger_dir):
    scored = queries.toxicity_scores(spark, larger_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(read(larger_dir, "labels"))
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.7
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.03


def test_held_out_language_id_accuracy(spark, larger_dir):
    predictions = (
        queries.document_languages(spark, larger_dir).where("held_out").toPandas()
    )
    held_out = predictions.merge(read(larger_dir, "documents"))
    assert (held_out.lang_pred == held_out.lang).mean() > 0.95


def test_language_model_beats_unigram_baseline_on_held_out_text(spark, larger_dir):
    held_out = (
        queries.language_model_scores(spark, larger_dir).where("held_out").toPandas()
    )
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_fingerprints_match_brute_force(spark, sample_dir):
    docs = read(sample_dir, "documents")
    settings = IMatchSettings()
    lexicon = brute_force.build_lexicon(list(docs.text), settings)
    assert to_multiset(queries.document_fingerprints(spark, sample_dir)) == to_multiset(
        (doc_id, brute_force.fingerprint(text, lexicon, settings))
        for doc_id, text in zip(docs.doc_id, docs.text)
    )


def test_vector_codes_aggregate_error_by_label(spark, sample_dir, tmp_path):
    vectors = queries.read_table(spark, sample_dir, "embeddings")
    partly_labelled = vectors.selectExpr(
        "vec_id", "embedding", "if(label < 4, NULL, label) AS label"
    )
    partly_labelled.write.parquet(str(tmp_path / "embeddings.parquet"))
    encoded, codebooks = brute_force.vector_codes(
        partly_labelled.collect(), QuantizationSettings()
    )
    digest = sha256(",".join(map(str, codebooks.flat)).encode())
    error_by_label = Counter()
    for _, label, _, error in encoded:
        error_by_label[label] += error
    assert to_multiset(queries.vector_codes(spark, str(tmp_path))) == to_multiset(
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, label, code, error in encoded
    )
