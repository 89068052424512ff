"""Tests covering every stage of the corpus pipeline. Documents and insults are synthetic."""

import random

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import to_multiset
from tickloom.llm.byte_bpe import ByteVocabulary, decode
from tickloom.llm.queries import BYTE_RANKS, tokenizer_file


def test_removes_injected_bad_data_and_encodes_the_rest(spark, tmp_path):
    rng = random.Random(15)
    clean = list(
        enumerate(
            [corpora.random_text(rng, 80) for _ in range(60)]
            + corpora.EDGE_CASE_TEXTS[:2]
        )
    )
    clean += [
        (None, corpora.EDGE_CASE_TEXTS[9]),
        (99, " ".join(rng.choices(clean[9][1], k=50))),
    ]
    clean += [(98, " ".join(rng.choices(corpora.words(rng, 500), k=60_000)))]
    toxic = [
        (100 + i, corpora.random_text(rng, 30) + " stupid idiot") for i in range(20)
    ]
    benchmark_text = corpora.random_text(rng, 12)
    passage = "<" + "".join(rng.choices("0123456789", k=200)) + ">"
    injected = [
        (200, "what a 5tup1d i d i o t"),
        (201, clean[0][1] + " again"),
        (202, "first " + passage),
        (203, "second" + passage + " ends"),
        (204, "asked: " + benchmark_text),
        clean[1],
    ]
    docs = corpora.documents(spark, clean + toxic + injected)
    docs = docs.selectExpr(
        "*", "string(NULL) lang", "'web' source", "bigint(NULL) n_chars"
    )
    labels = [(row[0], 0) for row in clean] + [(row[0], 1) for row in toxic]
    for name, table in {
        "documents": docs,
        "labels": corpora.table(spark, labels, "doc_id long, toxic int"),
        "benchmark": corpora.table(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        *docs.drop("text").columns,
        "ids",
        "n_tokens",
        "round_trips",
    ]
    assert result.selectExpr("every(round_trips)").first()[0]
    decoded = decode(result, ByteVocabulary.load(tokenizer_file(BYTE_RANKS)))
    assert to_multiset(
        decoded.selectExpr("doc_id", "string(decoded)", "n_chars")
    ) == to_multiset(
        (doc_id, text or "", None if text is None else len(text))
        for doc_id, text in [*clean, injected[2], (203, "second ends")]
    )


def test_existing_output_columns_are_overwritten(spark, empty_dir):
    docs = corpora.documents(spark, [(1, "a b")])
    stale = docs.selectExpr("*", "'x' AS ids", "'y' AS n_tokens", "'z' AS round_trips")
    row = corpus_pipeline.as_token_ids(spark, stale, empty_dir).first()
    assert list(row.asDict()) == stale.drop("text").columns
    assert (len(row.ids), row.n_tokens, row.round_trips) == (2, 2, True)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []


def test_toxicity_stage_uses_all_training_labels(spark, tmp_path, monkeypatch):
    docs = spark.range(40_000, numPartitions=2).selectExpr(
        "id AS doc_id", "'kind' AS text"
    )
    docs.selectExpr("doc_id", "0 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    monkeypatch.setattr(corpus_pipeline, "drop_toxic", lambda _, model: model)
    model = corpus_pipeline.without_toxic(spark, docs, str(tmp_path))
    n_training = docs.filter("crc32(binary(string(doc_id))) % 5 != 0").count()
    assert sum(model.grams["count"].to_pylist()) == n_training * len("kind ")
