"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Every stage takes the session, the previous stage's output, and the input directory. All but the
last preserve the input columns. Null and empty texts pass every filter and produce no token ids,
duplicate rows are deduplicated, and an empty table gives an empty result. Texts are never
truncated. Ties between documents are broken by ascending id, with nulls last. Extra columns pass
through unchanged, except for `n_chars`, `ids`, `n_tokens` and `round_trips`, which the stages
overwrite.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.byte_bpe import ByteVocabulary, decode, encode
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.queries import (
    BYTE_RANKS,
    fit_on_training_labels,
    read_table,
    tokenizer_file,
)
from tickloom.llm.repeated_spans import remove_repeated_text
from tickloom.llm.tables import RollingCheckpoint, text_or_empty
from tickloom.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`.

    Each row is scored independently on its full text. Unless the labels include both classes,
    all rows get the same score.
    """
    return drop_toxic(docs, fit_on_training_labels(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingle similarity >= 0.8).

    Texts without words are not clustered, and duplicate rows are kept only once.
    """
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings and recompute `n_chars`.

    The first occurrence is kept. Documents that lose all their text are dropped, and null texts
    stay null.
    """
    return remove_repeated_text(docs).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the benchmark in `sf_dir`.

    Shorter benchmark items must match in full. Null and empty texts and items never match.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with byte-level BPE, replacing `text` with `ids`.

    `n_tokens` is the token count, and `round_trips` is whether the ids decode to the original text.
    Existing columns with these three names are overwritten. Null and empty texts produce no ids.
    """
    vocabulary = ByteVocabulary.load(tokenizer_file(BYTE_RANKS))
    encoded = encode(docs, vocabulary).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )
    decoded = decode(encoded, vocabulary, into="round_trips")
    matches = F.col("round_trips") == text_or_empty().cast("binary")
    return decoded.withColumn("round_trips", matches).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_substrings", without_repeats),
    ("decontamination", without_benchmark_leaks),
    ("byte_bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to Parquet.

    A stage's checkpoint is released once the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
