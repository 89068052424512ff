"""Jobs that each run one corpus operator on an input folder's tables and return per-row summaries.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id,
text), `embeddings` (vec_id, embedding, label) and `pages` (page_id, url, html).
"""

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import byte_bpe
from tickloom.llm.byte_bpe import ByteVocabulary
from tickloom.llm.collocations import CollocationSettings, mine_collocations
from tickloom.llm.decontamination import contamination
from tickloom.llm.embedding_duplicates import PigeonholeSettings, embedding_classes
from tickloom.llm.fingerprints import IMatchSettings, fit_lexicon, with_fingerprint
from tickloom.llm.language_id import fit_language_identifier
from tickloom.llm.language_model import LanguageModelSettings, fit_and_score
from tickloom.llm.near_duplicates import NearDuplicateSettings, near_duplicate_classes
from tickloom.llm.repeated_spans import RepeatSettings, cut_repeated_bytes
from tickloom.llm.tables import text_or_empty
from tickloom.llm.token_counts import PieceVocabulary, count_tokens
from tickloom.llm.toxicity import ToxicityModel, ToxicitySettings, fit_toxicity
from tickloom.llm.vector_codes import QuantizationSettings, compress_vectors
from tickloom.llm.warc import read_archives, write_archives
from tickloom.operators.joins import salted_join
from tickloom.sources.outputs import Folder, output_folder
from tickloom.sources.storage import Location

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from an input folder."""
    return (Location(spark, str(folder)) / f"{name}.parquet").read()


def tokenizer_file(name: str) -> Path:
    """Resolve a vocabulary file path, relative to `TOKENIZER_DIR` unless it is absolute."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Flag rows in the held-out fold, based on the CRC-32 of `doc_id` cast to a string.

    A null id belongs to no fold: it is neither held out nor used for training.
    """
    return F.expr(f"crc32(string(doc_id)) % {folds} <=> {fold}").alias("held_out")


def _is_training_row(is_held_out: Column) -> Column:
    return ~is_held_out & F.col("doc_id").isNotNull()


def _training_rows(df: DataFrame, is_held_out: Column) -> DataFrame:
    return df.filter(_is_training_row(is_held_out))


def fit_on_training_labels(
    docs: DataFrame, data_dir: str, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on `docs` using the labels in `data_dir` that are not held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, _training_rows(labels, held_out()), settings)


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str = PIECE_MODEL, limit: int = 4096
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context length `limit`."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", text_or_empty())
    return count_tokens(docs, PieceVocabulary.load(tokenizer_file(model_file))).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    settings: NearDuplicateSettings = NearDuplicateSettings(percent=85),
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"), settings)


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination(docs, benchmark, window_words).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Predict each document's toxicity probability with a model fit without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_on_training_labels(docs, data_dir, settings).score("text")
    scored = docs.select("doc_id", held_out(), score.alias("score"))
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def repeated_substrings(
    spark: SparkSession, data_dir: str, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    return cut_repeated_bytes(
        read_table(spark, data_dir, "documents"), settings
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_duplicates(
    spark: SparkSession,
    data_dir: str,
    settings: PigeonholeSettings = PigeonholeSettings(),
) -> DataFrame:
    """Assign each vector to a near-duplicate cluster within its label and flag the one to keep."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"), settings)


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Compute each document's log10 probability under models trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=7, fold=2)
    model, scored = fit_and_score(docs, _is_training_row(is_held_out), settings)
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: Folder = None
) -> DataFrame:
    """Write all pages to WARC files and return the records read back from them."""
    archive_uri = (output_folder(spark, output_dir) / "archives").uri
    write_archives(read_table(spark, data_dir, "pages"), archive_uri)
    records = read_archives(spark, archive_uri)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str = BYTE_RANKS
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = ByteVocabulary.load(tokenizer_file(rank_file))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    return byte_bpe.pack_ids(decoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and span count, training on 4/5 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    prediction = fit_language_identifier(_training_rows(docs, held_out())).identify(
        "text"
    )
    return docs.select("doc_id", held_out(), prediction.alias("found")).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "size(found.spans) n_spans",
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, settings: IMatchSettings = IMatchSettings()
) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon fit on the whole corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_fingerprint(docs, fit_lexicon(docs, settings), settings).drop("text")


def vector_codes(
    spark: SparkSession,
    data_dir: str,
    settings: QuantizationSettings = QuantizationSettings(),
) -> DataFrame:
    """Return each vector's code, quantization error, per-label total error and codebook digest."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codes, codebooks = compress_vectors(vectors, settings)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    # Wrap the label in a struct to make the join null-safe.
    labelled = codes.withColumn("label", F.struct("label"))
    label_errors = labelled.groupBy("label").agg(F.sum("error").alias("label_error"))
    return salted_join(labelled, label_errors, ["label"], "vec_id").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def collocations(
    spark: SparkSession,
    data_dir: str,
    settings: CollocationSettings = CollocationSettings(),
) -> DataFrame:
    """Return the top-scoring collocations per language, for use in vocabularies and search."""
    return mine_collocations(read_table(spark, data_dir, "documents"), settings)
