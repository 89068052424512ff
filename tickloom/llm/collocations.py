"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.phrase_counts import PhraseSettings, count_phrases
from tickloom.operators.joins import salted_join

# Number of hash buckets per language at each stage of the top-k ranking.
_HEATS = (1024, 64, 4, 1)


@dataclass(frozen=True)
class CollocationSettings:
    """Settings for reporting the `top` phrases per language. A phrase is excluded if at least
    `absorbed_percent` percent of its occurrences are within a single longer frequent phrase.
    """

    phrases: PhraseSettings = PhraseSettings()
    absorbed_percent: int = 50
    top: int = 2000


def _drop_subsumed_phrases(counts: DataFrame, threshold_percent: int) -> DataFrame:
    """Return the multi-word phrases not subsumed by a longer phrase, with their count as `a`.

    Checking one-word extensions is enough: any subsuming phrase contains one at least as frequent.
    """
    subphrases_sql = "substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)"
    max_extension_counts = (
        counts.filter("n_words > 2")
        .selectExpr("lang", f"explode(array({subphrases_sql})) AS phrase", "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    return (
        counts.filter("n_words > 1")
        .join(max_extension_counts, ["lang", "phrase"], "left")
        .filter(f"longer IS NULL OR 100 * longer < {threshold_percent} * count")
        .selectExpr("lang", "phrase", "n_words", "count AS a")
    )


def _score_weakest_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each phrase's minimum split `score`, with that split's part counts `l` and `r`."""
    parts_sql = (
        "substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - n_words)"
    )
    parts = phrases.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    ).selectExpr("*", f"posexplode(array({parts_sql})) AS (side, part)")
    part_counts = counts.selectExpr("lang", "phrase AS part", "count")
    phrase_count, left_count, right_count = (
        f"CAST({name} AS decimal(16))" for name in ("a", "l", "r")
    )
    return (
        salted_join(parts, part_counts, ["lang", "part"], "phrase")
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(
            F.expr("max(if(side = 0, count, 0)) l"),
            F.expr("max(if(side = 1, count, 0)) r"),
        )
        .selectExpr(
            "*",
            f"(1000000 * {phrase_count} * {phrase_count}) DIV ({left_count} * {right_count}) AS score",
        )
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.*")
    )


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Return the `top` phrases per language with their `rank`.

    Ranking runs in stages over hash buckets, so no single task sorts an entire language.
    """
    for n_buckets in _HEATS:
        bucket = F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        window = Window.partitionBy("lang", bucket).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        ranked = scored.withColumn("rank", F.row_number().over(window).cast("long"))
        scored = ranked.filter(F.col("rank") <= top)
    return scored


def mine_collocations(
    docs: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return each language's top phrases: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n`, `score`.

    `a` is the phrase count and `n` is the language's total word count. Each two-way split, with
    part counts `l` and `r`, scores exactly floor(1,000,000 * a * a / (l * r)). The lowest-scoring
    split is used, with ties going to the leftmost. Phrases are ranked by `score` descending, then
    by `a` descending, then in byte order.

    Words and phrases are defined by `count_phrases`, and texts are never truncated. Null text is
    treated as empty and null `lang` as `und`. Duplicate rows are all counted, and other columns are
    ignored regardless of name. The result is empty if the input has no rows or no frequent phrases.
    """
    counts = count_phrases(docs, settings.phrases)
    scored = _score_weakest_splits(
        _drop_subsumed_phrases(counts, settings.absorbed_percent), counts
    )
    totals = counts.filter("n_words = 0").selectExpr("lang", "count AS n")
    top_phrases = _top_k_per_language(scored, settings.top).join(totals, "lang")
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
