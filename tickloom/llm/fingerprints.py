"""I-Match document fingerprints, using only built-in Spark functions.

The lexicon contains terms that are neither common nor rare. A text's distinct lexicon terms are
sorted and hashed (Chowdhury et al., 2002). Since changing one term changes that hash, each random
lexicon subset adds a signature (Kolcz et al., 2004) that only changes to its own terms affect.

Subset sizes decrease geometrically. For a text of any length, some subsets contain only a few of
its terms and are robust to heavy edits, while the signature count grows only logarithmically.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import (
    KEY,
    select_keyed_text,
    let,
    packed,
    checkpoint_to_parquet,
    text_or_empty,
    with_scalar,
)
from tickloom.operators.joins import salted_join

_TERM_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
_SIGNATURE_DIGITS = 12
_TERMS_PER_SLOT = 2


@dataclass(frozen=True)
class IMatchSettings:
    """Settings for I-Match fingerprinting.

    Lexicon terms have log10(document count / document frequency) in [`min_idf`, `max_idf`].
    They are hashed with `seed` into at most 256 `subsets`, whose size halves every `halving` subsets.
    Lexicons of up to `shared_terms` terms are broadcast; this threshold does not affect results.
    """

    min_idf: float = 1.3
    max_idf: float = 4.0
    subsets: int = 128
    halving: int = 12
    seed: int = 2002
    shared_terms: int = 1_000_000

    def __post_init__(self) -> None:
        if not 1 <= self.subsets <= 256:
            raise ValueError(f"there can be 1 to 256 subsets, not {self.subsets}")


def _distinct_terms(text: Column) -> Column:
    return F.array_remove(
        F.array_distinct(F.split(F.lower(text), _TERM_SEPARATORS)), ""
    )


def fit_lexicon(
    docs: DataFrame, settings: IMatchSettings = IMatchSettings()
) -> DataFrame:
    """Return a checkpointed table of each `term` in the IDF range, with its `idf` over all `docs`.

    Terms are lowercased runs of letters, marks and digits. Every row counts as a document,
    including duplicates and rows with null text. The minimum document frequency is a fraction of
    the corpus, so the lexicon size levels off as the corpus grows.
    """
    occurrences = docs.select(F.explode(_distinct_terms(text_or_empty())).alias("term"))
    idf = F.log10(F.lit(docs.count()) / F.count("*")).alias("idf")
    in_idf_range = F.col("idf").between(settings.min_idf, settings.max_idf)
    return checkpoint_to_parquet(
        occurrences.groupBy("term").agg(idf).filter(in_idf_range)
    )


def _compute_fingerprint(
    text: Column, lexicon_terms: Column, settings: IMatchSettings
) -> Column:
    """Compute the fingerprint of `text` from the `lexicon_terms` it contains."""

    def apply_fallback(terms: Column) -> Column:
        unfiltered = let(
            _distinct_terms(text),
            lambda x: F.when(F.size(x) > 0, x).otherwise(F.array(text)),
        )
        return F.when(F.size(terms) > 0, terms).otherwise(unfiltered)

    def add_subset_prefix(term: Column) -> Column:
        """Prefix the term with a one-character subset ID, so a single sort orders all subsets."""
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(str(settings.seed)), term), 11) + 1
        ) / 2**53
        return F.concat(
            F.char(F.floor(-F.log2(uniform) * settings.halving) % settings.subsets),
            term,
        )

    def hash_terms(terms: Column) -> Column:
        def hash_subsets(starts: Column) -> Column:
            ends = F.array_append(F.slice(starts, 2, settings.subsets), F.size(terms))
            return F.zip_with(starts, ends, compute_signature)

        def compute_signature(start: Column, end: Column) -> Column:
            subset_terms = F.array_join(F.slice(terms, start + 1, end - start), " ")
            return F.substring(F.sha1(subset_terms), 1, _SIGNATURE_DIGITS)

        def is_subset_start(index: Column) -> Column:
            return ~F.ascii(terms[index]).eqNullSafe(F.ascii(F.get(terms, index - 1)))

        starts = F.filter(F.sequence(F.lit(0), F.size(terms) - 1), is_subset_start)
        return F.concat_ws(
            "-", F.sha1(F.array_join(terms, " ")), let(starts, hash_subsets)
        )

    return let(
        F.sort_array(
            F.transform(let(lexicon_terms, apply_fallback), add_subset_prefix)
        ),
        hash_terms,
    )


def _fingerprint_by_broadcast(
    docs: DataFrame, lexicon: DataFrame, n_terms: int, settings: IMatchSettings
) -> DataFrame:
    """Add fingerprints by broadcasting the lexicon as a hash table, without shuffling texts or terms."""
    n_slots = n_terms // _TERMS_PER_SLOT + 1

    def get_slot(term: Column) -> Column:
        return F.pmod(F.xxhash64(term), F.lit(n_slots)).cast("int")

    def build_fingerprint(hash_table: Column) -> Column:
        lexicon_terms = F.filter(
            _distinct_terms(text_or_empty()),
            lambda x: F.array_contains(hash_table[get_slot(x)], x),
        )
        return _compute_fingerprint(text_or_empty(), lexicon_terms, settings)

    empty_slots = docs.sparkSession.range(n_slots).selectExpr(
        "id AS slot", "string(NULL) AS term"
    )
    entries = empty_slots.union(lexicon.select(get_slot(F.col("term")), "term"))
    slots = entries.groupBy("slot").agg(F.collect_list("term").alias("terms"))
    hash_table = slots.agg(
        F.expr("sort_array(collect_list(struct(slot, terms))).terms")
    )
    return with_scalar(docs, "fingerprint", hash_table, build_fingerprint)


def _fingerprint_by_join(
    docs: DataFrame, lexicon: DataFrame, settings: IMatchSettings
) -> DataFrame:
    occurrences = select_keyed_text(docs).select(
        *KEY, F.explode(_distinct_terms(F.col("text"))).alias("term")
    )
    matched_terms = salted_join(
        occurrences, lexicon, ["term"], F.struct(*KEY), "left_semi"
    )
    terms_by_doc = matched_terms.groupBy(*KEY).agg(F.collect_set("term").alias("kept"))
    joined = salted_join(
        packed(docs), terms_by_doc, KEY, F.spark_partition_id(), "left"
    )
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    row = F.col("row").withField(
        "fingerprint", _compute_fingerprint(text, F.col("kept"), settings)
    )
    return joined.select(row.alias("row")).select("row.*")


def with_fingerprint(
    docs: DataFrame, lexicon: DataFrame, settings: IMatchSettings = IMatchSettings()
) -> DataFrame:
    """Add a `fingerprint` of each full `text`, of any length, using a materialized `lexicon`.

    The fingerprint is the SHA-1 of all the text's lexicon terms, followed by a shorter signature
    for each subset containing any of them, joined by hyphens. A text with no lexicon terms falls
    back to all its terms, or to the raw text if it has none; null is treated as an empty string.
    The result depends only on the text, so identical texts and duplicate rows get the same
    fingerprint and no tie-breaking is needed. Other columns pass through, but an existing
    `fingerprint` column is replaced. Empty input gives empty output.
    """
    n_terms = lexicon.count()
    if n_terms <= settings.shared_terms:
        return _fingerprint_by_broadcast(docs, lexicon, n_terms, settings)
    return _fingerprint_by_join(docs, lexicon, settings)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of the longer fingerprint's signatures found in both (1 only if equal)."""
    left_sigs = F.split(left, "-")
    right_sigs = F.split(right, "-")
    return F.size(F.array_intersect(left_sigs, right_sigs)) / F.greatest(
        F.size(left_sigs), F.size(right_sigs)
    )
