"""Small test corpora. All texts, insults and data defects are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.sources.storage import local_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "doc_no",
    "text_hash",
    "node",
    "root",
    "words",
    "spans",
    "runs",
    "start",
]
CONFLICTING_COLUMNS += ["term", "slot", "group", "phrase", "points", "bounds", "_part"]

# Two words that collide under `span_hashes`.
HASH_COLLISION_WORDS = ["cegaaaacaaaaabacfc", "aaafgdaacadabaaaaa"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "a",
    "\0",
    "1234 5678 ?!",
    "It's we'll   THEY'RE 'tis ''s  x\n\n y  z  w\x1c\x85 ",
    "<s> </s> <unk> <0x41> <|endoftext|> ▁ ▁▁a",
    "İstanbul ΟΔΟΣ Straße ﬁ 日本語のテキスト 🙂\u200d👧 नमस्ते \ufffd",
    "x" * 3000 + " " * 700 + "=" * 999,
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that conflict with internal names."""
    df = local_table(spark, rows, StructType.fromDDL(schema)).repartition(3)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Number `texts` and the edge-case texts from 0, then add a duplicate row and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[1][1])]


def words(
    rng: random.Random, count: int, alphabet: str = "abdefgiklmnoprstuvé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def to_multiset(data: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return Counter(repr(tuple(row)) for row in rows)
