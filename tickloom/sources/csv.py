"""CSV readers for bucket lists, and writers for forecasts and feature importance rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tickloom.schema import BUCKET_KEY, STRING

# Use standard CSV quoting and preserve leading and trailing whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_options(multiline: bool = False) -> dict:
    """Return CSV reader options for a bucket list. `multiline` makes files non-splittable."""
    return _DIALECT | {"multiLine": multiline, "enforceSchema": False}


def _cast_expression(field: StructField) -> str:
    name = field.name
    cast_expr = f"try_cast({name} AS {field.dataType.simpleString()})"
    if name in BUCKET_KEY:
        error_message = f"concat('unreadable {name}: ', coalesce({name}, '(empty)'))"
        return f"coalesce({cast_expr}, raise_error({error_message})) AS {name}"
    if field.dataType == STRING:
        return f"coalesce({name}, '') AS {name}"
    return f"{cast_expr} AS {name}"


def parse_bucket_list(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns from raw CSV data by name and cast them to their declared types.

    A missing column raises immediately; an unparseable id raises when its row is read.
    """
    missing_cols = [name for name in schema.names if name not in raw_df.columns]
    if missing_cols:
        raise ValueError(f"the bucket list lacks the columns {missing_cols}")
    return raw_df.selectExpr(*map(_cast_expression, schema))


def read_bucket_list(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read a label or request list from a CSV with a header. Columns may be in any order."""
    return parse_bucket_list(
        spark.read.options(**read_options(multiline)).csv(path), schema
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a folder of CSV files, each with a header."""
    rows.write.options(**_DIALECT).csv(path)


def write_predictions(forecasts_df: DataFrame, path: str) -> None:
    """Write forecasts with the header `row_id,target`."""
    write_csv(forecasts_df.select("row_id", "target"), path)


def write_importance(ranking: DataFrame, path: str) -> None:
    """Write feature importances to a single `feat,score` file, one row per feature in rank order."""
    write_csv(
        ranking.repartition(1).sortWithinPartitions("rank_no").select("feat", "score"),
        path,
    )
