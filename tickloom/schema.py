"""Key columns, bucket constants and explicit schemas for every table the library reads.

A bucket is a ten-minute window for one stock. `time_id` is an ID shared across stocks, not a timestamp.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BUCKET_KEY = ["stock_id", "time_id"]
TICK_KEY = [*BUCKET_KEY, "seconds_in_bucket"]
# Tie-breaker column for ordering feeds with multiple ticks per second.
SEQUENCE_COLUMN = "sequence"
BUCKET_SECONDS = 600
SPLITS = ("train", "test")

BOOK_PRICES = ["bid_price1", "ask_price1", "bid_price2", "ask_price2"]
BOOK_SIZES = ["bid_size1", "ask_size1", "bid_size2", "ask_size2"]

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DOUBLES = ArrayType(DOUBLE)


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns`."""
    fields = [field for schema in parts for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


BUCKET_SCHEMA = build_schema(stock_id=LONG, time_id=LONG)
BOOK_SCHEMA = build_schema(
    BUCKET_SCHEMA,
    seconds_in_bucket=INT,
    **dict.fromkeys(BOOK_PRICES, DOUBLE),
    **dict.fromkeys(BOOK_SIZES, LONG),
)
LATE_BOOK_SCHEMA = build_schema(
    BOOK_SCHEMA, delivery_id=LONG, received_at=TimestampType()
)
TRADE_SCHEMA = build_schema(
    BUCKET_SCHEMA, seconds_in_bucket=INT, price=DOUBLE, size=LONG, order_count=LONG
)
LABEL_SCHEMA = build_schema(BUCKET_SCHEMA, target=DOUBLE)
REQUEST_SCHEMA = build_schema(BUCKET_SCHEMA, row_id=STRING)
DICTIONARY_SCHEMA = build_schema(stock_id=LONG, stock_id_idx=INT)
CLUSTER_SCHEMA = build_schema(stock_id=LONG, cluster=INT)

TREE_NODE_SCHEMA = build_schema(
    fold=INT,
    tree=INT,
    node=INT,
    kind=STRING,
    feature=STRING,
    threshold=DOUBLE,
    left_categories=ArrayType(INT),
    missing_left=BOOLEAN,
    left_node=INT,
    right_node=INT,
    gain=DOUBLE,
    leaf_value=DOUBLE,
)
NETWORK_UNIT_SCHEMA = build_schema(
    family=STRING,
    fold=INT,
    layer=INT,
    unit=INT,
    activation=STRING,
    bias=DOUBLE,
    weights=DOUBLES,
)
WEIGHT_ARRAY_SCHEMA = build_schema(
    fold=INT, design=STRING, name=STRING, shape=ArrayType(LONG), values=DOUBLES
)
EPOCH_SCHEMA = build_schema(
    epoch=INT, learning_rate=DOUBLE, train_rmspe=DOUBLE, valid_rmspe=DOUBLE
)
NORMALIZER_SCHEMA = build_schema(
    feature=STRING, feature_no=INT, knots=DOUBLES, lo=DOUBLE, hi=DOUBLE, decimals=INT
)
