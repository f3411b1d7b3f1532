"""Schema definitions for the input and persisted tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BAR_KEY = ["ticker", "date"]
MEASURES = ["open", "high", "low", "close", "volume", "trade_count", "vwap"]
MEASURE_TYPES = dict.fromkeys(MEASURES, DOUBLE)

# The second vendor capitalizes its column names.
PRICE_FIELDS = ["Open", "High", "Low", "Close", "Volume"]

BARS = schema_of(ticker=STRING, date=DATE, **MEASURE_TYPES)

BAR_FEED = schema_of(
    bar_id=LONG,
    symbol=STRING,
    timestamp=TIMESTAMP,
    **MEASURE_TYPES,
    frequency=STRING,
    start_date=DATE,
    end_date=DATE,
    received_at=TIMESTAMP,
)

ASSET_TERMS = {
    "tradable": BOOLEAN,
    "marginable": BOOLEAN,
    "shortable": BOOLEAN,
    "easy_to_borrow": BOOLEAN,
    "fractionable": BOOLEAN,
    "min_order_size": DOUBLE,
    "min_trade_increment": DOUBLE,
    "price_increment": DOUBLE,
    "maintenance_margin_requirement": DOUBLE,
}

ASSET_RECORDS = schema_of(
    id=STRING,
    asset_class=STRING,
    exchange=STRING,
    symbol=STRING,
    name=STRING,
    status=STRING,
    **ASSET_TERMS,
    attributes=ArrayType(STRING),
    snapshot_date=DATE,
)

UNIVERSE = schema_of(
    id=STRING,
    asset_class=STRING,
    exchange=STRING,
    ticker=STRING,
    name=STRING,
    status=STRING,
    **ASSET_TERMS,
    attributes=STRING,
)

STACKED_PRICES = schema_of(
    Date=TIMESTAMP_NTZ, Ticker=STRING, **dict.fromkeys(PRICE_FIELDS, DOUBLE)
)

BOOKS = schema_of(
    book_id=LONG, name=STRING, frequency=STRING, start_date=DATE, end_date=DATE
)

BOOK_POSITIONS = schema_of(book_id=LONG, date=DATE, ticker=STRING, weight=DOUBLE)

WEIGHTS = schema_of(date=DATE, ticker=STRING, weight=DOUBLE)

PNL = schema_of(
    date=DATE,
    portfolio_ret=DOUBLE,
    portfolio_logret=DOUBLE,
    cumprod=DOUBLE,
    cumsum=DOUBLE,
)
