"""Declared schemas of the tables whose layout the jobs fix instead of inferring."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RENTAL = StructType([
    StructField("rental_id", LongType()),
    StructField("rental_date", TimestampNTZType()),
    StructField("inventory_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("return_date", TimestampNTZType()),
    StructField("staff_id", IntegerType()),
    StructField("last_update", TimestampNTZType()),
])

PAYMENT = StructType([
    StructField("payment_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("staff_id", IntegerType()),
    StructField("rental_id", LongType()),
    StructField("amount", DecimalType(12, 2)),
    StructField("payment_date", TimestampNTZType()),
])

# Census columns in extract order; integer columns are BIGINT, the rest text.
CENSUS_COLUMNS = [
    ("row_id", LongType()),
    ("age", LongType()),
    ("workclass", StringType()),
    ("fnlwgt", LongType()),
    ("education", StringType()),
    ("education_num", LongType()),
    ("marital_status", StringType()),
    ("occupation", StringType()),
    ("relationship", StringType()),
    ("race", StringType()),
    ("sex", StringType()),
    ("capital_gain", LongType()),
    ("capital_loss", LongType()),
    ("hours_per_week", LongType()),
    ("native_country", StringType()),
    ("salary", StringType()),
]

CENSUS = StructType([StructField(n, t) for n, t in CENSUS_COLUMNS])
