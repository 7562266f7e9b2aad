"""Column names, types and the CSV delivery header of the review data."""

from pyspark.sql import types as T

# Review columns in the order of the delivery files.
REVIEW_COLUMNS = [
    "review_id",
    "product_id",
    "user_id",
    "profile_name",
    "helpful_num",
    "helpful_den",
    "score",
    "epoch_s",
    "summary",
    "text",
]

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("profile_name", T.StringType()),
        T.StructField("helpful_num", T.IntegerType()),
        T.StructField("helpful_den", T.IntegerType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("epoch_s", T.LongType()),
        T.StructField("summary", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# Positions (0-based) of the numeric fields in a delivery record.
NUMERIC_FIELDS = {
    0: T.LongType(),
    4: T.IntegerType(),
    5: T.IntegerType(),
    6: T.IntegerType(),
    7: T.LongType(),
}

# Header line of a CSV delivery file, field labels in file order.
CSV_HEADER = (
    "Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,"
    "HelpfulnessDenominator,Score,Time,Summary,Text"
)

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
    ]
)

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("review_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        T.StructField("helpful_num", T.IntegerType()),
        T.StructField("helpful_den", T.IntegerType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("summary", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# Score at or above which a review counts as liked.
LIKED_MIN_SCORE = 4
