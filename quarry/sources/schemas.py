"""Declared schemas of the input tables, so no job depends on schema inference."""

from pyspark.sql import types as T

WIKI_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

# Interview respondents: every answer kept as the text it was delivered as.
NHIS_PERSONS = T.StructType(
    [
        T.StructField("resp_id", T.LongType()),
        T.StructField("srvy_yr", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("mracbpi2", T.StringType()),
        T.StructField("hispan_i", T.StringType()),
        T.StructField("age_p", T.StringType()),
        T.StructField("dibev1", T.StringType()),
    ]
)

# Risk-survey records: codes as double, the final weight as an integer.
BRFSS_WEIGHTS = T.StructType(
    [
        T.StructField("seqno", T.LongType()),
        T.StructField("sex", T.DoubleType()),
        T.StructField("_llcpwt", T.LongType()),
        T.StructField("_ageg5yr", T.DoubleType()),
        T.StructField("_imprace", T.DoubleType()),
        T.StructField("_state", T.IntegerType()),
    ]
)

INDIVIDUALS = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("actual_average_screen_time", T.DoubleType()),
        T.StructField("perceived_average_screen_time", T.DoubleType()),
    ]
)

SENSOR_MINUTES = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("battery_level", T.DoubleType()),
        T.StructField("battery_state", T.StringType()),
        T.StructField("raw_latitude", T.DoubleType()),
        T.StructField("raw_longitude", T.DoubleType()),
        T.StructField("app_state", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Book listings: every listing field is text as scraped.
BOOKS = T.StructType(
    [
        T.StructField("book_id", T.LongType()),
        T.StructField("book_title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("reviews", T.StringType()),
        T.StructField("number_of_pages", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

BUSINESSES = T.StructType(
    [
        T.StructField("business_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

USER_BUSINESS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("business_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
    ]
)

TABLES = {
    "wiki_lines": WIKI_LINES,
    "nhis_persons": NHIS_PERSONS,
    "brfss_weights": BRFSS_WEIGHTS,
    "individuals": INDIVIDUALS,
    "sensor_minutes": SENSOR_MINUTES,
    "books": BOOKS,
    "businesses": BUSINESSES,
    "user_business": USER_BUSINESS,
    "test_user_business": USER_BUSINESS,
}
