"""Record types of the topics and tables the jobs read and write."""

from pyspark.sql import types as T

# Message envelope of a topic, as a Kafka source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Columns that identify one message; copies of a message agree on them.
MESSAGE_ID = ["topic", "partition", "offset"]

# Service call record carried as JSON in the call topic.
CALL = T.StructType([
    T.StructField("crime_id", T.StringType()),
    T.StructField("original_crime_type_name", T.StringType()),
    T.StructField("report_date", T.TimestampType()),
    T.StructField("call_date", T.TimestampType()),
    T.StructField("offense_date", T.TimestampType()),
    T.StructField("call_time", T.StringType()),
    T.StructField("call_date_time", T.TimestampType()),
    T.StructField("disposition", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("agency_id", T.StringType()),
    T.StructField("address_type", T.StringType()),
    T.StructField("common_location", T.StringType()),
])

# Disposition code table.
RADIO_CODE = T.StructType([
    T.StructField("disposition_code", T.StringType()),
    T.StructField("description", T.StringType()),
])

# Station stop as loaded from the stations file and captured from the database.
STOP = T.StructType([
    T.StructField("stop_id", T.IntegerType()),
    T.StructField("direction_id", T.StringType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("station_descriptive_name", T.StringType()),
    T.StructField("station_id", T.IntegerType()),
    T.StructField("order", T.IntegerType()),
    T.StructField("red", T.BooleanType()),
    T.StructField("blue", T.BooleanType()),
    T.StructField("green", T.BooleanType()),
])

# Station record after the line transform.
TRANSFORMED_STATION = T.StructType([
    T.StructField("station_id", T.IntegerType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("order", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Turnstile summary record published by the count stream.
TURNSTILE_SUMMARY = T.StructType([
    T.StructField("STATION_ID", T.IntegerType()),
    T.StructField("COUNT", T.LongType()),
])
