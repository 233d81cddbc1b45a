"""File sources: the disposition code list (a multi-line JSON array), the stations
file (headed CSV) and plain text files published line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.calls import disposition_lookup
from signalyard.operators.sequence import global_row_number
from signalyard.schemas import RADIO_CODE
from signalyard.sources.sinks import write_messages


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """The disposition codes from a file holding one multi-line JSON array, with
    the code column renamed to match the call stream. The declared schema keeps
    codes as text, so a numeric-looking code such as 07 keeps its leading zero,
    and spares an inference pass over the file."""
    codes = spark.read.schema(RADIO_CODE).option("multiLine", True).json(path)
    return disposition_lookup(codes)


def read_stations_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """The stations file: headed CSV, quoted fields may hold commas, empty fields
    are null and text keeps its leading spaces. With ``infer`` the column types
    are inferred (ids and order as integers, TRUE/FALSE as booleans), which costs
    one extra pass over the file; pass ``infer=False`` with a schema in
    production-size loads."""
    reader = (spark.read.option("header", True).option("inferSchema", infer)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("multiLine", True).option("escape", '"'))
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file (trailing newline removed) numbered from 1 in file
    order. The order key is the split's start in the file and the row's position
    within its split, so numbering holds however the file is split."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"), "value")
    numbered = global_row_number(lines, ["_file", "_block", "_pos"], "line_no")
    return numbered.select(F.col("line_no").cast("long").alias("line_no"), "value")


def json_string(text) -> "F.Column":
    """Text encoded as a JSON string literal."""
    return F.to_json(text.cast("variant"))


def text_line_messages(spark: SparkSession, path: str) -> DataFrame:
    """Each line of a text file as one keyless message whose value is the line
    encoded as a JSON string."""
    lines = read_lines(spark, path)
    return lines.select("line_no", F.lit(None).cast("binary").alias("key"),
                        json_string(F.col("value")).alias("value"))


def publish_text_file(spark: SparkSession, path: str, topic_path: str,
                      topic: str = "sandbox.example.lines") -> DataFrame:
    """Publish each line of a text file as a keyless message (value: the line as a
    JSON string) to a topic-shaped folder; returns the published messages."""
    messages = text_line_messages(spark, path).withColumn("topic", F.lit(topic))
    write_messages(messages, topic_path)
    return spark.read.parquet(topic_path).where(F.col("topic") == topic).select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("string").alias("value"))
