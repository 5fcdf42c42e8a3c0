"""Read and parse CSV trip files. Records never span lines, so each line is validated separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_csv,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    when,
    zeroifnull,
)

from kickstand.functions.parsing import blank_to_null
from kickstand.operators.lookup import Lookup
from kickstand.operators.running import preceding_window
from kickstand.sources.tables import TRIP_FILE_COLUMNS
from kickstand.storage.scratch import materialize

# Spark's CSV reader repairs stray and unclosed quotes, so each line is validated before parsing.
# Possessive quantifiers prevent backtracking, keeping match time linear in the line length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD}){{{len(TRIP_FILE_COLUMNS) - 1}}}\z"
_HEADER = r'^(?:ride_id|"ride_id")(?:,|\z)'

_SCHEMA = ", ".join(f"{column} string" for column in TRIP_FILE_COLUMNS)

# ``from_csv`` treats U+FFFF as a line ending and can drop NUL, so both are escaped for parsing.
_ESCAPES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"), ("\x00", "\ufffe2"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed text files as ``(file_name, line_no, line_text)`` rows.

    Files are identified by base name, regardless of folder. Large files are split into blocks
    across tasks, so a line number is its position in the block plus the lines in preceding blocks.
    """
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_name").alias("file_name"),
            struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    blocks = lines.groupBy("block").agg(
        F.min("serial").alias("first"), count("*").alias("size")
    )
    n_preceding = F.sum("size").over(
        preceding_window(["block.file_path"], "block.file_block_start")
    )
    offsets = blocks.select(
        "block", (zeroifnull(n_preceding) + 1 - col("first")).alias("shift")
    )
    return (
        Lookup(offsets, "block")
        .attach(lines, "block")
        .select(
            "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
        )
    )


def line_outcome() -> Column:
    """Return an expression that classifies a line as 'skipped', 'loaded' or 'rejected'."""
    text = col("line_text")
    should_skip = (col("line_no") == 1) | (text == "") | text.rlike(_HEADER)
    return (
        when(should_skip, "skipped")
        .when(text.rlike(_RECORD), "loaded")
        .otherwise("rejected")
    )


def parse_trip_records(lines: DataFrame) -> DataFrame:
    """Parse valid lines into string columns plus ``source_file``. Empty fields become null."""
    text, fields = col("line_text"), [
        blank_to_null(f"record.{n}") for n in TRIP_FILE_COLUMNS
    ]
    for char, escaped in _ESCAPES:
        text = replace(text, lit(char), lit(escaped))
    for char, escaped in reversed(_ESCAPES):
        fields = [replace(field, lit(escaped), lit(char)) for field in fields]
    return (
        lines.filter(line_outcome() == "loaded")
        .withColumn("record", from_csv(text, _SCHEMA, {"escape": '"'}))
        .select(*fields, "file_name")
        .toDF(*TRIP_FILE_COLUMNS, "source_file")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with a rejection ``reason``, excluding headers and empty lines."""
    has_valid_quoting = col("line_text").rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z")
    reason = when(has_valid_quoting, "wrong_field_count").otherwise("bad_quoting")
    return lines.filter(line_outcome() == "rejected").withColumn("reason", reason)
