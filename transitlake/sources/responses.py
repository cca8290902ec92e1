"""Landing of raw feed answers: validate each answer, explode its records, list rejections.

Every answer is handled on its own (a map-only job).  Its records are first cut out as texts and parsed
after they have become rows, so an answer may be as long as a string can be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ANSWER = "array<struct<success: boolean, result: struct<records: array<string>>>>"
RECORD = "struct<_id: string, c1: string, c2: string, c3: string>"

# Only standard JSON, and strings of any length.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Add ``records`` (the JSON text of every record) and ``reason`` (first failing check, NULL when valid).

    Checks, in order: HTTP status 200; the body parses as one JSON object;
    its ``success`` member is JSON true.
    """
    # In a list before a null, text after the object is another element or an error, not ignored.
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit(",null]")), ANSWER, JSON_OPTIONS)
    parsed = responses.withColumn("_listed", F.when(F.col("http_status") == 200, listed))
    answer = F.get("_listed", F.lit(0))
    is_object = (F.size("_listed") == 2) & answer.isNotNull() & F.get("_listed", F.lit(1)).isNull()
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_status"))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit("invalid_json"))
        .when(~F.coalesce(answer.success, F.lit(False)), F.lit("success_not_true"))
    )
    return parsed.withColumns({"reason": reason, "records": answer.result.records}).drop("_listed")


def record_fields(record: str) -> list:
    """record_id and the packed texts of a record given as JSON text; ``_id`` may be a number or its text."""
    parsed = F.from_json(record, RECORD, JSON_OPTIONS)
    return [parsed["_id"].try_cast("decimal(38, 9)").try_cast("long").alias("record_id"), *(parsed[c].alias(c) for c in ("c1", "c2", "c3"))]


def land_records(checked: DataFrame) -> DataFrame:
    """One raw position record per element of ``result.records`` of every valid answer."""
    valid = checked.where(F.col("reason").isNull())
    return valid.select("response_id", "fetched_at", F.explode("records").alias("record")).select(
        "response_id", "fetched_at", *record_fields("record"))


def rejections(checked: DataFrame) -> DataFrame:
    """Answers that cannot be landed, with the first reason they fail."""
    return checked.where(F.col("reason").isNotNull()).select(
        "response_id", "fetched_at", "http_status", "reason"
    )


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Records of landed answer files (one JSON document per file); fails if an answer can't be landed."""
    answers = spark.read.text(path, wholetext=True).select(F.col("value").alias("body"), F.lit(200).alias("http_status"))
    failed = F.raise_error(F.concat(F.lit("feed answer cannot be landed: "), "reason")).cast("array<string>")
    records = parse_envelopes(answers).select(F.when(F.col("reason").isNull(), F.col("records")).otherwise(failed).alias("records"))
    return records.select(F.explode("records").alias("record")).select(*record_fields("record"))
