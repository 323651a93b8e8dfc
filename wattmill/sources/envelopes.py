"""Parse the feeds' JSON documents, whose records are the objects in ``response.data``.

Each record is parsed as a map from field name to string. Unlike a struct, a map distinguishes
missing fields from null ones and preserves unexpected fields. The quality checks need both.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmill.feeds import Feed

# A random token that senders cannot guess, so it will not appear in any document body.
_SENTINEL = f"m{secrets.token_hex(8)}"

# Spark's parser ignores anything after the first complete value. To detect trailing content, each
# body is wrapped in a two-element array and is valid only if the sentinel directly follows it.
_FRAME_OPEN = f'{{"{_SENTINEL}":['
_FRAME_CLOSE = f',{{"{_SENTINEL}":true}}]}}'
_WRAPPER_SCHEMA = f"""
    {_SENTINEL} ARRAY<STRUCT<response: STRUCT<data: ARRAY<MAP<STRING, STRING>>>, {_SENTINEL}: BOOLEAN>>,
    damaged STRING
"""
_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "damaged",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_TEXT_BEFORE_NUMBER = rf'[^"0-9-]*+(?:{_STRING}[^"0-9-]*+)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_BARE_NUMBER = rf"\G({_TEXT_BEFORE_NUMBER})({_NUMBER})(?=\s*[,\]}}])"


def _quote_numbers(body: Column, prefix: str = "") -> Column:
    """Quote every JSON number so that Spark does not parse it as a double and reformat it."""
    return F.regexp_replace(body, _BARE_NUMBER, f'$1"{prefix}$2"')


def extract_records_json(body: Column) -> Column:
    """Extract a valid document's records as comma-separated JSON, preserving number formatting."""
    records_json = F.get_json_object(_quote_numbers(body, _SENTINEL), "$.response.data")
    return F.btrim(
        F.regexp_replace(records_json, f'"{_SENTINEL}([^"]*)"', "$1"), F.lit("[]")
    )


def parse_records(documents: DataFrame) -> DataFrame:
    """Parse the records in ``body`` into ``data``; null unless valid JSON with an array of objects.

    Each body is parsed once. Filter on ``data`` only after an explode or an aggregate, as Spark
    would otherwise parse the body again to evaluate the filter.
    """
    wrapped_json = F.concat(
        F.lit(_FRAME_OPEN), _quote_numbers(F.col("body")), F.lit(_FRAME_CLOSE)
    )
    wrapper = F.col("frame")
    data = F.get(wrapper[_SENTINEL], 0)["response"]["data"]
    is_valid = (
        wrapper["damaged"].isNull()
        & F.get(wrapper[_SENTINEL], 1)[_SENTINEL]
        & (F.size(wrapper[_SENTINEL]) == 2)
        & F.forall(data, lambda record: record.isNotNull())
    )
    return (
        documents.withColumn(
            "frame", F.from_json(wrapped_json, _WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumn("data", F.when(is_valid, data))
        .drop("frame")
    )


def record_count() -> Column:
    """Return the size of ``data``, aliased as ``records``; 0 if it is null or empty."""
    return F.coalesce(F.array_size("data"), F.lit(0)).cast("bigint").alias("records")


def explode_records(
    parsed: DataFrame, *keep_cols: Column | str, outer: bool = False
) -> DataFrame:
    """Explode ``data`` into one row per record, with ``keep_cols``, ``pos`` and ``record``.

    With ``outer``, a document without records produces one row with null ``pos`` and ``record``.
    """
    df = parsed.select(*keep_cols, "data")
    df = df.select("*", F.posexplode_outer("data").alias("pos", "record")).drop("data")
    return df if outer else df.filter(F.col("pos").isNotNull())


def describe_records(files: DataFrame) -> DataFrame:
    """Return one row per record, plus one row giving the reason for each file without records."""
    status = (
        F.when(F.col("body").isNull(), "missing")
        .when(F.col("data").isNull(), "unreadable")
        .when(record_count() == 0, "empty")
        .otherwise("record")
    )
    records = explode_records(
        parse_records(files), "file_id", status.alias("status"), outer=True
    )
    return records.select(
        "file_id",
        "pos",
        "status",
        F.array_size(F.array_distinct(F.map_keys("record"))).alias("field_count"),
        F.col("record")["period"].alias("period_text"),
    )


def normalize(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's files into typed, unvalidated rows with ``file_id`` and ``pos``."""
    records = explode_records(
        parse_records(files.filter(F.col("feed") == feed.name)), "file_id"
    )
    return records.select("file_id", "pos", *feed.columns(F.col("record")))
