"""Keyed JSON sensor messages, as a message-queue source delivers them.

A log row is ``(key, value, topic, partition, offset, timestamp, timestampType)``;
``value`` is UTF-8 JSON ``{"timestamp": "...", "node_id": "node_<n>", "value": x}``.
Decoding is a pure projection, shared by the batch readers and the streams, and never
fails: bad messages get a reason instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.functions.text import parse_node_id
from sensorcast.functions.time import parse_event_time

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
)

# Fields are read as text so a type mismatch never marks the whole record corrupt;
# the corrupt-record column flags text that is not a JSON object.
_PAYLOAD_SCHEMA = "timestamp string, node_id string, value string, _corrupt string"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}

# The JSON object as producers usually write it: the three fields in this order, a time to the
# second without a zone, printable ASCII without escapes and a plain number or null.
_USUAL_TEXT = (
    r'\A\{"timestamp": ?"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", ?"node_id": ?"[ !#-\[\]-~]*+", ?'
    r'"value": ?(?:-?(?:0|[1-9][0-9]{0,17})(?:\.[0-9]{1,18})?|null)\}\z'
)

# Order of the two measures when messages arrive at the same instant.
MEASURE_RANK = {"speed": 0, "volume": 1}


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """An archived message log (Parquet) in message-queue record shape."""
    return spark.read.parquet(path)


def payload(value: Column | str = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(v.cast("string"), _PAYLOAD_SCHEMA, _JSON_OPTIONS)


def _one_object(text: Column) -> Column:
    """Whether nothing but white space follows the JSON object that ``text`` starts with.

    Most messages have one pair of braces.  For others, strings are taken out: then the
    text ends with a brace, as many close as open, and what follows a closing brace
    belongs to an outer object or array.
    """
    bare = F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"', "")
    count = lambda c: F.length(bare) - F.length(F.replace(bare, F.lit(c), F.lit("")))
    nested = (count("{") == count("}")) & bare.rlike(r"\}\s*\z") & ~bare.rlike(r"\}\s*[^\s,}\]]") & (bare.contains("[") | ~bare.rlike(r"\}\s*,\s*\{"))
    return F.when(text.rlike(r"^[^{}]*\{[^{}]*\}\s*\z"), True).otherwise(nested)


def _json_ok() -> Column:
    p = F.col("_p")
    return F.col("value").isNotNull() & F.col("_utf8") & p.isNotNull() & p["_corrupt"].isNull() & _one_object(F.col("value").cast("string"))


def parsed_payloads(raw: DataFrame) -> DataFrame:
    """Messages whose value is a UTF-8 JSON object, with the parsed fields as text in
    column ``payload`` (timestamp, node_id, value)."""
    parsed = raw.withColumns({"_p": payload("value"), "_utf8": F.is_valid_utf8(F.col("value").cast("string"))})
    return parsed.where(_json_ok()).select(F.col("_p").alias("payload"))


def _usual_payload(text: Column) -> Column:
    """The fields of a text that matches ``_USUAL_TEXT``, cut out at its quotes and last colon."""
    quoted = lambda n: F.substring_index(F.substring_index(text, '"', n), '"', -1)
    number = F.rtrim(F.substring_index(text, ":", -1), F.lit("}"))
    return F.struct(
        quoted(4).alias("timestamp"), quoted(8).alias("node_id"), number.alias("value"), F.lit(None).cast("string").alias("_corrupt")
    )


def with_decoded(raw: DataFrame) -> DataFrame:
    """Add ``node_id``, ``event_ts``, ``reading`` and ``reason`` (null when decodable).

    reason is the first that applies of bad_json (value null, not UTF-8 or not a
    JSON object), bad_node (no usable digit run in node_id) and bad_time (missing
    or unparseable timestamp).  reading is the number, NaN and null as null.  The
    JSON text is parsed once, into its own column; text in the usual form needs no parser,
    which takes most of the time otherwise.
    """
    text = F.col("value").cast("string")
    usual = F.coalesce(F.col("_usual"), F.lit(False))
    parsed = raw.withColumn("_usual", text.rlike(_USUAL_TEXT)).withColumns(
        {"_p": F.when(usual, _usual_payload(text)).otherwise(payload("value")), "_utf8": usual | F.is_valid_utf8(text)}
    )
    p = F.col("_p")
    fields = parsed.withColumns(
        {
            "_ok": usual | _json_ok(),
            "_node": parse_node_id(p["node_id"]),
            "_ts": F.when(usual, F.concat(p["timestamp"], F.lit("Z")).try_cast("timestamp")).otherwise(parse_event_time(p["timestamp"])),
            "_reading": F.nanvl(p["value"].try_cast("double"), F.lit(None).cast("double")),
        }
    )
    ok = F.col("_ok")
    reason = (
        F.when(~ok, F.lit("bad_json"))
        .when(F.col("_node").isNull(), F.lit("bad_node"))
        .when(F.col("_ts").isNull(), F.lit("bad_time"))
    )
    return fields.withColumns(
        {
            "node_id": F.when(ok, F.col("_node")),
            "event_ts": F.when(ok, F.col("_ts")),
            "reading": F.when(ok, F.col("_reading")),
            "reason": reason,
        }
    ).drop("_usual", "_p", "_utf8", "_ok", "_node", "_ts", "_reading")


def _rows_where(df: DataFrame, columns: tuple[str, ...], keep: Column) -> DataFrame:
    """Keep rows satisfying ``keep`` inside the projection that computes them.

    A plain ``where`` on decoded columns is pushed below the projection by the
    optimizer, which then parses every message twice (once to filter, once to
    project).  Emitting an array of one element or none and exploding it evaluates the
    decoder once per message, in compiled code.
    """
    entry = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(keep, F.array(entry))))


def decode(raw: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Decodable messages: the ``keep`` columns, node_id, event_ts and reading."""
    return _rows_where(with_decoded(raw), (*keep, "node_id", "event_ts", "reading"), F.col("reason").isNull())


def quarantine(raw: DataFrame) -> DataFrame:
    """Messages the decoder drops: topic, partition, offset, reason."""
    return _rows_where(with_decoded(raw), ("topic", "partition", "offset", "reason"), F.col("reason").isNotNull())


def arrival_key(measure: str) -> Column:
    """Arrival order of a message: arrival time, speed before volume, partition, offset."""
    return F.struct(
        F.col("timestamp").alias("arrival"),
        F.lit(MEASURE_RANK[measure]).alias("rank"),
        F.col("partition").alias("partition"),
        F.col("offset").alias("offset"),
    )
