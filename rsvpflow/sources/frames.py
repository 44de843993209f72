"""Raw feed frames: keep whole text frames, parse them, quarantine bad ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rsvpflow.functions.json_codec import with_parsed_json
from rsvpflow.schemas import RSVP_WIRE

TEXT_KIND = "text"


def text_frames(frames: DataFrame) -> DataFrame:
    """Whole text frames as raw log rows ``(seq, value)``, payload untouched.

    Binary and streamed-text frames carry no complete RSVP and are dropped;
    nothing is deduplicated.  Works on a batch or a streaming frame table.
    """
    return frames.where(F.col("kind") == TEXT_KIND) \
        .select("seq", F.col("payload").alias("value"))


_END = "_end"


def part_of(schema: T.StructType, fields: Sequence[str]) -> T.StructType:
    """The given fields of a schema; ``a.b`` is field b of struct a, ``a`` is all of it."""
    picked = []
    for field in schema.fields:
        inner = [f.partition(".")[2] for f in fields if f.partition(".")[0] == field.name]
        if inner:
            kind = field.dataType if "" in inner else part_of(field.dataType, inner)
            picked.append(T.StructField(field.name, kind, field.nullable))
    return T.StructType(picked)


def parse_rsvps(log: DataFrame, value: str = "value", fields: Sequence[str] | None = None) -> DataFrame:
    """Parse raw log rows into RSVP records with the fixed wire schema.

    Unknown fields are ignored and a field of the wrong type becomes null
    while the rest of the record is kept.  A message that is not one whole
    JSON object becomes a row of nulls (with its ``seq``), which aggregates keep as
    the null-key group.  ``fields`` limits the parse to the fields a job
    reads, such as ``response`` or ``event.event_id``; the parser then skips
    the others instead of building them.

    Spark's parser keeps the fields before a cut and ignores what follows an
    object.  So each message is parsed as the first element of an array whose
    second holds the message's hash: only behind a whole value is it found there.
    """
    wanted = RSVP_WIRE if fields is None else part_of(RSVP_WIRE, fields)
    element = T.StructType(wanted.fields + [T.StructField(_END, T.LongType())])
    text = F.col(value).cast("string")
    framed = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    parsed = F.from_json(framed, T.ArrayType(element), {"allowNonNumericNumbers": "false"})
    log = log.select("seq", F.xxhash64(text).alias(_END), parsed.alias("_parsed"))
    whole = (F.size("_parsed") == 2) & (F.get("_parsed", F.lit(1))[_END] == F.col(_END))
    # One row each, from a generator: filters on the fields stay above it, so the parse is not repeated for them.
    log = log.select("seq", F.inline(F.array(F.when(whole, F.get("_parsed", F.lit(0))))))
    return log.select("seq", *wanted.fieldNames())


_CORRUPT = "_corrupt_record"
_CHECK_SCHEMA = T.StructType(RSVP_WIRE.fields + [T.StructField(_CORRUPT, T.StringType())])
# Explicit options keep the whole schema: without options Spark prunes a
# parse down to the fields read, which would skip the type checks.
_CHECK_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                  "allowNonNumericNumbers": "false"}


def frame_parse_rejects(frames: DataFrame) -> DataFrame:
    """Text frames that are not one complete JSON object, or whose known
    fields have an unfitting JSON type: whole numbers for bigint fields,
    numbers for doubles, objects for structs and an array for the topics.
    String fields take any value, null always fits, and unknown or absent
    fields are fine.  Returns ``(seq, payload, reason)``.
    """
    text = with_parsed_json(frames.where(F.col("kind") == TEXT_KIND).select("seq", "payload"), "payload", "_v")
    checked = text.select(
        "seq", "payload",
        F.col("_v").isNull().alias("not_json"),
        F.schema_of_variant("_v").startswith("OBJECT").alias("is_object"),
        F.from_json("payload", _CHECK_SCHEMA, _CHECK_OPTIONS)[_CORRUPT].isNotNull().alias("bad_type"),
    )
    reason = (F.when(F.col("not_json"), F.lit("not complete JSON"))
              .when(~F.col("is_object"), F.lit("not a JSON object"))
              .when(F.col("bad_type"), F.lit("field with unfitting type")))
    # Each frame yields zero or one reject row.  Unlike a filter on the
    # reason, this is not pushed below the parse, so each payload is parsed once.
    row = F.struct("seq", "payload", reason.alias("reason"))
    return checked.select(F.inline(F.filter(F.array(row), lambda r: r["reason"].isNotNull())))


def read_json_lines(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read RSVP JSON lines as a batch with the schema inferred from the data.

    Inference costs a pass over the sampled input; lower ``sampling_ratio``
    on large inputs.  Lines that do not parse land in ``_corrupt_record``.
    """
    return spark.read.option("samplingRatio", sampling_ratio).json(path)


# Reference SQL (DuckDB): the raw log, every whole text frame verbatim.
RAW_LOG_SQL = "SELECT seq, payload AS value FROM rsvp_frames WHERE kind = 'text'"

# Reference SQL (DuckDB): a viewer's tail from mark 0.
LIVE_TAIL_SQL = "SELECT seq, payload AS value FROM rsvp_frames WHERE kind = 'text' AND seq > 0"
