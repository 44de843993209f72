"""JSON encoding of rows and type checks on parsed JSON values.

Checks work on Spark's VARIANT type: ``try_parse_json`` parses a message
once in the JVM, and each field is then looked up and typed without a
Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The JSON number grammar (RFC 8259), for numbers sent as strings.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
# Whether a JSON object may hold a field twice when it is parsed into a VARIANT.
REPEATED_FIELDS = "spark.sql.variant.allowDuplicateKeys"
_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def encode_json(*columns: str | Column, keep_nulls: bool = False) -> Column:
    """One JSON object per row from the given columns, in their order.

    Null fields are left out unless ``keep_nulls``.
    """
    options = {"ignoreNullFields": "false"} if keep_nulls else None
    return F.to_json(F.struct(*columns), options)


def with_parsed_json(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the column ``text`` as a VARIANT if it is one complete JSON value, else null.

    Spark's parser stops after the first value and ignores what follows.
    So the text is parsed, once, as the first element of a list that ends
    with the text's hash; anything after the value breaks or shifts the list.
    Of a field given twice, the last one counts.
    """
    value = F.col(text).cast("string")
    listed = F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]"))
    conf = rows.sparkSession.conf
    usual = conf.get(REPEATED_FIELDS, "false")
    conf.set(REPEATED_FIELDS, "true")  # Spark reads it here, as it resolves the expression
    try:
        rows = rows.withColumn("_list", F.try_parse_json(listed))
    finally:
        conf.set(REPEATED_FIELDS, usual)
    whole = F.try_variant_get("_list", "$[1]", "bigint") == F.xxhash64(value)
    return rows.withColumn(name, F.when(whole, F.variant_get("_list", "$[0]", "variant"))).drop("_list")


class JsonChecks:
    """Field lookups and type tests on a VARIANT column holding a JSON object."""

    def __init__(self, variant: Column):
        self.v = variant

    def is_object(self) -> Column:
        return F.schema_of_variant(self.v).startswith("OBJECT")

    def field(self, name: str) -> Column:
        return F.variant_get(self.v, f"$.{name}", "variant")

    def self_kind(self) -> Column:
        """JSON type of the variant itself (for a field already looked up)."""
        return F.schema_of_variant(self.v)

    def self_string(self) -> Column:
        return F.variant_get(self.v, "$", "string")

    def self_number(self) -> Column:
        """The variant itself as a double when it is a number or a string holding one."""
        kind = F.schema_of_variant(self.v)
        numeric = kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")
        text = F.variant_get(self.v, "$", "string")
        from_text = F.when(text.rlike(JSON_NUMBER), text.try_cast("double"))
        return F.when(numeric, F.try_variant_get(self.v, "$", "double")) \
            .when(kind == "STRING", from_text)

    @staticmethod
    def is_whole(number: Column) -> Column:
        return number == F.floor(number)

    @staticmethod
    def in_int_range(number: Column) -> Column:
        return number.between(INT_MIN, INT_MAX)

