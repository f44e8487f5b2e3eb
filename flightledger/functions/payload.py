"""Column codecs for refresh-request payloads.

A payload is standard base64 of UTF-8 JSON such as
``{"processing_id_type":"li_code","processing_id":"LI-1000042"}``. Decoding is
a chain of ``try_`` functions, so one bad record yields a reject reason
instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The three kinds of refresh request.
TRIGGER_TYPES = ["li_code", "flight_id", "import_id"]

# Standard base64 alphabet, whole groups, then an optional final group that is
# either padded or not; blanks, line breaks and stray characters never match.
BASE64_TEXT = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?\z"
# An import id: ASCII digits, optionally after one minus sign.
IMPORT_ID_TEXT = r"^-?[0-9]+\z"
# Appended after the payload to detect text trailing the JSON object, which the
# JSON parser would otherwise ignore.
_END_MARK = "~end-of-payload~"


def decode_base64(data: Column) -> Column:
    return F.when(data.rlike(BASE64_TEXT), F.try_to_binary(data, F.lit("base64")))


def decode_utf8(raw: Column) -> Column:
    return F.try_validate_utf8(raw.cast("string"))


def parse_object(text: Column) -> Column:
    """The JSON object ``text`` holds, as a variant; null unless it is exactly one object.

    Duplicate keys make the parse fail. The text is parsed as the first element
    of an array and as the first value of an object, each followed by an end
    mark. Text after the payload's object would have to close both an array and
    an object to go unnoticed, so it is always rejected.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit(f',"e":"{_END_MARK}"}}')))
    inside_complete = F.try_variant_get(inside, "$.e", "string") == F.lit(_END_MARK)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))
    complete = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    obj = F.try_variant_get(wrapped, "$[0]", "variant")
    return F.when(complete & inside_complete & F.schema_of_variant(obj).startswith("OBJECT"), obj)


def _is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def _absent_or_null(v: Column) -> Column:
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def with_decoded_payload(df: DataFrame, data: str = "data") -> DataFrame:
    """Add ``processing_id_type``, ``processing_id`` and ``reject_reason`` decoded from ``data``.

    The reason is the first failing check, in this order: bad_base64 (null
    data too), bad_utf8, bad_json, missing_type, missing_id, unknown_type,
    id_not_string, bad_import_id. Type and id are null on rejected records.
    Each stage is its own projection, so later checks refer to an earlier
    stage's column instead of repeating its whole expression.
    """
    staged = (
        df.withColumn("_raw", decode_base64(F.col(data)))
        .withColumn("_text", decode_utf8(F.col("_raw")))
        .withColumn("_obj", parse_object(F.col("_text")))
        .withColumn("_t", F.try_variant_get(F.col("_obj"), "$.processing_id_type", "variant"))
        .withColumn("_i", F.try_variant_get(F.col("_obj"), "$.processing_id", "variant"))
        .withColumn("_tt", F.when(_is_string(F.col("_t")), F.try_variant_get(F.col("_t"), "$", "string")))
        .withColumn("_it", F.when(_is_string(F.col("_i")), F.try_variant_get(F.col("_i"), "$", "string")))
    )
    reason = (
        F.when(F.col("_raw").isNull(), "bad_base64")
        .when(F.col("_text").isNull(), "bad_utf8")
        .when(F.col("_obj").isNull(), "bad_json")
        .when(_absent_or_null(F.col("_t")), "missing_type")
        .when(_absent_or_null(F.col("_i")), "missing_id")
        .when(~F.coalesce(F.col("_tt").isin(*TRIGGER_TYPES), F.lit(False)), "unknown_type")
        .when(F.col("_it").isNull(), "id_not_string")
        .when((F.col("_tt") == F.lit("import_id")) & ~F.col("_it").rlike(IMPORT_ID_TEXT), "bad_import_id")
    )
    ok = F.col("reject_reason").isNull()
    return (
        staged.withColumn("reject_reason", reason)
        .withColumn("processing_id_type", F.when(ok, F.col("_tt")))
        .withColumn("processing_id", F.when(ok, F.col("_it")))
        .drop("_raw", "_text", "_obj", "_t", "_i", "_tt", "_it")
    )


def encode_payload(processing_id_type: Column, processing_id: Column) -> Column:
    """Base64 of the UTF-8 JSON request, keys in order, no white space, padded, one line.

    ``to_json`` escapes quote, backslash and control characters and leaves
    every other character as it is. ``base64`` breaks lines after 76
    characters, so the line breaks are removed.
    """
    body = F.to_json(F.struct(processing_id_type.alias("processing_id_type"), processing_id.alias("processing_id")))
    return F.regexp_replace(F.base64(F.encode(body, "UTF-8")), r"[\r\n]", "")
