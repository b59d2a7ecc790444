"""Column functions that turn raw topic messages into rows and back.

All of them are built-in Spark expressions, so parsing runs inside
whole-stage codegen on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia import schemas

# ISO-8601 date-time with a mandatory UTC offset (or Z) and optional
# fractional seconds, e.g. 2026-04-30T02:20:22.864574+02:00.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

# Characters JSON allows around a value: space, tab, line feed, return.
JSON_WHITESPACE = " \t\n\r"


def utf8_text(col: Column | str) -> Column:
    """Binary message bytes as text; NULL when they are not valid UTF-8."""
    text = F.col(col).cast("string") if isinstance(col, str) else col.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def utf8_text_lenient(col: Column | str) -> Column:
    """Binary bytes as text, invalid UTF-8 sequences replaced by U+FFFD."""
    text = F.col(col).cast("string") if isinstance(col, str) else col.cast("string")
    return F.make_valid_utf8(text)


def event_time(timestamp_text: Column | str) -> Column:
    """The instant an ISO-8601 text with offset denotes; NULL if it denotes none.

    Text without an offset, in another layout or naming an impossible
    calendar date (2026-02-30) gives NULL instead of an error.
    """
    text = F.col(timestamp_text) if isinstance(timestamp_text, str) else timestamp_text
    return F.try_to_timestamp(text, F.lit(ISO_INSTANT_FORMAT))


def _of_type(value: Column, kind: T.DataType) -> Column:
    """A parsed field, or NULL where its JSON type is not the declared one."""
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(kind, T.ArrayType):
        return F.when(F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>"),
                      F.try_variant_get(value, "$", kind.simpleString()))
    return value


def with_payload(messages: DataFrame, payload: T.StructType, value_col: str = "value") -> DataFrame:
    """Add the parsed message as a struct ``data``; NULL unless it is one JSON object.

    Texts and lists are read as variants first, which keep their JSON type.
    The parsed value is used several times, so it is a column of its own:
    inside one expression it would be parsed again for each use.
    """
    kept = (T.StringType, T.ArrayType)
    raw = T.StructType([T.StructField(f.name, T.VariantType() if isinstance(f.dataType, kept) else f.dataType) for f in payload])
    options = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    columns = messages.columns
    texts = messages.select(*columns, utf8_text(value_col).alias("_text"))
    parsed = texts.select(*columns, "_text", F.from_json("_text", raw, options).alias("_parsed"))
    # The parser stops after the first value; as a list, text after it shows.
    trimmed = F.trim("_text", F.lit(JSON_WHITESPACE))
    single = F.json_array_length(F.concat(F.lit("["), "_text", F.lit("]"))) == 1
    fields = F.struct(*(_of_type(F.col("_parsed")[f.name], f.dataType).alias(f.name) for f in payload))
    whole = trimmed.startswith("{") & trimmed.endswith("}") & single & F.col("_parsed").isNotNull()
    return parsed.select(*columns, F.when(whole, fields).alias("data"))


def parse_clicks(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Click messages to bronze click rows, one per message.

    A message whose value is NULL, not UTF-8 or not a JSON object becomes a
    row of NULLs, as live ingest keeps it. Text fields are kept exactly.
    """
    return with_payload(messages.select(value_col), schemas.CLICK_PAYLOAD, value_col).select(
        *[F.col(f"data.{c}").alias(c) for c in schemas.CLICK_FIELDS],
        event_time(F.col("data.timestamp")).alias("event_time"),
    )


def parse_orders(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Order messages to bronze order-event rows, one per message.

    A field of the wrong JSON type is NULL and leaves the others intact; a
    quoted "NaN" amount is a string, hence NULL too.
    """
    amount = F.col("data.amount")
    return with_payload(messages.select(value_col), schemas.ORDER_PAYLOAD, value_col).select(
        F.col("data.order_id").alias("order_id"),
        F.col("data.user_id").alias("user_id"),
        F.col("data.status").alias("status"),
        F.when(~F.isnan(amount), amount).alias("amount"),
        F.col("data.items").alias("items"),
        F.col("data.timestamp").alias("timestamp"),
        event_time(F.col("data.timestamp")).alias("event_time"),
    )


def items_array(items: Column | str) -> Column:
    """Bronze ``items`` JSON text (["sku-1001","sku-1017"]) as an array."""
    col = F.col(items) if isinstance(items, str) else items
    return F.from_json(col, T.ArrayType(T.StringType()))


def items_text(items: Column | str) -> Column:
    """An ``items`` array as compact JSON text, the stored bronze form."""
    col = F.col(items) if isinstance(items, str) else items
    return F.to_json(col)


def with_items_array(df: DataFrame) -> DataFrame:
    """Return ``df`` with ``items`` as ARRAY<STRING>, parsing stored JSON text."""
    if isinstance(df.schema["items"].dataType, T.StringType):
        return df.withColumn("items", items_array("items"))
    return df


def with_items_text(df: DataFrame) -> DataFrame:
    """Return ``df`` with ``items`` as JSON text, the stored bronze form."""
    if isinstance(df.schema["items"].dataType, T.ArrayType):
        return df.withColumn("items", items_text("items"))
    return df


def encode_messages(rows: DataFrame, key_field: str, fields: list[str]) -> DataFrame:
    """Rows to keyed JSON messages: ``key`` and ``value`` as UTF-8 bytes.

    ``to_json`` leaves out NULL fields, so sparse updates stay sparse.
    Rows without a key are not published.
    """
    return rows.filter(F.col(key_field).isNotNull()).select(
        F.encode(F.col(key_field), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*[F.col(c) for c in fields])), "UTF-8").alias("value"),
    )
