"""Decoding tick messages: UTF-8 JSON values to typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from .. import schemas
from .columns import parse_event_time

# The fields of a tick value, in output order (timestamp becomes event_time).
TICK_FIELDS = tuple(schemas.TICK_JSON.fieldNames())


# Marks the end of a value while it is parsed, with a hash of the whole value,
# which no text inside it can know.
_END = " end of value "

# What Spark would read beyond the JSON standard.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_json_value(text: Column) -> Column:
    """True when the text is one JSON value and nothing else: then it fills an
    array alone, and two places together with another value."""
    length = lambda after: F.json_array_length(F.concat(F.lit("["), text, F.lit(f"{after}]")))
    return F.coalesce((length("") == 1) & (length(",0") == 2), F.lit(False))


def decode_ticks(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                 fields: tuple[str, ...] = TICK_FIELDS, valid: str | None = None) -> DataFrame:
    """One row per message: ``keep`` columns, event_time and the tick
    fields. Missing fields and JSON nulls give NULL, unknown fields are
    ignored, text comes back with JSON escapes resolved, and a value that is
    not a valid JSON object, with nothing after it, gives NULL in all of them.

    ``fields`` names the tick fields a query needs (all six by default);
    converting fewer fields makes the parse cheaper. ``valid`` names a column
    to add that tells whether the value is such an object.

    The value is parsed once, as an array of it and an end mark: text after the
    object leaves no mark in second place. The parsed array goes through a
    generator (``explode``). The optimizer cannot push later filters below a
    generator, so it never re-parses the JSON once per referenced field."""
    own = [f for f in schemas.TICK_JSON.fields if f.name in fields]
    code = F.xxhash64("value")
    text = F.concat(F.lit("["), F.col("value").cast("string"), F.lit(f',{{"{_END}":'), code, F.lit("}]"))
    items = F.from_json(text, ArrayType(StructType([*own, StructField(_END, LongType())])), STRICT_JSON)

    rows = messages.select(*keep, F.explode(F.array(F.struct(items.alias("items"), code.alias("code")))).alias("_parsed"))
    rows = rows.select(*keep, F.col("_parsed.items").alias("_items"), F.col("_parsed.code").alias("_code"))
    tick = F.get("_items", F.lit(0))
    sound = F.coalesce((F.size("_items") == 2) & (F.get("_items", F.lit(1))[_END] == F.col("_code")) & tick.isNotNull(), F.lit(False))
    found = {f.name: F.when(sound, tick[f.name]) for f in own}
    columns = [parse_event_time(column).alias("event_time") if name == "timestamp" else column.alias(name)
               for name, column in found.items()]
    return rows.select(*keep, *columns, *([sound.alias(valid)] if valid else []))
