"""Message codecs: bar and tick JSON, typed views and the quarantine rules.

A message counts only if its whole text is one JSON object; decoding and the
quarantine share that rule. A message that is not UTF-8, not JSON or not an object
decodes to a row of nulls. Keys match exactly (case matters), the last of repeated keys counts, unknown keys are ignored, numbers land as the text of
the parsed double, a bare NaN lands as ``"NaN"`` with its quotes and nested
values land as compact JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.measures import finite_or_null
from quotelake.functions.timefmt import (
    NUMBER_PATTERN,
    epoch_seconds,
    epoch_text_to_ts,
    iso_micros_naive,
    iso_seconds_utc,
    parse_iso,
)
from quotelake.schemas import BAR_FIELDS, BAR_MESSAGE_SCHEMA, TICK_MESSAGE_SCHEMA

# The measure keys of a bar message.
BAR_MEASURE_KEYS = ["Open", "High", "Low", "Close", "Volume"]

# Variant type names that count as JSON numbers (or a null value).
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE|VOID)"

# A bare NaN token in value position; replaced by null before strict parsing.
_BARE_NAN = r"(:\s*)NaN(?=\s*[,}\]])"

_IDENTITY = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("datetime", T.StringType())])
_MEASURES = T.StructType([T.StructField(key, T.VariantType()) for key in BAR_MEASURE_KEYS])

# A text between braces, parser options, and a JSON string with its quotes.
_BRACES = r"(?s)\A\s*\{.*\}\s*\z"
_STRICT = {"allowSingleQuotes": "false"}
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def message_text(value: Column) -> Column:
    """The message bytes as text, or null when they are not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a let binding).

    Spark inlines a column expression everywhere it is referenced; wrapping
    it in a one-element array and a lambda computes it once per row however
    often ``body`` uses it.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _has_infinity(text: Column) -> Column:
    """True if a number of the message is infinite, which JSON does not allow."""
    outside_strings = F.regexp_replace(text, _JSON_STRING, '""')
    return F.when(text.contains("INF") | text.contains("Infinity"), outside_strings.rlike("INF|Infinity")).otherwise(False)


def _closes_brackets(text: Column) -> Column:
    """True if the text, set in brackets, ends them early. As a field of an object, such a text can't be followed by another field."""
    as_field = F.from_json(F.concat(F.lit('{"message":'), text, F.lit(',"end":1}')), "end int", _STRICT)
    return F.when(text.contains("]"), F.coalesce(as_field["end"] != 1, F.lit(True))).otherwise(False)


def parse_object(text: Column, schema: T.StructType) -> Column:
    """The text as a struct if all of it is one JSON object, else null.

    The parser stops after the first value of a text. In brackets the text must be a
    valid array up to its end, and that array must hold one element.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), _STRICT)
    whole = text.rlike(_BRACES) & ~_has_infinity(text) & ~_closes_brackets(text)
    return F.when(whole, bind(items, lambda x: F.when(F.size(x) == 1, F.get(x, F.lit(0)))))


def decode(value: Column, schema: T.StructType = BAR_MESSAGE_SCHEMA) -> Column:
    """Parse a message into a struct of string fields, null for anything but one whole JSON object."""
    return bind(message_text(value), lambda text: parse_object(text, schema))


def other_fields(value: Column, known: list[str]) -> Column:
    """The fields of a message beyond the ``known`` ones, as a map from name to number and text.

    A number has its value as ``number``. A string, a boolean and a nested value have a ``text``, the
    last as compact JSON. JSON null and a bare NaN have neither. A repeated name has one of its values.
    The value must be a message that ``decode`` accepts.
    """
    def fields(text: Column) -> Column:
        return F.struct(F.from_json(text, "map<string,string>", _STRICT).alias("texts"), F.from_json(text, "map<string,variant>", _STRICT).alias("values"))

    def describe(text: Column, variant: Column) -> Column:
        kind = F.schema_of_variant(variant)
        # A bare NaN has quotes in its text, but not in its value.
        sent = (kind != "STRING") | (text == F.try_variant_get(variant, "$", "string"))
        number = kind.rlike(_NUMERIC_VARIANT)
        return F.struct(F.when(number, text.try_cast("double")).alias("number"), F.when(~number & sent, text).alias("text"))

    def described(message: Column) -> Column:
        names = F.array_except(F.map_keys(message["texts"]), F.array(*map(F.lit, known)))
        return F.map_from_arrays(names, F.transform(names, lambda name: describe(message["texts"][name], message["values"][name])))

    return bind(bind(message_text(value), fields), described)


def decode_columns(df: DataFrame, schema: T.StructType = BAR_MESSAGE_SCHEMA,
                   keep: list[str] | None = None, value_col: str = "value") -> DataFrame:
    """Replace ``value`` by the decoded fields, in schema order, after the ``keep`` columns."""
    keep = keep or []
    decoded = df.select(*keep, decode(F.col(value_col), schema).alias("_msg"))
    return decoded.select(*keep, *[F.col("_msg")[f.name].alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- typing

def finite_double(text: Column) -> Column:
    """The text as a double when it is a finite decimal or exponent number, else null."""
    d = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(d) < F.lit(float("inf"))), d)


def integral_long(text: Column) -> Column:
    """The text as a whole number (``1200.0`` and ``1.2345678E7`` count), else null."""
    d = text.try_cast("decimal(38,9)")
    return F.when(text.rlike(NUMBER_PATTERN) & (d == F.floor(d)), d.try_cast("bigint"))


def typed_bar_columns(prefix: str = "") -> list[Column]:
    """Typed columns of a decoded bar message (fields Open .. datetime)."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return [
        c("symbol").alias("symbol"),
        parse_iso(c("datetime"), offsets=True).alias("bar_ts"),
        finite_double(c("Open")).alias("open"),
        finite_double(c("High")).alias("high"),
        finite_double(c("Low")).alias("low"),
        finite_double(c("Close")).alias("close"),
        integral_long(c("Volume")).alias("volume"),
        epoch_text_to_ts(c("timestamp")).alias("ingest_ts"),
    ]


def typed_tick_columns(prefix: str = "") -> list[Column]:
    """Typed columns of a decoded tick message (fields price, ticker, ts).

    ``ts`` is ISO-8601 text without an offset or with ``Z`` (UTC), or epoch
    seconds as a plain number, rounded to the microsecond.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    ts = c("ts")
    return [
        finite_double(c("price")).alias("price"),
        c("ticker").alias("ticker"),
        F.when(ts.rlike(NUMBER_PATTERN), epoch_text_to_ts(ts))
        .otherwise(parse_iso(ts, offsets=False)).alias("ts"),
    ]


# ---------------------------------------------------------------- quarantine

def quarantine_reason(value: Column) -> Column:
    """Why a bar message cannot be used, or null for a good message.

    Reasons, first match wins:

    * ``null_value``    - null or zero bytes;
    * ``not_object``    - not UTF-8, not JSON, truncated, or JSON other than an object;
    * ``no_bar_fields`` - an object without any bar key (probes, ``{}``);
    * ``bad_bar``       - symbol missing, null or empty; datetime missing or not
      ISO-8601; or a measure holding something other than a number, a bare
      NaN or null.

    Measures are parsed as variants, whose types tell numbers from strings and objects.
    """
    def parsed(text: Column) -> Column:
        plain = F.regexp_replace(text, _BARE_NAN, "$1null")
        return F.struct(F.json_object_keys(plain).alias("keys"), parse_object(text, _IDENTITY).alias("bar"), parse_object(plain, _MEASURES).alias("measures"))

    def classify(m: Column) -> Column:
        bad_measure = F.lit(False)
        for key in BAR_MEASURE_KEYS:
            bad_measure = bad_measure | ~F.coalesce(F.schema_of_variant(m["measures"][key]), F.lit("VOID")).rlike(_NUMERIC_VARIANT)
        symbol = m["bar"]["symbol"]
        bad_bar = symbol.isNull() | (symbol == "") | parse_iso(m["bar"]["datetime"], offsets=True).isNull() | bad_measure
        return (F.when(m["bar"].isNull(), F.lit("not_object"))
                .when(~F.arrays_overlap(m["keys"], F.array(*map(F.lit, BAR_FIELDS))), F.lit("no_bar_fields"))
                .when(bad_bar, F.lit("bad_bar")))

    return (F.when(value.isNull() | (F.octet_length(value) == 0), F.lit("null_value"))
            .otherwise(bind(bind(message_text(value), parsed), classify)))


# ---------------------------------------------------------------- encoding

def bar_message(open_: Column, high: Column, low: Column, close: Column, adj_close: Column | None,
                volume: Column, symbol: Column, ingest_ts: Column, bar_ts: Column) -> Column:
    """A bar message as UTF-8 JSON bytes.

    Keys in order: Open, High, Low, Close, [Adj Close,] Volume (whole), symbol,
    timestamp (epoch seconds, six decimals) and datetime (UTC ISO-8601 with
    ``+00:00``).  Missing and non-finite measures are written as null, so the
    text is strict JSON; no field is omitted.
    """
    parts = [finite_or_null(open_).alias("Open"), finite_or_null(high).alias("High"),
             finite_or_null(low).alias("Low"), finite_or_null(close).alias("Close")]
    if adj_close is not None:
        parts.append(finite_or_null(adj_close).alias("Adj Close"))
    parts += [
        F.round(finite_or_null(volume)).try_cast("bigint").alias("Volume"),
        symbol.alias("symbol"),
        epoch_seconds(ingest_ts).alias("timestamp"),
        iso_seconds_utc(bar_ts).alias("datetime"),
    ]
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}).cast("binary")


def tick_message(price: Column, ticker: Column, ts: Column) -> Column:
    """A tick message as UTF-8 JSON bytes with string fields price, ticker and ts.

    price is decimal text (null when missing), ticker is unchanged and ts is
    UTC ``yyyy-MM-ddTHH:mm:ss.ffffff`` without an offset.
    """
    body = F.struct(price.cast("string").alias("price"), ticker.alias("ticker"),
                    iso_micros_naive(ts).alias("ts"))
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")


def decode_ticks(value: Column) -> Column:
    """Parse a tick message into its three string fields."""
    return decode(value, TICK_MESSAGE_SCHEMA)
