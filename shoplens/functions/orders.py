"""Wire schema of an order record and the expressions that decode and type it.

An order record is one JSON object per message (or one CSV line of the order
file) with eleven optional fields.  Decoding is done entirely with built-in
JSON functions:

1. the value bytes are read as UTF-8 with invalid bytes replaced by U+FFFD;
2. a bare ``NaN`` token (a missing value written by the producer) is turned
   into JSON ``null`` -- only outside string literals, so text that happens
   to contain ``NaN`` is left alone;
3. the text must be exactly one JSON object; Spark's JSON reader would
   otherwise accept trailing garbage after the first object, so the check
   wraps the text in an array and counts its elements;
4. ``from_json`` with the wire schema types the fields: an integer field
   takes only a JSON integer within 32 bits (12.0 or "12" give NULL), and a
   string field takes a JSON string, or the text of a bare number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import col_of, comma_decimal, decimal_number, utc_timestamp, whole_int

# The eleven order fields in file order, as they travel on the topic.
ORDER_FIELDS = (
    "OrderID",
    "Product",
    "QuantityOrdered",
    "PriceEach",
    "OrderDate",
    "CustomerShippingAddress",
    "CityStore",
    "Category",
    "CustomerGender",
    "CustomerAgeRange",
    "Discount",
)
INT_FIELDS = ("OrderID", "QuantityOrdered")
TEXT_FIELDS = (
    "Product",
    "CustomerShippingAddress",
    "CityStore",
    "Category",
    "CustomerGender",
    "CustomerAgeRange",
)

WIRE_SCHEMA = T.StructType(
    [T.StructField(name, T.IntegerType() if name in INT_FIELDS else T.StringType(), True) for name in ORDER_FIELDS]
)

# Schema of a typed order record (after decoding).
TYPED_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("OrderID", T.IntegerType(), True),
        T.StructField("Product", T.StringType(), True),
        T.StructField("QuantityOrdered", T.IntegerType(), True),
        T.StructField("PriceEach", T.DoubleType(), True),
        T.StructField("OrderDate", T.TimestampType(), True),
        T.StructField("CustomerShippingAddress", T.StringType(), True),
        T.StructField("CityStore", T.StringType(), True),
        T.StructField("Category", T.StringType(), True),
        T.StructField("CustomerGender", T.StringType(), True),
        T.StructField("CustomerAgeRange", T.StringType(), True),
        T.StructField("Discount", T.DoubleType(), True),
    ]
)

# A bare NaN in a value position that lies outside every string literal: the
# lookahead requires an even number of unescaped quotes after the token.
_BARE_NAN = (
    r'(?<=[:\[,])(\s*)NaN(?=\s*[,}\]])'
    r'(?=(?:[^"\\]++|\\.)*+(?:"(?:[^"\\]++|\\.)*+"(?:[^"\\]++|\\.)*+)*+$)'
)


def message_text(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(col_of(value).cast("string"))


def without_bare_nan(text: Column) -> Column:
    """JSON text with each bare ``NaN`` value written as ``null``.

    The pattern runs only on texts that contain ``NaN`` at all.
    """
    return F.when(text.contains("NaN"), F.regexp_replace(text, _BARE_NAN, "$1null")).otherwise(text)


def json_text(value: Column | str = "value") -> Column:
    """Message value as JSON text: valid UTF-8, bare ``NaN`` written as ``null``."""
    return without_bare_nan(message_text(value))


# A string literal as JSON allows it: no raw control characters.
_STRING_LITERAL = r'"(?:[^"\\\x00-\x1F]|\\.)*+"'


def is_json_object(json_text: Column) -> Column:
    """True when the text is exactly one complete JSON object (never NULL).

    Spark's parser stops at a closing bracket, so the text is counted inside
    an array with a second element; a text with a closing bracket of its own
    must also be alone in an array without one.  The parser reads single
    quotes and raw line breaks in strings, so where a text has such characters,
    no quote may be left outside proper string literals.
    """
    elements = lambda rest: F.json_array_length(F.concat(F.lit("["), json_text, F.lit(rest)))
    one_value = (elements(",0]") == 2) & F.when(json_text.contains("]"), elements("]") == 1).otherwise(True)
    literal = ~F.regexp_replace(json_text, _STRING_LITERAL, "").rlike("[\"']")
    strict = F.when(json_text.rlike(r"['\x00-\x1F]"), literal).otherwise(True)
    return F.coalesce(json_text.rlike(r"^\s*\{") & one_value & strict, F.lit(False))


def type_order_fields(raw: Column) -> list[Column]:
    """The eleven typed order fields from a struct of wire fields.

    ``OrderID`` and ``QuantityOrdered`` are expected to be ints already;
    ``PriceEach`` is read as a number (a decimal comma gives NULL),
    ``Discount`` with every comma turned into a point, ``OrderDate`` as UTC
    ``yyyy-MM-dd HH:mm:ss``; text fields are kept exactly as written.
    """
    return [
        raw["OrderID"].alias("OrderID"),
        raw["Product"].alias("Product"),
        raw["QuantityOrdered"].alias("QuantityOrdered"),
        decimal_number(raw["PriceEach"]).alias("PriceEach"),
        utc_timestamp(raw["OrderDate"]).alias("OrderDate"),
        raw["CustomerShippingAddress"].alias("CustomerShippingAddress"),
        raw["CityStore"].alias("CityStore"),
        raw["Category"].alias("Category"),
        raw["CustomerGender"].alias("CustomerGender"),
        raw["CustomerAgeRange"].alias("CustomerAgeRange"),
        comma_decimal(raw["Discount"]).alias("Discount"),
    ]


def decode_json_text(text: Column | str) -> Column:
    """Struct of the eleven wire fields from JSON text (see :func:`json_text`).

    All fields are NULL when the text is not exactly one JSON object.  Give
    the text its own column first: the expression reads it three times.
    """
    t = col_of(text)
    parsed = F.from_json(t, WIRE_SCHEMA)
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in WIRE_SCHEMA.fields])
    return F.when(is_json_object(t), parsed).otherwise(empty)


def decode_order_value(value: Column | str = "value") -> Column:
    """Struct of the eleven wire fields of a message value; all NULL when malformed."""
    return decode_json_text(json_text(value))


def wire_fields_from_text(columns: dict[str, Column]) -> Column:
    """Struct of wire fields from the text columns of an order-file line.

    The integer fields take a whole number within 32 bits (12 or 12.0),
    anything else is NULL; other fields keep their text.
    """
    fields = []
    for name in ORDER_FIELDS:
        c = columns[name]
        fields.append((whole_int(c) if name in INT_FIELDS else c).alias(name))
    return F.struct(*fields)
