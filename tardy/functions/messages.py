"""Decoding of topic messages (one stop record of UTF-8 JSON per message).

Plan records look like ``{"@id", "tl": {"@f", "@c", "@n", ...}, "dp": {"@pt", ...}}``;
change records like ``{"@id", "@eva", "dp": {"@ct", "m": ...}}`` where ``m``
is absent, one message object, or an array of message objects (oldest
first).  A value is accepted if it is one JSON object and nothing else
(:func:`json_object`); other values land in a corrupt-record field instead of
failing the job.  The branches ``tl`` and ``dp`` are decoded on their own, so a
branch of another shape is NULL, not a lost record.  ``m`` is kept as
raw JSON text and decoded as an array, which accepts both of its shapes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"


def _texts(*names: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in names])



MESSAGE = T.StructType([
    T.StructField("@id", T.StringType()),
    T.StructField("@t", T.StringType()),
    T.StructField("@c", T.StringType()),
    T.StructField("@ts", T.StringType()),
    T.StructField("@ts-tts", T.StringType()),
])

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Follows a value that is read as the first of two array elements; it is missing if the value ends the array itself.
_END = "~end of value~"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column) -> Column:
    """``value`` as a generated column, which Spark computes once per row.

    Spark copies an ordinary column into every later filter and projection that uses it,
    so a payload would be parsed again for each of its fields. A select takes one such column.
    """
    return F.explode_outer(F.array(value))


def payload_text(raw: Column | str) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(_col(raw).cast("string"))


def json_value(text: Column | str) -> Column:
    """The text of exactly one JSON value, NULL for anything else.

    The text is read as the first of two array elements, so anything before or after a value shows.
    """
    values = F.from_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_END}"]')), T.ArrayType(T.StringType()), _STRICT)
    return _first(values, lambda found: F.when((F.size(found) == 2) & (found[1] == _END), found[0]))


def _first(parsed: Column, build) -> Column:
    """``build(parsed)``, where ``parsed`` is computed once however often ``build`` uses it."""
    return F.transform(F.array(parsed), build)[0]


def _starts_object(text: Column) -> Column:
    return text.rlike(r"\A[ \t\r\n]*\{")


def json_object(text: Column | str) -> Column:
    """The text of a value that is one JSON object, NULL for anything else."""
    return F.when(_starts_object(_col(text)), json_value(text))


def _decode(text: Column, names: list[str], branches: dict[str, T.StructType]) -> Column:
    """The record in ``text``: one parse of the whole, and one of each branch."""
    padded = F.concat(F.lit("["), text, F.lit(f',{{"{CORRUPT}":"{_END}"}}]'))

    def record(found: Column) -> Column:
        valid = F.coalesce(_starts_object(text) & (F.size(found) == 2) & (found[1][CORRUPT] == _END), F.lit(False))
        top = lambda name: F.when(valid, found[0][name])
        return F.when(text.isNotNull(), F.struct(
            *[top(name).alias(name) for name in names],
            *[F.when(_starts_object(top(name)), F.from_json(top(name), fields, _STRICT)).alias(name) for name, fields in branches.items()],
            F.when(~valid, text).alias(CORRUPT)))

    return _first(F.from_json(padded, T.ArrayType(_texts(*names, *branches, CORRUPT)), _STRICT), record)


def decode_plan(text: Column | str, departure: tuple[str, ...] = ("@pt",)) -> Column:
    """Plan record struct with ``_corrupt`` holding values that are not JSON objects; ``departure`` names the fields of ``dp``."""
    return _decode(_col(text), ["@id"], {"tl": _texts("@f", "@c", "@n"), "dp": _texts(*departure)})


def decode_change(text: Column | str, departure: tuple[str, ...] = ("@ct", "m")) -> Column:
    """Change record struct; ``dp.m`` stays raw JSON text whatever its shape."""
    return _decode(_col(text), ["@id", "@eva"], {"dp": _texts(*departure)})


def message_list(m_raw: Column | str) -> Column:
    """The messages of ``dp.m`` as an array; a lone object becomes a list of one."""
    return F.from_json(_col(m_raw), T.ArrayType(MESSAGE))


def message_codes(m_raw: Column | str) -> Column:
    """The ``@c`` of every message in order (NULL elements where missing); NULL without m."""
    return F.transform(message_list(m_raw), lambda m: m["@c"])


def last_code(m_raw: Column | str) -> Column:
    """The code of the last message, NULL when there is none."""
    return F.try_element_at(message_codes(m_raw), F.lit(-1))


def plan_fields(record: Column) -> list[Column]:
    """stop_id, c, f, n, pt of a decoded plan record."""
    return [record["@id"].alias("stop_id"), record["tl"]["@c"].alias("c"),
            record["tl"]["@f"].alias("f"), record["tl"]["@n"].alias("n"),
            record["dp"]["@pt"].alias("pt")]


def change_fields(record: Column) -> list[Column]:
    """stop_id, ct, code of a decoded change record."""
    return [record["@id"].alias("stop_id"), record["dp"]["@ct"].alias("ct"),
            last_code(record["dp"]["m"]).alias("code")]


def string_id(text: Column | str, parsed: Column) -> Column:
    """The ``@id`` of a JSON object, NULL unless it is a string."""
    return string_leaf(parsed, "$['@id']", F.from_json(json_object(text), _texts("@id"), _STRICT)["@id"])


def string_leaf(parsed: Column, path: str, fallback: Column) -> Column:
    """The text at ``path`` of a parsed (variant) record, NULL unless it is a JSON string.

    ``fallback`` is used when the variant parser rejected a document that
    the schema decoder accepted (for example one with a repeated key).
    """
    leaf = F.try_variant_get(parsed, path, "variant")
    strict = F.when(F.schema_of_variant(leaf) == "STRING", F.try_variant_get(parsed, path, "string"))
    return F.when(parsed.isNull(), fallback).otherwise(strict)
