"""Column functions over API responses: is a page good, and what it holds.

A page response is good when the HTTP status is 200 and the body is a JSON
object whose member ``value`` holds an array; the records are that array's
elements.  Bodies are parsed once, JVM-side, into a VARIANT, so the check,
the record array and every field read need no Python and no fixed schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_ARRAY_FIELD = "value"
NOT_JSON = "not_json"
NO_VALUE_ARRAY = "no_value_array"
# Session setting under which the last of a JSON object's members with one name counts.
REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"
# One VARIANT holds at most 128 MiB; larger bodies are read record by record.
VARIANT_BYTES = 100 << 20


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parsed_body(body: Column | str = "body") -> Column:
    """The body as a VARIANT; null when it is not JSON (truncated, empty, null, or followed by more text).

    The parser stops at the end of a value, so the body is read as the only
    element of an array, where more text shows.  A member name that occurs
    twice is JSON if the session allows it (:data:`REPEATED_NAMES`).
    """
    text = _c(body)
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    single = F.filter(F.array(alone), lambda elements: F.size(elements) == 1)
    blank = F.lit(" \t\r\n")
    closed = ~F.ltrim(text, blank).startswith("{") | F.rtrim(text, blank).endswith("}")
    return F.when(closed, F.try_element_at(F.try_element_at(single, F.lit(1)), F.lit(1)))


def record_array(body: Column | str = "body", field: str = RECORD_ARRAY_FIELD) -> Column:
    """The body's record array as ARRAY<VARIANT>; null when there is none.

    Null tells a malformed body from an empty page, whose array is empty.
    """
    return F.try_variant_get(parsed_body(body), field_path(field), "array<variant>")


def large_body(body: Column | str = "body") -> Column:
    """A body too large for one VARIANT: its ``value`` elements as texts and, if it is not JSON, its text in ``bad``.

    Null for bodies of ordinary size.
    """
    read = F.from_json(_c(body), f"{RECORD_ARRAY_FIELD} array<string>, bad string", {"columnNameOfCorruptRecord": "bad"})
    return F.when(F.octet_length(_c(body)) > VARIANT_BYTES, read)


def is_good_page(status: Column | str = "status", body: Column | str = "body") -> Column:
    """Status 200 and a JSON object body with an array member ``value``."""
    return (_c(status) == 200) & record_array(body).isNotNull()


def bad_body_reason(body: Column | str = "body") -> Column:
    """Why a body yields no record array: not_json or no_value_array; null if good."""
    return (
        F.when(parsed_body(body).isNull(), F.lit(NOT_JSON))
        .when(record_array(body).isNull(), F.lit(NO_VALUE_ARRAY))
    )


def field_path(name: str) -> str:
    """A variant path to a top-level record member; names may hold dots."""
    escaped = name.replace("\\", "\\\\").replace('"', '\\"')
    return f'$["{escaped}"]'


def record_field(record: Column | str, name: str, type_: str = "string") -> Column:
    """A top-level member of a record as ``type_``; null when absent or JSON null."""
    return F.try_variant_get(_c(record), field_path(name), type_)


def iso_timestamp(record: Column | str, name: str) -> Column:
    """An ISO-8601 text member (no zone) as TIMESTAMP_NTZ; null stays null."""
    return F.try_variant_get(_c(record), field_path(name), "timestamp_ntz")
