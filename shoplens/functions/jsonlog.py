"""JSON log bodies: object test, typed fields, intake stamp and topic routing.

A body is parsed once into ``map<string, variant>``: that map is null unless
the body is a JSON object (empty bodies, malformed text, arrays and bare
scalars give null), and its ``VARIANT`` values keep numbers, nested objects
and Unicode exactly as sent. Typed records use ``from_json`` with an explicit
schema; a field whose JSON value does not fit its type becomes null on its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELDS_TYPE = "map<string,variant>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _object(body: Column, kind: str) -> Column:
    """The body read as ``kind``; null unless the whole text is one JSON object.

    The parser stops after the first value, so the body is read as a member that
    another one follows: text behind the object makes that one unreadable.
    """
    record = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"whole":1}')), f"body {kind}, whole int", STRICT)
    return F.when(record["whole"] == 1, record["body"])


def object_fields(body: Column) -> Column:
    """Top-level fields of a JSON object body; null when the body is not an object."""
    return _object(body, FIELDS_TYPE)


def is_object(body: Column) -> Column:
    """True when the body is a JSON object (cheap form: values kept as text)."""
    return _object(body, "map<string,string>").isNotNull()


def typed_record(body: Column, ddl: str) -> Column:
    """The body bound to a struct schema given as DDL; unfit values become null."""
    return F.from_json(body, ddl, STRICT)


def stamp(fields: Column, received_ms: Column) -> Column:
    """JSON text of the object with ``ts`` set to the receive time.

    Any client ``ts`` is replaced; every other field is kept as sent. The
    object is re-serialised without ``ts`` and the stamp is appended as the
    last member.
    """
    kept = F.map_filter(fields, lambda k, _: k != F.lit("ts"))
    inner = F.to_json(kept)
    members = F.substr(inner, F.lit(2), F.length(inner) - 2)
    sep = F.when(F.length(members) > 0, F.lit(",")).otherwise(F.lit(""))
    return F.concat(F.lit("{"), members, sep, F.lit('"ts":'), received_ms.cast("string"), F.lit("}"))


def is_startup(fields: Column) -> Column:
    """True when field ``type`` is exactly the JSON string 'startup'."""
    t = F.try_element_at(fields, F.lit("type"))
    return F.coalesce(F.to_json(t) == F.lit('"startup"'), F.lit(False))


def route(fields: Column) -> Column:
    """'startup' for launch logs, 'event' for everything else (missing type included)."""
    return F.when(is_startup(fields), F.lit("startup")).otherwise(F.lit("event"))
