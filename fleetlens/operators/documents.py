"""Reading JSON documents stored as text samples.

Each stored value is parsed once into a VARIANT with ``try_parse_json`` (broken
or cut-off text gives NULL) and fields are read from it with typed
``try_variant_get`` paths, so a dump is never parsed twice and never filtered
field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parsed(value: Column | str = "value") -> Column:
    """The value as a variant; NULL unless the whole text is one JSON value.

    The parser stops after the first complete value, so the text is wrapped in an array
    with its own checksum behind it, which only shows up when nothing else trails."""
    text = F.col(value) if isinstance(value, str) else value
    check = F.crc32(text.cast("binary"))
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]")))
    whole = (F.size(as_array(pair)) == 2) & (F.try_variant_get(pair, "$[1]", "bigint") == check)
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def as_array(doc: Column) -> Column:
    """The elements of a JSON array as variants; NULL when not an array."""
    return F.try_variant_get(doc, "$", "array<variant>")


def as_object(doc: Column) -> Column:
    """A JSON object as a map of variants; NULL when not an object."""
    return F.try_variant_get(doc, "$", "map<string,variant>")


def field(element: Column, name: str, type_name: str) -> Column:
    return F.try_variant_get(element, f"$.{name}", type_name)


def explode_elements(df: DataFrame, value: str = "value") -> DataFrame:
    """One row per element of each JSON array value, with its 0-based ``pos``,
    the element as ``element`` and its fields as a map ``fields`` (NULL for
    elements that are not objects).  Values that are not arrays give no rows."""
    rows = df.select("*", F.posexplode(as_array(parsed(value))).alias("pos", "element"))
    return rows.withColumn("fields", as_object(F.col("element")))


def has_any_key(fields: Column, keys) -> Column:
    cond = None
    for k in keys:
        c = F.map_contains_key(fields, k)
        cond = c if cond is None else (cond | c)
    return cond


def is_json_kind(value: Column | str, kind: str) -> Column:
    """True when the whole text is valid JSON whose top level is ``kind``
    ('array' or 'object')."""
    v = F.col(value) if isinstance(value, str) else value
    opener = r"^[ \t\n\r]*\[" if kind == "array" else r"^[ \t\n\r]*\{"
    return F.coalesce(parsed(v).isNotNull() & v.rlike(opener), F.lit(False))
