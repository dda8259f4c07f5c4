"""JSON and CSV text handling as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_MAP = "map<string,string>"

# One CSV field at a time, each after a comma (the line gets a leading one):
# a double-quoted part (with "" as an escaped quote) and what follows it, or a run
# of anything but commas.  Matching the comma keeps empty fields from being skipped.
# The possessive runs need no stack, so a quoted field may have any length.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
_CSV_FIELD = rf",({_QUOTED}[^,]*|[^,]*)"
# What a strict parser refuses: single quotes, NaN and infinities.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A number that is a member's value, and all such numbers of an object without nested
# ones: each match takes the strings and signs before a number as they are.
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=[ \t\r\n]*+[,}])"
_BARE_NUMBER = r":[ \t\r\n]*+" + _NUMBER
_NO_NUMBER = r'[^"0-9\[-]*+'
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NEXT_NUMBER = rf"\G({_NO_NUMBER}(?:{_STRING}{_NO_NUMBER})*+)({_NUMBER})"


def json_fields(value: Column) -> Column:
    """A JSON object body as a map from member name to text; null unless one object.
    Text or a further object after it makes the body invalid.

    A string member gives its decoded content, a number or boolean its JSON
    text, null gives null, and an array or object its JSON text.  Numbers stay as they
    are written, except inside nested values and next to arrays.  A repeated
    name keeps every entry here; see :func:`last_wins`.
    """
    closed = F.btrim(value, F.lit(" \t\r\n")).endswith("}")
    # The decoder prints numbers anew, so they are made strings first.
    quoted = F.regexp_replace(value, _NEXT_NUMBER, '$1"$2"')
    text = F.when(value.rlike(_BARE_NUMBER) & ~value.rlike(r":[ \t\r\n]*+\{"), quoted).otherwise(value)
    # Between brackets and before an empty object, a lone object is the first of two.
    found = F.from_json(F.when(closed, F.concat(F.lit("["), text, F.lit(",{}]"))), f"array<{FIELD_MAP}>", _STRICT)
    # Naming the result once, inside the filter, decodes each body once.
    alone = F.get(F.filter(F.array(found), lambda objects: F.size(objects) == 2), F.lit(0))
    return F.get(alone, F.lit(0))


def _last_entries(entries: Column) -> Column:
    """The entries whose name no later entry has."""
    return F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1), lambda x: x["key"] == e["key"]),
    )


def last_wins(fields: Column) -> Column:
    """Resolve repeated member names: the last member wins.

    Apply to a column that already holds the decoded map.  Bodies without a
    repeated name, nearly all of them, skip the pairwise check.
    """
    last = _last_entries(F.map_entries(fields))
    unique = F.size(F.array_distinct(F.map_keys(fields))) == F.size(fields)
    return F.when(fields.isNull() | unique, fields).otherwise(F.map_from_entries(last))


def field(fields: Column, name: str) -> Column:
    """A member of a decoded body, null when absent."""
    return F.try_element_at(fields, F.lit(name))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into its fields: quoted commas stay inside a field and
    the surrounding quotes are removed.  Text after a closing quote is part of the
    field.  A quote that is never closed is an ordinary character.  Nothing is trimmed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    part = lambda x, group: F.regexp_extract(x, f"(?s)^{_QUOTED}(.*)$", group)
    whole = rf"(?s)^{_QUOTED}.*$"
    return F.transform(
        raw,
        lambda x: F.when(
            x.startswith('"') & x.rlike(whole), F.concat(F.replace(part(x, 1), F.lit('""'), F.lit('"')), part(x, 2))
        ).otherwise(x),
    )


def header_names(line: Column) -> Column:
    """The field names of a header line."""
    return F.split(line, ",", -1)


def json_object(names: Column, values: Column) -> Column:
    """A JSON object with one member per name, holding the value text or null.
    The last value of a repeated name wins."""
    entries = F.zip_with(names, values, lambda name, value: F.struct(name.alias("key"), value.alias("value")))
    unique = F.size(F.array_distinct(names)) == F.size(names)
    return F.to_json(F.map_from_entries(F.when(unique, entries).otherwise(_last_entries(entries))))
