"""JSON text helpers for row images.

A row image arrives as the compact text Spark's JSON reader writes for an object
field: no white space, strings re-escaped, non-ASCII kept as is.  The reader
would also print numbers anew (``1.10`` as ``1.1``), so numbers that could change
are read as marked strings and unmarked afterwards.  A single left-to-right
regular expression splits an image into its ``"name":value`` members without
ever starting inside a string or a nested value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
#: Nested values may be so many levels deep.
NESTED_LEVELS = 12


def _nested_pattern(levels: int) -> str:
    """An object or array, whose strings may hold any bracket."""
    inner = rf'(?:[^"{{}}\[\]]++|{_STRING})*+'
    for _ in range(levels - 1):
        inner = rf'(?:[^"{{}}\[\]]++|{_STRING}|[{{\[]{inner}[}}\]])*+'
    return rf"[{{\[]{inner}[}}\]]"


# One object member: a quoted name, a colon, then a string, a nested value or a
# bare scalar (number, true, false, null).  Possessive quantifiers keep the regex
# engine from backtracking or recursing on long text values.
IMAGE_MEMBER_PATTERN = rf'{_STRING}:(?:{_STRING}|{_nested_pattern(NESTED_LEVELS)}|[^,"{{}}\[\]]++)'

# A number that printing anew could change (a fraction, an exponent, more digits
# than a long has, minus zero), after everything since the last such number.
_PLAIN_INTEGER = r"(?!-0)-?[0-9]{1,18}+(?![0-9.eE])"
_EXACT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING}|{_PLAIN_INTEGER})*+)(-?[0-9][0-9.eE+-]*+)'
#: A private-use character that tells a number read as a string from a string.
NUMBER_MARK = "\uf0fe"


def quote_numbers(json_text: Column, mark: str = "") -> Column:
    """JSON text with each number that printing could change turned into a string that starts with ``mark``."""
    return F.regexp_replace(json_text, _EXACT_NUMBER, f'$1"{mark}$2"')


def unquote_numbers(json_text: Column) -> Column:
    """Marked strings turned back into the numbers they were."""
    plain = F.regexp_replace(json_text, f'"{NUMBER_MARK}([^"]*+)"', "$1")
    return F.when(json_text.contains(NUMBER_MARK), plain).otherwise(json_text)


IMAGE_MAP_TYPE = "map<string,variant>"


def image_members(image_text: Column) -> Column:
    """Array of ``"name":value`` member texts of an image, in source order."""
    return F.regexp_extract_all(image_text, F.lit(IMAGE_MEMBER_PATTERN), 0)


def drop_null_members(image_text: Column) -> Column:
    """The image text with its JSON-null columns left out; nested values stay whole (null stays null)."""
    kept = F.filter(image_members(image_text), lambda m: ~m.endswith(":null"))
    rebuilt = F.concat(F.lit("{"), F.array_join(kept, ","), F.lit("}"))
    # With more brackets than the pattern has levels the image is parsed instead, which takes longer.
    parsed = F.map_filter(image_map(quote_numbers(image_text, NUMBER_MARK)), lambda name, value: ~F.is_variant_null(value))
    rebuilt = F.when(F.regexp_count(image_text, F.lit(r"[{\[]")) <= NESTED_LEVELS, rebuilt).otherwise(unquote_numbers(F.to_json(parsed)))
    # Most images hold no null column; they skip the member split entirely.
    return F.when(image_text.contains(":null"), rebuilt).otherwise(image_text)


def compact_json(json_text: Column) -> Column:
    """A JSON object in the compact form that change images have, numbers as they were written."""
    return unquote_numbers(F.get_json_object(quote_numbers(json_text, NUMBER_MARK), "$"))


def comparable_json(value: Column) -> Column:
    """The JSON text of a VARIANT value, in which whole numbers look alike however they were written (``1e5``, ``100000``)."""
    text = F.to_json(value)
    whole = F.when(text.endswith(".0"), F.regexp_replace(text, r"\.0$", "")).otherwise(text.try_cast("double").try_cast("decimal(38,0)").cast("string"))
    return F.when(text.rlike(r"^-?[0-9]+(\.0|(\.[0-9]+)?E[0-9]+)$"), whole).otherwise(text)


def image_map(image_text: Column) -> Column:
    """Parse an image into ``MAP<STRING, VARIANT>``: column order and JSON kinds kept."""
    return F.from_json(image_text, IMAGE_MAP_TYPE)


def variant_text(v: Column) -> Column:
    """A variant scalar as text: strings unquoted, other kinds as their JSON text, JSON null as null."""
    return F.when(
        F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string")
    ).when(~F.is_variant_null(v), F.to_json(v))


# An escaped UTF-16 surrogate pair, preceded by an even number of backslashes
# (so the backslash before ``u`` is itself not escaped).
_SURROGATE_PAIR = r"(?<!\\)((?:\\\\)*)\\u([dD][89abAB][0-9a-fA-F]{2})\\u([dD][c-fC-F][0-9a-fA-F]{2})"


def unescape_surrogate_pairs(json_text: Column) -> Column:
    """Write characters above U+FFFF as themselves instead of ``\\uD83D\\uDD25`` escapes.

    Spark's JSON writer escapes characters outside the Basic Multilingual
    Plane; compact JSON keeps them as raw UTF-8, which is what record sizes are
    measured on.  Text without such an escape is returned unchanged.
    """
    pattern = F.lit(_SURROGATE_PAIR)
    matches = F.regexp_extract_all(json_text, pattern, 0)
    pieces = F.split(json_text, _SURROGATE_PAIR)

    def decode(m: Column) -> Column:
        units = F.concat(F.regexp_extract(m, _SURROGATE_PAIR, 2), F.regexp_extract(m, _SURROGATE_PAIR, 3))
        return F.concat(F.regexp_extract(m, _SURROGATE_PAIR, 1), F.decode(F.unhex(units), "UTF-16BE"))

    rebuilt = F.concat(
        F.element_at(pieces, 1),
        F.array_join(
            F.zip_with(F.transform(matches, decode), F.slice(pieces, 2, 1 << 30), lambda d, p: F.concat(d, p)),
            "",
        ),
    )
    return F.when(json_text.contains("\\uD") | json_text.contains("\\ud"), rebuilt).otherwise(json_text)
