"""Strict JSON parsing for the tags column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COST_CENTER = "cost_center"

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_tags(tags: Column | str = "tags") -> Column:
    """Parse the string members of a JSON object into a map; return null for any other input.

    `from_json` alone coerces 1 to "1" and ignores text after the closing brace. To prevent this,
    every string literal is prefixed with a marker that identifies real strings after parsing, and
    an unmarked sentinel object is appended, which the parser reaches only without trailing text.
    For duplicate keys, the last value is used. Tags are highly repetitive, so group before parsing.
    """
    marked = F.regexp_replace(tags, _STRING_LITERAL, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit("["), marked, F.lit(',{"end":0}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    # Passing the parsed value through a lambda evaluates it once, however often it is used.
    return F.transform(F.array(parsed), _extract_string_members)[0]


def _extract_string_members(objects: Column) -> Column:
    members = F.get(objects, 0)
    keys = F.map_keys(members)

    def should_keep(member: Column, index: Column) -> Column:
        later_keys = F.slice(keys, index + 2, F.size(keys))
        return member["value"].startswith(_STRING_MARKER) & ~F.array_contains(
            later_keys, member["key"]
        )

    def strip_markers(member: Column) -> Column:
        return F.struct(
            F.substr(member["key"], F.lit(2)), F.substr(member["value"], F.lit(2))
        )

    is_single_object = F.map_contains_key(F.get(objects, 1), "end")
    string_entries = F.transform(
        F.filter(F.map_entries(members), should_keep), strip_markers
    )
    return F.when(is_single_object, F.map_from_entries(string_entries))


def cost_center(parsed_tags: Column) -> Column:
    """Return the cost center from parsed tags, or null if it is missing or empty."""
    return F.nullif(F.try_element_at(parsed_tags, F.lit(COST_CENTER)), F.lit(""))
