"""Column expressions for inspecting JSON strings of unknown schema, using Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Maps variant type name prefixes to JSON types. Any other prefix is a number.
_JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
}

_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
# Spark's parser treats input as malformed when a string, key, number or nesting depth hits these limits.
_LONGEST_STRING = 20_000_000
_LONGEST_KEY = 50_000
_LONGEST_NUMBER = 1000
_DEEPEST_NESTING = 999
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"

# Breadth-first traversal state: the nodes at the current level (open) and all fields visited so far (seen).
_TRAVERSAL_STATE_SCHEMA = (
    "struct<open: array<struct<path: string, value: variant, json_type: string>>,"
    " seen: array<struct<path: string, json_type: string>>>"
)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key, as most JSON parsers do, unless the session already sets this option."""
    if spark.conf.get(_DUPLICATE_KEYS_SETTING, None) is None:
        spark.conf.set(_DUPLICATE_KEYS_SETTING, "true")


def parse_object(text: Column) -> Column:
    """Parse ``text`` as a variant if it is exactly one valid JSON object, else null. See ``allow_duplicate_keys``.

    Spark's parser ignores anything after the first value. To detect trailing content in a single parse, the text
    is wrapped in an array with a sentinel it cannot contain, and is accepted only if the sentinel comes second.
    Input that may have been rejected only because of parser limits fails the query instead of counting as malformed.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    limit_error = F.raise_error(
        "A JSON object has a string, key, number or nesting beyond the limits of Spark's parser"
    )

    def unwrap_object(parsed: Column) -> Column:
        is_single_value = F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(
            sentinel
        )
        is_too_large = (F.octet_length(text) > _LONGEST_NUMBER) & _exceeds_limits(text)
        return F.when(is_single_value, get_member(parsed, "$[0]")).when(
            is_too_large, limit_error
        )

    trimmed = F.trim(text, F.lit(" \t\r\n"))
    return F.when(
        trimmed.startswith("{") & trimmed.endswith("}"),
        F.transform(F.array(wrapped), unwrap_object)[0],
    )


def is_object(text: Column) -> Column:
    """Return whether ``parse_object`` accepts ``text``; false for null input."""
    return parse_object(text).isNotNull()


def replace_numbers(text: Column, prefix_pattern: str, replacement: str) -> Column:
    """Replace numbers outside strings that start with ``prefix_pattern``. ``$2`` in ``replacement`` is the number."""
    number_pattern = (
        rf"(?<=[:,\[\s])(?=-?+(?:{prefix_pattern})){_NUMBER}(?=\s*+[,\]}}])"
    )
    return F.regexp_replace(
        text,
        rf'\G((?:{_STRING}|(?!{number_pattern})[^"])*+)({number_pattern})',
        "$1" + replacement,
    )


def _exceeds_limits(text: Column) -> Column:
    def update_depth(state: Column, bracket: Column) -> Column:
        depth = state["depth"] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.struct(
            depth.alias("depth"), F.greatest(state["deepest"], depth).alias("deepest")
        )

    without_strings = F.regexp_replace(text, _STRING, "")
    brackets = F.regexp_extract_all(without_strings, F.lit(r"[\[\]{}]"), 0)
    max_depth = F.aggregate(
        brackets,
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("deepest")),
        update_depth,
    )["deepest"]
    strings = F.regexp_extract_all(text, F.lit(rf"{_STRING}\s*+:?"), 0)
    has_long_key = F.exists(
        strings,
        lambda string: string.endswith(":") & (F.octet_length(string) > _LONGEST_KEY),
    )
    has_long_number = without_strings.rlike(
        rf"[:,\[\s](?=[0-9.eE+-]{{{_LONGEST_NUMBER}}}){_NUMBER}[,\]}}\s]"
    )
    return (
        (F.octet_length(text) > _LONGEST_STRING)
        | has_long_key
        | has_long_number
        | (max_depth >= _DEEPEST_NESTING)
    )


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``; null for a missing value."""
    type_map = F.create_map(
        *[F.lit(text) for entry in _JSON_TYPES.items() for text in entry]
    )
    type_name = F.try_element_at(
        type_map, F.substring(F.schema_of_variant(value), 1, 3)
    )
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def get_member(value: Column, path: str) -> Column:
    """Return the variant at ``path``, or null if it is missing."""
    return F.try_variant_get(value, path, "variant")


def get_string_member(value: Column, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string, else null."""
    member = get_member(value, path)
    return F.when(F.schema_of_variant(member) == "STRING", member.try_cast("string"))


def field_types(text: Column) -> Column:
    """Return the distinct ``(path, json_type)`` pairs of a valid object, including nested objects at any depth.

    Each iteration expands one nesting level. The number of opening braces in ``text`` bounds the iterations needed.
    """

    def expand_level(state: Column, _: Column) -> Column:
        children = F.flatten(
            F.transform(F.filter(state["open"], _is_object_node), _children)
        )
        return F.aggregate(F.array(children), state, _record_level)

    n_braces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("{")))
    root = _node(F.lit(None).cast("string"), F.parse_json(text), F.lit("object"))
    initial_state = F.struct(F.array(root).alias("open"), F.array().alias("seen"))
    result = F.aggregate(
        F.array_repeat(F.lit(0), n_braces),
        initial_state.cast(_TRAVERSAL_STATE_SCHEMA),
        expand_level,
    )
    return F.array_distinct(result["seen"])


def _node(path: Column, value: Column, type_name: Column) -> Column:
    return F.struct(
        path.alias("path"), value.alias("value"), type_name.alias("json_type")
    )


def _is_object_node(node: Column) -> Column:
    return node["json_type"] == "object"


def _children(parent: Column) -> Column:
    return F.transform(
        F.map_entries(parent["value"].cast("map<string, variant>")),
        lambda entry: _node(
            F.concat_ws(".", parent["path"], entry["key"]),
            entry["value"],
            json_type(entry["value"]),
        ),
    )


def _record_level(state: Column, level: Column) -> Column:
    fields = F.transform(level, lambda node: node.dropFields("value"))
    return F.struct(level.alias("open"), F.concat(state["seen"], fields).alias("seen"))
