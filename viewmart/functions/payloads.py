"""Decode and parse message payloads.

Spark's JSON parser stops after the first value and ignores trailing content. To accept only
payloads that are exactly one JSON value without parsing twice, each payload is wrapped in an array
whose second element is a sentinel derived from the payload's hash. The sentinel is parsed as the
second element only if the payload is one complete value.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    make_valid_utf8,
    map_keys,
    map_values,
    position,
    regexp_extract_all,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    substr,
    to_json,
    transform,
    translate,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from viewmart.functions import ColumnOrName, as_column
from viewmart.schemas import EVENT_FIELDS, Fields, to_ddl, resolve_fields

ColumnTransform = Callable[[Column], Column]

_SENTINEL_FIELD = "seal"
# Disable the parser's extensions to RFC 8259.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_BRACKET_OR_RUN = rf'[\[\]{{}}]|(?:{_STRING_LITERAL}|[^"\[\]{{}}]++)++'
_NUMBER_LITERAL = r"(-?[0-9][0-9.eE+-]*+)"
# Numbers that the parser would reformat when read as strings, e.g. 1.50 to 1.5 or -0 to 0.
_NON_ROUND_TRIP_NUMBER = r":\s*+(?:-?[0-9]++[.eE]|-0)"

# For each non-string type: patterns for the variant types and JSON literals that it accepts.
_INTEGER_PATTERNS = "^BIGINT", r"\A-?[0-9]+\z"
_TYPE_PATTERNS = {
    "boolean": ("^BOOLEAN", "^[tf]"),
    "int": _INTEGER_PATTERNS,
    "bigint": _INTEGER_PATTERNS,
    "double": ("^(BIGINT|DECIMAL|DOUBLE)", "^[0-9-]"),
}


def decode_payload(value: ColumnOrName = "value") -> Column:
    """Decode the payload as UTF-8, replacing each invalid byte sequence with U+FFFD."""
    return make_valid_utf8(_as_string(value))


def is_json(value: ColumnOrName = "value") -> Column:
    """Return whether the payload is valid UTF-8 containing exactly one JSON value. Never null."""
    parsed = _parse_with_sentinel(
        _as_string(value),
        "string",
        '"SEAL"',
        seal_of=lambda sentinel: sentinel,
        then=lambda _: lit(True),
    )
    return parsed.isNotNull()


def might_contain(word: str, value: ColumnOrName = "value") -> Column:
    """Return false only if the payload cannot contain the ASCII `word`, literally or escaped.

    Useful as a prefilter, since a substring search is much cheaper than parsing.
    """
    return _as_string(value).contains(word) | _as_string(value).contains("\\u00")


def parse_events(
    value: ColumnOrName = "value", names: Fields | Iterable[str] = EVENT_FIELDS
) -> Column:
    """Parse the named fields into a struct, or return null unless the payload is one JSON object.

    `names` selects standard fields or maps arbitrary field names to types. A string field accepts
    any JSON value as text and preserves number formatting. For other fields, a type mismatch nulls
    only that field. Fields that are not requested are skipped without being decoded.
    """
    text = _as_string(value)
    schema = DataType.fromDDL(to_ddl(resolve_fields(names)))

    def parse_as(leaf_type: str, then: ColumnTransform) -> Column:
        schema_with_sentinel = StructType(
            [*schema, StructField(_SENTINEL_FIELD, StringType())]
        )
        return _parse_json_object(
            text,
            _build_read_schema(schema_with_sentinel, leaf_type),
            lambda raw: then(raw.dropFields(_SENTINEL_FIELD)),
        )

    def cast_variants(raw: Column) -> Column:
        event = raw
        for field in schema:
            if _build_read_schema(field.dataType, "variant") != _build_read_schema(
                field.dataType, "string"
            ):
                typed = _map_leaves(field.dataType, _from_variant, raw[field.name])
                event = event.withField(f"`{field.name}`", typed)
        return event

    # The parser's own type check keeps an earlier value of a duplicate key when the last one has
    # the wrong type, so types are checked after parsing. A single variant parse handles nearly all
    # payloads. The rest, including those a variant cannot represent, fall back to literal checks.
    fast_path = parse_as("variant", cast_variants)
    fallback = parse_as(
        "string", lambda raw: _from_tagged_json(schema, raw, _tag_literals(text))
    )

    def nullify_overwritten_containers(event: Column) -> Column:
        validated = event
        for field in schema:
            if open_bracket := {ArrayType: "[", StructType: "{"}.get(
                type(field.dataType)
            ):
                is_valid = event[field.name].isNotNull() & _last_value_starts_with(
                    text, field.name, open_bracket
                )
                validated = validated.withField(
                    f"`{field.name}`", when(is_valid, event[field.name])
                )
        return validated

    decoded = coalesce(when(~text.rlike(_NON_ROUND_TRIP_NUMBER), fast_path), fallback)
    return _bind(decoded, nullify_overwritten_containers)


def listed_objects(value: ColumnOrName = "value") -> Column:
    """Extract the raw text of each object in a JSON array; null unless the payload is one array."""
    tokens = regexp_extract_all(_as_string(value), lit(_BRACKET_OR_RUN), 0)

    def consume_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        element = concat(state["open"], token)
        is_object_end = (depth == 1) & (token == "}")
        completed = when(is_object_end, array_append(state["done"], element)).otherwise(
            state["done"]
        )
        buffer = when(depth > 1, element).otherwise("")
        return struct(
            depth.alias("depth"), buffer.alias("open"), completed.alias("done")
        )

    initial_state = expr(
        "struct(0 AS depth, '' AS open, CAST(array() AS array<string>) AS done)"
    )
    is_array = _as_string(value).rlike(r"\A\s*\[") & is_json(value)
    return when(is_array, aggregate(tokens, initial_state, consume_token)["done"])


def object_signature(value: ColumnOrName = "value") -> Column:
    """Return a signature of the top-level keys and types; null unless the payload is a JSON object.

    Group payloads by signature so that `json_field_types` runs once per distinct signature.
    """
    prefixed = _prefix_strings(try_validate_utf8(_as_string(value)))

    def build_signature(fields: Column) -> Column:
        first_chars = transform(
            map_values(fields), lambda field_value: field_value.substr(1, 1)
        )
        type_codes = translate(
            array_join(first_chars, "", "n"), "f123456789", "t000000000"
        )
        return struct(map_keys(fields).alias("marked_keys"), type_codes.alias("kinds"))

    return _bind(
        prefixed,
        lambda text: _parse_json_object(
            text, "map<string,string>", then=build_signature
        ),
    )


def json_field_types(signature: ColumnOrName) -> Column:
    """Return (field, json_type) for each key in a signature. Duplicate keys use the last value."""
    keys = as_column(signature)["marked_keys"]
    type_codes = as_column(signature)["kinds"]

    def describe_field(key: Column) -> Column:
        type_code = substr(
            reverse(type_codes), array_position(reverse(keys), key), lit(1)
        )
        json_type = (
            when(type_code == "n", "null")
            .when(type_code == "s", "string")
            .when(type_code == "t", "boolean")
            .when(type_code == "[", "array")
            .when(type_code == "{", "object")
            .otherwise("number")
        )
        return struct(substr(key, lit(2)).alias("field"), json_type.alias("json_type"))

    return transform(array_distinct(keys), describe_field)


def options_to_json(options: ColumnOrName = "option") -> Column:
    """Serialize the options array to compact JSON, omitting null fields."""
    return to_json(options, {"ignoreNullFields": "true"})


def options_from_json(options: ColumnOrName = "option") -> Column:
    """Parse (option_label, value_label) from each object in a JSON array; null for other input."""
    label_schema = DataType.fromDDL("option_label string, value_label string")

    def parse_option(element: Column, tagged: Column) -> Column:
        return when(
            tagged.startswith("{"),
            _from_tagged_json(label_schema, from_json(element, label_schema), tagged),
        )

    tagged_elements = from_json(_tag_literals(_as_string(options)), "array<string>")
    return _parse_with_sentinel(
        _as_string(options),
        "array<string>",
        '["SEAL"]',
        seal_of=lambda sentinel: get(sentinel, 0),
        then=lambda elements: array_compact(
            zip_with(elements, tagged_elements, parse_option)
        ),
    )


def _as_string(value: ColumnOrName) -> Column:
    return as_column(value).cast("string")


def _prefix_strings(text: Column) -> Column:
    """Prefix every string literal with "s", so "12" and 12 stay distinct when read as strings."""
    return regexp_replace(text, _STRING_LITERAL, '"s$1"')


def _tag_literals(text: Column) -> Column:
    """Prefix the strings in valid JSON and quote its numbers to preserve their formatting."""
    return regexp_replace(
        _prefix_strings(text), f"{_STRING_LITERAL}|{_NUMBER_LITERAL}", '"$1$2"'
    )


def _build_read_schema(kind: DataType, leaf_type: str, mark: str = "") -> str:
    """Build DDL with numbers and booleans as `leaf_type` and field names prefixed with `mark`."""
    if isinstance(kind, StructType):
        fields = {
            mark + field.name: _build_read_schema(field.dataType, leaf_type, mark)
            for field in kind
        }
        return f"struct<{to_ddl(fields)}>"
    if isinstance(kind, ArrayType):
        return f"array<{_build_read_schema(kind.elementType, leaf_type, mark)}>"
    if kind.simpleString() not in ("string", *_TYPE_PATTERNS):
        raise ValueError(f"An event field cannot have the type {kind.simpleString()}.")
    return "string" if isinstance(kind, StringType) else leaf_type


def _map_leaves(
    kind: DataType, convert_leaf: Callable[..., Column], *columns: Column
) -> Column:
    """Build a value of type `kind`, applying `convert_leaf` to matching leaves of `columns`."""
    if isinstance(kind, StructType):
        fields = (
            _map_leaves(
                kind[name].dataType, convert_leaf, *(column[name] for column in columns)
            ).alias(name)
            for name in kind.names
        )
        return when(columns[0].isNotNull(), struct(*fields))
    if isinstance(kind, ArrayType):
        names = [str(index) for index in range(len(columns))]
        return transform(
            arrays_zip(*(column.alias(name) for column, name in zip(columns, names))),
            lambda elements: _map_leaves(
                kind.elementType, convert_leaf, *(elements[name] for name in names)
            ),
        )
    return convert_leaf(kind.simpleString(), *columns)


def _from_variant(kind: str, value: Column) -> Column:
    if kind == "string":
        return value
    return when(
        schema_of_variant(value).rlike(_TYPE_PATTERNS[kind][0]), value.try_cast(kind)
    )


def _from_literal(kind: str, text: Column, literal: Column) -> Column:
    if kind == "string":
        return when(literal.rlike("^[0-9-]"), literal).otherwise(text)
    return when(literal.rlike(_TYPE_PATTERNS[kind][1]), literal.try_cast(kind))


def _from_tagged_json(kind: DataType, string_values: Column, tagged: Column) -> Column:
    """Build a value of type `kind` from its leaves read as strings and its `_tag_literals` JSON."""
    with_prefixed_names = from_json(
        tagged, _build_read_schema(kind, "string", mark="s")
    )
    literals = with_prefixed_names.cast(_build_read_schema(kind, "string"))
    return _bind(
        literals, lambda bound: _map_leaves(kind, _from_literal, string_values, bound)
    )


def _last_value_starts_with(text: Column, key: str, open_bracket: str) -> Column:
    """Check that no duplicate key overwrites the array or object at `key` with another type."""
    quoted_key = lit(f'"{key}"')
    occurs_once = position(quoted_key, text, position(quoted_key, text) + 1) == 0
    last_value = from_json(_prefix_strings(text), f"`s{key}` string")[f"s{key}"]
    return occurs_once | last_value.startswith(open_bracket)


def _bind(value: Column, func: ColumnTransform) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]


def _parse_json_object(text: Column, kind: str, then: ColumnTransform) -> Column:
    return _parse_with_sentinel(
        text,
        kind,
        f'{{"{_SENTINEL_FIELD}":"SEAL"}}',
        lambda sentinel: sentinel[_SENTINEL_FIELD],
        then,
    )


def _parse_with_sentinel(
    text: Column,
    kind: str,
    sentinel_template: str,
    seal_of: ColumnTransform,
    then: ColumnTransform,
) -> Column:
    """Parse `text` as type `kind` and apply `then`; null unless it is exactly one such value.

    `sentinel_template` is JSON of that type with SEAL as the placeholder for the sentinel.
    `seal_of` extracts the sentinel from the parsed template.
    """
    sentinel = xxhash64(text).cast("string")
    prefix, suffix = sentinel_template.split("SEAL")
    wrapped = concat(
        lit("["),
        try_validate_utf8(text),
        lit(f",{prefix}"),
        sentinel,
        lit(f"{suffix}]"),
    )
    return _bind(
        from_json(wrapped, f"array<{kind}>", _STRICT_JSON_OPTIONS),
        lambda pair: when(seal_of(get(pair, 1)) == sentinel, then(pair[0])),
    )
