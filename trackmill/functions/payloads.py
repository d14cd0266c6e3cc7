"""Parsers for payload fields whose JSON type varies across sites or issues."""

from trackmill.functions.json_text import parse_json_fragment, decode_deep_values
from trackmill.functions.text import parse_double, parse_digits, trim_whitespace


def is_json_string(variant: str) -> str:
    """Check whether a variant holds a JSON string."""
    return f"(schema_of_variant({variant}) = 'STRING')"


def json_type(variant: str) -> str:
    """Return the JSON type of a variant: string, number, boolean, array, object or null.

    Objects and arrays are detected by casting, which is far cheaper than inferring their full schema.
    """
    return f"""CASE WHEN is_variant_null({variant}) THEN 'null'
        WHEN try_cast({variant} AS STRUCT<unused: INT>) IS NOT NULL THEN 'object'
        WHEN try_cast({variant} AS ARRAY<STRUCT<unused: INT>>) IS NOT NULL THEN 'array'
        WHEN {is_json_string(variant)} THEN 'string'
        WHEN schema_of_variant({variant}) = 'BOOLEAN' THEN 'boolean' ELSE 'number' END"""


def canonical_json(json_text: str) -> str:
    """Normalize JSON key order, whitespace and escapes so that equal values serialize identically."""
    return decode_deep_values(f"to_json({parse_json_fragment(json_text, 'variant')})")


def account_id(user_json: str) -> str:
    """Extract the account id from a user JSON string; return null if it is missing or empty.

    The id is almost always the first field and has no escapes, so a substring fast path avoids JSON parsing.
    """
    return rf"""IF({user_json} RLIKE r'^\{{"accountId":"[^"\\]+"',
        substring_index(substring_index({user_json}, '"', 4), '"', -1),
        nullif(get_json_object({user_json}, '$.accountId'), ''))"""


def is_active(variant: str) -> str:
    """Parse a user's ``active`` flag. A missing flag is true; an explicit JSON null is false."""
    return f"({variant} IS NULL OR coalesce(try_cast({variant} AS BOOLEAN), false))"


def primary_avatar(urls_by_size: str) -> str:
    """Return the 48x48 avatar URL, falling back to the first URL in the payload."""
    return f"coalesce(nullif(try_element_at({urls_by_size}, '48x48'), ''), get(map_values({urls_by_size}), 0))"


def story_points(variant: str) -> str:
    """Parse story points from a number, numeric string or boolean; return null otherwise."""
    from_text = parse_double(f"CAST({variant} AS STRING)")
    return f"IF({is_json_string(variant)}, {from_text}, try_cast({variant} AS DOUBLE))"


def epic_key(variant: str) -> str:
    """Extract the key from an epic field, which holds either the key itself or an object with a ``key``."""
    key = f"coalesce(try_variant_get({variant}, '$.key'), {variant})"
    return f"IF({is_json_string(key)}, nullif(CAST({key} AS STRING), ''), NULL)"


def parse_sprint_ids(text: str) -> str:
    """Parse distinct sprint ids from a comma-separated string, skipping invalid tokens. Null gives an empty array."""
    ids = f"transform(split(coalesce({text}, ''), ','), token -> {parse_digits(trim_whitespace('token'))})"
    return f"array_distinct(array_compact({ids}))"


def current_sprints(variant: str) -> str:
    """Extract distinct ids from a sprint field: an array of objects or legacy strings like 'Sprint[id=7,...]'."""
    legacy_id = (
        r"try_cast(regexp_extract(CAST(sprint AS STRING), r'id=(\d+)', 1) AS BIGINT)"
    )
    object_id = parse_digits("try_variant_get(sprint, '$.id', 'string')")
    ids = f"""transform(
        try_cast({variant} AS ARRAY<VARIANT>),
        sprint -> coalesce({object_id}, IF({is_json_string("sprint")}, {legacy_id}, NULL)))"""
    return f"coalesce(array_distinct(array_compact({ids})), array())"
