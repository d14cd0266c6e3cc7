"""Strict JSON parsing with no limit on string length or nesting depth.

Spark's parser returns partial results on syntax errors, ignores trailing content, and fails at 1,000 nesting
levels. Input is therefore wrapped in an envelope that stays intact only for exactly one complete value. If parsing
fails, it is retried with deeply nested subtrees hex-encoded as strings, which downstream functions decode as needed.
"""

from uuid import uuid4

from trackmill.functions.text import quoted_text

# Random sentinel keys prevent input from spoofing the envelope or an encoded subtree.
_FIRST, _LAST, FOLDED = (f"k{uuid4().hex[:16]}" for _ in range(3))

_MAX_PARSE_DEPTH = 500
_UNLIMITED = 2**31 - 1
_PARSER_OPTIONS = f"""'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{_UNLIMITED}', 'maxNumLen', '{_UNLIMITED}'"""
_NEXT_BRACKET_PATTERN = r'(?s)\G(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+[\[\]{}]'


def _bind_value(value: str, name: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within the ``body`` expression."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_json_fragment(text: str, schema: str) -> str:
    """Parse a JSON fragment extracted from a valid document, using ``schema``."""
    return f"from_json({text}, {quoted_text(schema)}, map({_PARSER_OPTIONS}))"


def _parse_single_value(text: str, schema: str, options: str = _PARSER_OPTIONS) -> str:
    envelope = f"""concat('{{"parts":{{"{_FIRST}":[', {text}, '],"{_LAST}":[]}}}}')"""
    parts = f"from_json({envelope}, {quoted_text(f'parts map<string, array<{schema}>>')}, map({options})).parts"
    is_valid = f"map_keys(parts) = array('{_FIRST}', '{_LAST}') AND size(parts['{_FIRST}']) = 1"
    return _bind_value(parts, "parts", f"IF({is_valid}, parts['{_FIRST}'][0], NULL)")


def encode_deep_values(text: str) -> str:
    """Replace each subtree nested deeper than ``_MAX_PARSE_DEPTH`` with an object holding its hex-encoded JSON."""
    delta = "IF(endswith(piece, '{') OR endswith(piece, '['), 1, -1)"
    crosses_limit = f"2 * seen.depth + {delta} = {2 * _MAX_PARSE_DEPTH + 1}"
    segment = f"substring({text}, edge + 1, coalesce(get(seen.edges, number + 1), length({text})) - edge)"
    return f"""aggregate(
        regexp_extract_all({text}, r'{_NEXT_BRACKET_PATTERN}', 0),
        struct(0 AS depth, 0 AS length, array(0) AS edges),
        (seen, piece) -> struct(
            seen.depth + {delta} AS depth,
            seen.length + length(piece) AS length,
            IF({crosses_limit}, array_append(seen.edges, seen.length + length(piece) - greatest({delta}, 0)), seen.edges)
                AS edges),
        seen -> array_join(transform(seen.edges, (edge, number) ->
            IF(number % 2 = 0, {segment}, concat('{{"{FOLDED}":"', hex({segment}), '"}}'))), ''))"""


def decode_subtree(hex_text: str) -> str:
    """Decode a hex-encoded subtree to a variant, encoding any of its own subtrees that exceed the depth limit."""
    return _bind_value(
        f"string(unhex({hex_text}))",
        "inner_text",
        parse_json_fragment(encode_deep_values("inner_text"), "variant"),
    )


def decode_deep_values(text: str) -> str:
    """Restore the hex-encoded subtrees in ``text`` to their original JSON."""
    restored = """concat(string(unhex(substring_index(piece, '"', 1))), substring(piece, instr(piece, '"') + 2))"""
    segments = rf"""split(whole, r'\{{"{FOLDED}":"')"""
    decoded = f"array_join(transform({segments}, (piece, number) -> IF(number = 0, piece, {restored})), '')"
    return _bind_value(
        text, "whole", f"IF(contains(whole, '{FOLDED}'), {decoded}, whole)"
    )


def parse_strict_json(column: str, schema: str) -> str:
    """Parse ``column`` using ``schema``; return null unless it is exactly one valid JSON value of that type."""
    # With no field to extract, the parser only validates syntax, which works at any depth.
    wrapped = f"""concat('{{"skipped":', {column}, '}}')"""
    validated = _parse_single_value(
        wrapped,
        "struct<unused: int>",
        f"{_PARSER_OPTIONS}, 'maxNestingDepth', '{_UNLIMITED}'",
    )
    text = f"CASE WHEN attempt = 1 THEN {column} WHEN {validated} IS NOT NULL THEN {encode_deep_values(column)} END"
    return f"""aggregate(
        array(1, 2), CAST(NULL AS {schema}), (so_far, attempt) -> coalesce(so_far, {_parse_single_value(text, schema)}))"""
