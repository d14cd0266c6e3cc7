"""Flatten rich text, a tree of {type, text, content} nodes, to plain text."""

from trackmill.functions.json_text import FOLDED, decode_subtree
from trackmill.functions.payloads import is_json_string
from trackmill.functions.text import trim_whitespace

# SQL has no early loop exit, so levels are expanded in growing batches and a fully expanded tree skips the rest.
# Each level takes at least two bytes, so the last batch covers any string that fits in a row.
_EXPANSION_BATCH_SIZES = (3, 2**5, 2**10, 2**14, 2**18, 2**22, 2**26, 2**30)
_HAS_UNEXPANDED_NODES = "exists({0}, part -> part.unread IS NOT NULL)"

# Extracting a nested variant rebuilds it, so a single cast reads all required fields of a level's nodes.
_NODE_SCHEMA = f"STRUCT<type: STRING, text: STRING, content: VARIANT, {FOLDED}: STRING>"


def _expand_one_level(parts: str) -> str:
    """Expand each part's subtree by one level, preserving order. A part holds text and the subtree that follows it."""
    text = "IF(node.type = 'text', node.text, NULL)"
    encoded_subtree = f"node.{FOLDED}"
    content = f"coalesce(node.content, IF({encoded_subtree} IS NULL, NULL, {decode_subtree(encoded_subtree)}))"
    # Defer non-object values to the next level: arrays contain further nodes, and other values have none.
    unexpanded = f"IF(node IS NULL, try_variant_get(part.unread, concat('$[', place, ']')), {content})"
    nodes = f"coalesce(try_cast(part.unread AS ARRAY<{_NODE_SCHEMA}>), array(try_cast(part.unread AS {_NODE_SCHEMA})))"
    return f"""flatten(transform({parts}, part -> concat(
        IF(part.text != '', array(struct(part.text AS text, CAST(NULL AS VARIANT) AS unread)), array()),
        IF(part.unread IS NULL, array(),
           transform({nodes}, (node, place) -> struct({text} AS text, {unexpanded} AS unread))))))"""


def extract_plain_text(variant: str) -> str:
    """Join a tree's text nodes with spaces in document order and trim the result. Supports any nesting depth.

    A JSON string passes through unchanged. Values that contain no text return null.
    """
    joined = trim_whitespace("array_join(filter(parts.text, text -> text != ''), ' ')")
    from_tree = f"""aggregate(
        array{_EXPANSION_BATCH_SIZES},
        array(struct(CAST(NULL AS STRING) AS text, {variant} AS unread)),
        (parts, levels) -> IF(
            {_HAS_UNEXPANDED_NODES.format("parts")},
            aggregate(sequence(1, levels), parts, (so_far, level) ->
                IF({_HAS_UNEXPANDED_NODES.format("so_far")}, {_expand_one_level("so_far")}, so_far)),
            parts),
        parts -> nullif({joined}, ''))"""
    from_string = (
        f"IF({is_json_string(variant)}, nullif(CAST({variant} AS STRING), ''), NULL)"
    )
    return f"coalesce({from_tree}, {from_string})"
