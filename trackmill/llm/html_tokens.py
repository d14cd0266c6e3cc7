"""Tokenize HTML into block elements and text nodes for template induction.

A token's ID is a hash of its path of tags and class names, plus the content for text tokens.
Malformed markup never raises: unclosed elements are closed with their parent, and unmatched end tags are ignored.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape

from xxhash import xxh64_intdigest

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>]){_ATTRIBUTES}
            (?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)
        |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
        |!--(?:-?>|.*?(?:-->|\Z))
        |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|with|without|no)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

# Inline tags do not split a text token, ignored tags carry no content, and text block tags make up body text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
_TEXT_BLOCK_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre table tbody tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, ARIA roles and class name keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Siblings with no class or id are distinguished by position, capped at this value.
_MAX_POSITION = 8


class TokenKind(IntEnum):
    TEXT = 0
    RUNNING = 1
    LEAF = 2
    BOX = 3


class SemanticHint(IntEnum):
    """The role of an element, as suggested by its tag and attributes."""

    NONE = 0
    ARTICLE = 1
    MAIN = 2
    MAYBE_SIDE = 3
    SIDE = 4


@dataclass(slots=True, eq=False)
class Token:
    """A single token occurrence. ``kin`` is its sibling key: the ID computed without the sibling position.

    ``chars`` and ``links`` count the characters it directly contains, outside and inside hyperlinks respectively.
    ``region`` groups tokens for lookup. It equals ``kin``, except that text blocks with no class or id inherit their
    parent's region.
    """

    id: int
    kin: int
    parent: "Token | None"
    kind: TokenKind
    tag: str = ""
    claim: SemanticHint = SemanticHint.NONE
    text: str = ""
    chars: int = 0
    links: int = 0
    region: int = 0


def _hash_token_path(parent: Token, segment: str) -> int:
    return xxh64_intdigest(segment.encode(), parent.id) >> 1


@lru_cache(maxsize=2048)
def _parse_tag(tag: str, attributes: str) -> tuple[str, SemanticHint]:
    """Return the element's name (its first class or else its id, with digits removed) and semantic hint."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('id', '')}"
    words = map(str.lower, _NAME_WORD.findall(_LAYOUT_MODIFIER.sub("", names)))
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or values.get("role") in _BOILERPLATE_ROLES
    ):
        hint = SemanticHint.SIDE
    elif "main" in (tag, values.get("role")) or values.get("itemprop") == "articleBody":
        hint = SemanticHint.MAIN
    elif tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(words):
        hint = SemanticHint.MAYBE_SIDE
    else:
        hint = (
            SemanticHint.ARTICLE
            if "article" in (tag, values.get("role"))
            else SemanticHint.NONE
        )
    return re.sub(r"\d+", "", "".join(names.split()[:1])), hint


class _PageTokenizer:
    def __init__(self):
        self.tokens = [Token(0, 0, None, TokenKind.BOX)]
        self._open = self.tokens[:]
        self._open_tags = Counter()
        self._places = Counter()
        self._parts = []
        self._links = 0
        self._in_link = False
        self._muted_by = None

    def add_text(self, raw: str) -> None:
        if not self._muted_by:
            text = (
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._parts.append(text)
            self._links += len(text.strip()) if self._in_link else 0

    def end_text(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            parent = self._open[-1]
            link_chars = min(self._links, len(text))
            token_id = _hash_token_path(parent, f">{text}")
            chars = len(text) - link_chars
            self.tokens.append(
                Token(
                    token_id,
                    token_id,
                    parent,
                    TokenKind.TEXT,
                    text=text,
                    chars=chars,
                    links=link_chars,
                    region=token_id,
                )
            )
            parent.chars += chars
            parent.links += link_chars
        self._parts, self._links, self._muted_by = [], 0, None

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def _start(self, tag: str, attributes: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (open_tag := self._open[-1].tag) == "p"
            or open_tag in tags_to_close
            or (open_tag in HEADINGS and tag in _TEXT_BLOCK_TAGS)
        ):
            self._pop()
        parent, (name, hint) = self._open[-1], _parse_tag(tag, attributes)
        token_id = sibling_key = _hash_token_path(parent, f"{tag}.{name}")
        if not name and (tag not in _TEXT_BLOCK_TAGS or tag in ("table", "tr")):
            self._places[parent, tag] += 1
            token_id = _hash_token_path(
                parent, f"{tag}#{min(self._places[parent, tag], _MAX_POSITION)}"
            )
        if hint == SemanticHint.ARTICLE and self._open_tags["article"]:
            hint = SemanticHint.MAYBE_SIDE
        if parent.kind == TokenKind.LEAF:
            parent.kind = TokenKind.BOX
        kind = (
            TokenKind.BOX
            if hint in (SemanticHint.ARTICLE, SemanticHint.MAIN)
            else TokenKind.RUNNING if tag in _TEXT_BLOCK_TAGS else TokenKind.LEAF
        )
        region = parent.region if tag in _TEXT_BLOCK_TAGS and not name else sibling_key
        self.tokens.append(
            Token(token_id, sibling_key, parent, kind, tag, hint, region=region)
        )
        self._open.append(self.tokens[-1])
        self._open_tags[tag] += 1

    def add_tag(self, is_end_tag: bool, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in _INLINE_TAGS:
            if is_end_tag and tag == self._muted_by:
                self._muted_by = None
            elif (
                attributes
                and not self._open_tags["pre"]
                and _parse_tag(tag, attributes)[1] >= SemanticHint.MAYBE_SIDE
            ):
                self._muted_by = self._muted_by or tag
        elif tag == "br":
            self._parts.append(" ")
        elif tag not in _IGNORED_TAGS:
            self.end_text()
            if is_end_tag:
                while self._open_tags[tag] and self._pop() != tag:
                    pass
            elif tag != "hr":
                self._start(tag, attributes)


def tokenize(html: str) -> list[Token]:
    """Return the page's tokens in document order, starting with a synthetic root common to all pages."""
    tokenizer = _PageTokenizer()
    parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    tokenizer.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            tokenizer.add_tag(bool(slash), tag.lower(), attributes)
        if text:
            tokenizer.add_text(text)
    tokenizer.end_text()
    return tokenizer.tokens
