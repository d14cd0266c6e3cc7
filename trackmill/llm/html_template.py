"""Build a template from a host's equivalence classes and extract article text from its slots."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import dropwhile

from xxhash import xxh64_intdigest

from trackmill.llm.html_tokens import HEADINGS, SemanticHint, TokenKind, Token

# Container score multiplier, applied once for being in an article or main element and again for holding the title.
_BONUS = 16
_CONTENT_HINTS = (SemanticHint.ARTICLE, SemanticHint.MAIN)
_MAX_LINK_DENSITY = 0.6
_PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote", "td", "th"}


@dataclass(slots=True)
class ClassMember:
    """A token in an equivalence class, with counts aggregated over the pages of a host or one of its layouts."""

    id: int
    kin: int
    parent: int
    kind: int
    heading: bool
    support: int
    occurrences: int
    chars: int
    links: int
    group: int
    rank: int


def _get_valid_members(classes: Sequence[Sequence[dict]]) -> dict[int, ClassMember]:
    """Return the members of valid equivalence classes by ID, with parents before children.

    A class is valid if its elements' parents all belong to the class itself or to a single other valid class. This
    rejects tokens that share an occurrence vector by coincidence. A text token is valid only if its parent or
    grandparent is in the same class.
    """
    members = {
        token["id"]: ClassMember(**token, group=group, rank=rank)
        for group, tokens in enumerate(classes)
        for rank, token in enumerate(tokens)
    }
    children = defaultdict(list)
    parent_groups = defaultdict(set)
    for member in members.values():
        if member.id and (parent := members.get(member.parent)):
            children[parent.id].append(member)
            if member.kind != TokenKind.TEXT and parent.group != member.group:
                parent_groups[member.group].add(parent.group)
    valid_members = [members[0]] if 0 in members else []
    for parent in valid_members:
        for member in children[parent.id]:
            if member.kind == TokenKind.TEXT:
                is_valid = member.group in (parent.group, members[parent.parent].group)
            else:
                is_valid = (
                    member.group == valid_members[0].group
                    or len(parent_groups[member.group]) <= 1
                )
            if is_valid:
                valid_members.append(member)
    return {member.id: member for member in valid_members}


class Template:
    """The structure and text shared by a set of pages.

    Without ``classes`` the template is empty, and extraction relies on each page alone. ``lists`` holds the sibling
    keys (``kin``) already identified as lists on other pages.
    """

    def __init__(
        self, classes: Sequence[Sequence[dict]] = (), lists: Iterable[int] = ()
    ):
        self.members = members = _get_valid_members(classes)
        elements = [
            member for member in members.values() if member.kind != TokenKind.TEXT
        ]
        siblings_by_key = defaultdict(list)
        fields = defaultdict(list)
        for member in elements:
            siblings_by_key[member.kin].append(member)
            fields[member.group].append(member)
        # Lists are siblings whose count varies across pages by more than a single optional element.
        self.lists = set(lists) | {
            key
            for key, siblings in siblings_by_key.items()
            if len({member.group for member in siblings}) > 2
            or siblings[0].occurrences > members[siblings[0].parent].occurrences
        }
        # Records are repeated containers with the same few fields and no heading, such as user comments.
        self.records = {
            member.id
            for member in elements
            if member.kind == TokenKind.BOX
            and member.kin in self.lists
            and len(fields[member.group]) > 2
            and not any(field.heading for field in fields[member.group])
        }
        # For each container, count the body text characters that vary across pages and those that stay fixed.
        self.varying = Counter()
        self.fixed = Counter()
        container_ids = {}
        for member in members.values():
            is_body_text = member.kind <= TokenKind.RUNNING or (
                member.kind == TokenKind.LEAF and member.kin in self.lists
            )
            container_id = container_ids[member.id] = (
                container_ids[member.parent] if is_body_text else member.id
            )
            self.varying[container_id] += (
                -member.chars if member.kind == TokenKind.TEXT else member.chars
            )
            self.fixed[container_id] += (
                member.chars if member.kind == TokenKind.TEXT else 0
            )

    def match(self, tokens: Sequence[Token]) -> dict[int, ClassMember]:
        """Return the template members found in the page, keyed by ID.

        Classes are ordered, so only the longest increasing subsequence of ranks in each class is matched.
        """
        by_class, matched = defaultdict(list), {}
        for token_id in dict.fromkeys(
            token.id for token in tokens if token.id in self.members
        ):
            by_class[self.members[token_id].group].append(self.members[token_id])
        for candidates in by_class.values():
            ranks, chains = [], []
            for member in candidates:
                index = bisect_left(ranks, member.rank)
                ranks[index : index + 1] = [member.rank]
                chains[index : index + 1] = [
                    (member, chains[index - 1] if index else None)
                ]
            chain = chains[-1]
            while chain:
                member, chain = chain
                matched[member.id] = member
        return matched


def _find_boilerplate(tokens: Sequence[Token]) -> set[Token]:
    """Return the elements whose semantic hints mark them as boilerplate, along with their descendants.

    Weak hints (a form tag or a class name) are ignored for page wrappers: elements that contain either the main
    element, or the title and most of the text.
    """
    char_counts = Counter()
    title_ancestors = set()
    main_ancestors = set()
    for token in reversed(tokens):
        char_counts[token.parent] += (
            token.chars if token.kind == TokenKind.TEXT else char_counts[token]
        )
        if token.tag == "h1" or token in title_ancestors:
            title_ancestors.add(token.parent)
        if token.claim == SemanticHint.MAIN or token in main_ancestors:
            main_ancestors.add(token.parent)
    boilerplate = set()
    for token in tokens[1:]:
        is_wrapper = token in main_ancestors or (
            token in title_ancestors and 2 * char_counts[token] > char_counts[tokens[0]]
        )
        if (
            token.parent in boilerplate
            or token.claim == SemanticHint.SIDE
            or (token.claim == SemanticHint.MAYBE_SIDE and not is_wrapper)
        ):
            boilerplate.add(token)
    return boilerplate


def _iter_path_to_root(token: Token | None) -> Iterator[Token]:
    while token:
        yield token
        token = token.parent


def detect_layout(tokens: Sequence[Token]) -> tuple[int, frozenset[int]]:
    """Return the page's layout ID and frame.

    The frame is the set of sibling keys of the containers at the top level and along the path to the title. Pages
    share a layout if they have the same frame and the same title position.
    """
    headings = [token for token in tokens if token.tag in HEADINGS]
    title = min(headings, key=lambda token: token.tag, default=tokens[0])
    # Skip the title's parent: it may be the article, whose contents are independent of the layout.
    ancestors = {tokens[0], *list(_iter_path_to_root(title))[2:]}
    frame = frozenset(
        token.kin
        for token in tokens
        if token.parent in ancestors and token.kind > TokenKind.RUNNING
    )
    return xxh64_intdigest(str([title.id, *sorted(frame)]).encode()) >> 1, frame


def choose_template(
    tokens: Sequence[Token], layout_template: Template, host_template: Template
) -> Template:
    """Return the layout template, or the host template if the layout has too few pages or only duplicate articles."""
    texts = [token for token in tokens if token.kind == TokenKind.TEXT]
    titles = [token for token in texts if token.parent.tag in HEADINGS]
    has_distinct_text = any(
        token.id not in layout_template.members for token in titles or texts
    )
    return (
        layout_template
        if layout_template.members and has_distinct_text
        else host_template
    )


def _find_main_slot(
    tokens: Sequence[Token], template: Template, matched: dict[int, ClassMember]
) -> Token:
    """Return the container with the most body text, weighing both this page and the host's average page."""
    sibling_counts = Counter(
        (token.parent, token.kin) for token in tokens if token.kind == TokenKind.LEAF
    )
    containers = {}
    char_counts = {}
    hinted_content = set()
    title_containers = set()
    for token in tokens:
        is_list_item = (
            token.kin in template.lists
            if token.id in matched
            else sibling_counts[token.parent, token.kin] > 1
        )
        if token.kind <= TokenKind.RUNNING or (
            token.kind == TokenKind.LEAF and is_list_item
        ):
            container = containers[token] = containers[token.parent]
            char_counts[container] += (
                token.chars
                if token.kind == TokenKind.TEXT and token.parent.tag not in HEADINGS
                else 0
            )
        else:
            containers[token], char_counts[token] = token, 0
        if token.tag == "h1":
            title_containers.add(containers[token])
        if token.claim in _CONTENT_HINTS or token.parent in hinted_content:
            hinted_content.add(token)

    def score(container: Token) -> float:
        avg_chars = (
            template.varying[container.id] / matched[container.id].occurrences
            if container.id in matched
            else char_counts[container]
        )
        return (
            (avg_chars + 1)
            * (char_counts[container] + 1)
            * _BONUS
            ** ((container in hinted_content) + (container in title_containers))
        )

    return max(char_counts, key=score)


def _find_article_parts(
    slot: Token, tokens: Sequence[Token], template: Template
) -> list[Token]:
    """Return the sibling tokens that make up the article.

    Prefer the article or main element enclosing the slot. Otherwise, use the range covering the slot and siblings
    with the same key. If a sibling heading precedes that range, start at the heading and also include the trailing
    text blocks. If the slot is the page root, the article starts at the title.
    """
    for hint in _CONTENT_HINTS:
        if hinted_elements := [
            token for token in _iter_path_to_root(slot) if token.claim == hint
        ]:
            return hinted_elements[:1]
    if not slot.parent:
        children = [token for token in tokens if token.parent is slot]
        return list(dropwhile(lambda token: token.tag != "h1", children)) or [slot]
    siblings = [token for token in tokens if token.parent is slot.parent]
    is_section = (
        slot.tag == "section" or slot.id == slot.kin or slot.kin in template.lists
    )
    slot_indices = [
        i
        for i, token in enumerate(siblings)
        if token is slot or (is_section and token.kin == slot.kin)
    ]
    heading_indices = [i for i in range(slot_indices[0]) if siblings[i].tag in HEADINGS]
    trailing_blocks = [
        token
        for token in siblings[slot_indices[-1] :]
        if heading_indices and token.kind == TokenKind.RUNNING
    ]
    return (
        siblings[min(heading_indices + slot_indices) : slot_indices[-1] + 1]
        + trailing_blocks
    )


def extract_article_text(tokens: Sequence[Token], template: Template) -> str:
    """Return the article's text joined by spaces, prepending the title if it is outside the article body."""
    matched = template.match(tokens)
    boilerplate = _find_boilerplate(tokens)
    content = [token for token in tokens if token not in boilerplate]
    slot = _find_main_slot(content, template, matched)
    article_tokens = set(_find_article_parts(slot, content, template))
    slot_path_keys = {token.kin for token in _iter_path_to_root(slot)}
    is_whole_page = not slot.parent
    # If the slot is mostly fixed text, the host's pages are duplicates of one article, so don't strip it as template.
    is_duplicate_article = template.fixed[slot.id] > template.varying[slot.id]
    # Also keep passages missing from most pages with this slot, such as a quotation shared by a few articles.
    slot_support = next(
        (
            matched[container.id].support
            for container in _iter_path_to_root(slot)
            if container.id in matched
        ),
        0,
    )
    frequent_ids = {
        member.id for member in matched.values() if 2 * member.support >= slot_support
    }

    title, texts = [], []
    for token in tokens[1:]:
        if token.parent in article_tokens and (
            token.id not in template.records or token.kin in slot_path_keys
        ):
            article_tokens.add(token)
        if token.kind != TokenKind.TEXT or (
            token.id in frequent_ids and not is_duplicate_article
        ):
            continue
        element = token.parent
        stats = matched.get(token.parent.id, token.parent)
        is_prose = element.tag in _PROSE_TAGS and not is_whole_page
        if token in article_tokens and token not in boilerplate:
            if is_prose or stats.links <= _MAX_LINK_DENSITY * (
                stats.links + stats.chars
            ):
                title = [] if element.tag == "h1" else title
                texts.append(token.text)
        elif element.tag == "h1" and not texts:
            in_article_header = token in article_tokens and not is_whole_page
            title = (
                [token.text]
                if in_article_header or not (token in boilerplate or token.links)
                else title
            )
    return " ".join(title + texts)
