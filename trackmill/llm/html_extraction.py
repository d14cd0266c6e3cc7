"""Extract the main text of web pages by inferring each host's template from its pages.

See Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). Tokens that a template emits
together occur equally often on every page: they have the same *occurrence vector* and form an equivalence class.
Frequent, properly nested classes make up the template, and the text between their tokens is page content.

A vector has one entry per page of the host, so it is never materialized. It is represented by the sum of its
entries' hashes, which can be partially aggregated before the shuffle regardless of host size.

Classes are computed per layout, because layouts may use the same element for different purposes, and per host, as a
fallback for layouts with too few pages. The number of classes per host is unbounded, so they are stored by region,
and each page looks up only the regions it contains.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.llm.html_template import (
    Template,
    choose_template,
    detect_layout,
    extract_article_text,
)
from trackmill.llm.html_tokens import HEADINGS, TokenKind, Token, tokenize
from trackmill.llm.runtime import (
    Columns,
    unique_column_name,
    row_identity_hash,
    with_lookup_column,
    map_slices,
    materialize,
    sanitize_text,
    with_arrow_columns,
)
from trackmill.operators.grouping import summarize
from trackmill.operators.joins import join_skewed

# A host's equivalence class members as JSON, keyed by (layout, region).
Regions = Mapping[tuple[int, int], str]

_ANY_LAYOUT = -1
_TOKEN_COUNT_COLUMNS = (
    "layout",
    "region",
    "id",
    "kin",
    "parent",
    "kind",
    "heading",
    "place",
    "occurrences",
    "chars",
    "links",
)
_TOKEN_COUNT_SCHEMA = "host string, page long, " + ", ".join(
    f"{name} long" for name in _TOKEN_COUNT_COLUMNS
)
_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)


def _extract_host() -> Column:
    return F.nullif(
        F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)), F.lit("")
    ).alias("host")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count token occurrences, producing one row per page and distinct token."""
    for batch in batches:
        records = []
        for row_index, tokens in enumerate(map(tokenize, batch["html"].to_pylist())):
            stats_by_token, (layout, _) = {}, detect_layout(tokens)
            for position, token in enumerate(tokens):
                if stats := stats_by_token.get(token.id):
                    stats[-3:] = (
                        stats[-3] + 1,
                        stats[-2] + token.chars,
                        stats[-1] + token.links,
                    )
                else:
                    fields = (
                        token.id,
                        token.kin,
                        (token.parent or token).id,
                        int(token.kind),
                        token.tag in HEADINGS,
                    )
                    stats_by_token[token.id] = [
                        row_index,
                        layout,
                        token.region,
                        *fields,
                        position,
                        1,
                        token.chars,
                        token.links,
                    ]
            records += stats_by_token.values()
        indices, *columns = np.array(records, np.int64).T.copy()
        yield {
            "host": batch["host"].take(indices),
            "page": batch["page"].take(indices),
            **dict(zip(_TOKEN_COUNT_COLUMNS, columns)),
        }


def infer_templates(pages: DataFrame, *, min_pages: int = 4) -> DataFrame:
    """Compute the equivalence classes of ``pages`` (``url``, ``html``), grouped by ``host``, ``layout`` and ``region``.

    Each row holds its region's class ``members`` as JSON. A class must contain an HTML element and appear on at least
    ``min_pages`` pages, regardless of host size. Hosts with too few pages and URLs without a host produce no rows.
    """
    pages_with_host = pages.select(
        _extract_host(),
        F.xxhash64("url", "html").alias("page"),
        sanitize_text("html").alias("html"),
    )
    token_counts = map_slices(
        pages_with_host.where("host IS NOT NULL"), _count_tokens, _TOKEN_COUNT_SCHEMA
    )
    token_stats = summarize(
        token_counts.withColumn(
            "layout", F.expr(f"explode(array(layout, {_ANY_LAYOUT}))")
        ),
        ["host", "layout", "region", "id", "kin", "parent", "heading = 1 AS heading"],
        "count(*) AS support",
        "sum(CAST(xxhash64(page, occurrences) AS DECIMAL(20, 0))) AS vector",
        "max(kind) AS kind",
        *(
            f"sum({name}) AS {name}"
            for name in ("place", "occurrences", "chars", "links")
        ),
    )
    frequent_tokens = materialize(token_stats.where(f"support >= {min_pages}"))
    class_keys = ["host", "layout", "support", "vector"]
    classes_with_element = (
        frequent_tokens.where(f"kind > {TokenKind.TEXT:d}")
        .select(*class_keys)
        .distinct()
    )
    member_expr = "struct(vector, place, id, kin, parent, kind, heading, support, occurrences, chars, links)"
    return summarize(
        join_skewed(frequent_tokens, classes_with_element, class_keys),
        ["host", "layout", "region"],
        f"to_json(sort_array(collect_list({member_expr}))) AS members",
    )


@lru_cache(maxsize=512)
def _build_template(
    regions: frozenset[str], lists: frozenset[int] = frozenset()
) -> Template:
    members = [member for region in regions for member in json.loads(region)]
    classes = defaultdict(list)
    for member in sorted(members, key=lambda member: (member["place"], member["id"])):
        del member["place"]
        classes[member["support"], member.pop("vector")].append(member)
    return Template(list(classes.values()), lists)


def _match_regions(
    tokens: Sequence[Token], regions: Regions, layout: int
) -> frozenset[str]:
    return frozenset(
        members for token in tokens if (members := regions.get((layout, token.region)))
    )


def _extract_article(html: str, regions: Regions) -> str:
    tokens = tokenize(html)
    layout, layout_containers = detect_layout(tokens)
    host_template = _build_template(_match_regions(tokens, regions, _ANY_LAYOUT))
    # Reuse the host's lists, since a layout may have too few pages to show that a list varies. Exclude layout
    # containers, which vary between layouts but are not lists.
    layout_template = _build_template(
        _match_regions(tokens, regions, layout),
        frozenset(host_template.lists - layout_containers),
    )
    return extract_article_text(
        tokens, choose_template(tokens, layout_template, host_template)
    )


def _extract_broadcast(by_host: Broadcast, pages: pa.Array, hosts: pa.Array) -> Columns:
    host_regions = by_host.value
    return {
        "text": [
            _extract_article(html, host_regions.get(host, {}))
            for html, host in zip(pages.to_pylist(), hosts.to_pylist())
        ]
    }


def _extract_joined(pages: pa.Array, fetched: pa.Array) -> Columns:
    texts = []
    for html, regions_json in zip(pages.to_pylist(), fetched.to_pylist()):
        regions = {
            (row["layout"], row["region"]): row["members"]
            for row in json.loads(regions_json or "[]")
        }
        texts.append(_extract_article(html, regions))
    return {"text": texts}


def _list_regions(pages: pa.Array) -> Columns:
    result = {"layouts": [], "regions": []}
    for tokens in map(tokenize, pages.to_pylist()):
        result["layouts"].append([detect_layout(tokens)[0], _ANY_LAYOUT])
        result["regions"].append(list({token.region for token in tokens}))
    return result


def _join_page_regions(
    pages: DataFrame, join_key: Column, templates: DataFrame
) -> DataFrame:
    """Return each page's ``join_key`` as ``key``, with its matching ``templates`` rows as a JSON ``value``."""
    pages_with_host = pages.select(
        join_key.alias("key"), _extract_host(), "html"
    ).where("host IS NOT NULL")
    page_regions = with_arrow_columns(
        pages_with_host,
        [sanitize_text("html")],
        _list_regions,
        "layouts array<long>, regions array<long>",
    )
    lookup_keys = page_regions.selectExpr(
        "key", "host", "layouts", "explode(regions) AS region"
    )
    lookup_keys = lookup_keys.selectExpr(
        "key", "host", "explode(layouts) AS layout", "region"
    )
    matched_regions = join_skewed(lookup_keys, templates, ["host", "layout", "region"])
    return summarize(
        matched_regions,
        ["key"],
        "to_json(collect_set(struct(layout, region, members))) AS value",
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    *,
    max_broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a ``text`` column to ``pages`` (``url``, ``html``) with the article's blocks joined by single spaces.

    The article is the template slot with the most page-specific text. Excludes other slots, template boilerplate,
    lists of links or comment-like records, scripts, styles, and elements marked up as menus, ads or similar.
    Character references are decoded. Null pages, empty pages and pages without an article yield an empty string.

    If ``templates`` is omitted, it is inferred from ``pages``. A page with no template (e.g. a null URL) is extracted
    using only its own structure. Templates totaling at most ``max_broadcast_bytes`` are broadcast; otherwise each
    page is joined to its matching template regions, with the same result.
    """
    templates = materialize(infer_templates(pages)) if templates is None else templates
    templates = templates.select("host", "layout", "region", "members")
    total_bytes = (
        templates.selectExpr("sum(octet_length(host) + octet_length(members))").first()[
            0
        ]
        or 0
    )
    if total_bytes <= max_broadcast_bytes:
        host_regions = defaultdict(dict)
        for host, layout, region, members in templates.collect():
            host_regions[host][layout, region] = members
        extract = partial(
            _extract_broadcast, pages.sparkSession.sparkContext.broadcast(host_regions)
        )
        return with_arrow_columns(
            pages, [sanitize_text("html"), _extract_host()], extract, "text string"
        )
    join_key = row_identity_hash("url", "html")
    regions_column = unique_column_name()
    joined = with_lookup_column(
        pages, join_key, _join_page_regions(pages, join_key, templates), regions_column
    )
    return with_arrow_columns(
        joined,
        [sanitize_text("html"), F.col(regions_column)],
        _extract_joined,
        "text string",
    ).drop(regions_column)
