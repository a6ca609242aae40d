"""Extract the main text of web pages by inferring per-host templates from token equivalence classes.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).
A token's *occurrence vector* holds its count on each page of its host. Tokens that the template
emits together have equal vectors and form an *equivalence class*. A frequent class is *valid* if
its tokens appear in the same order, and at the same position within another class, on every page.
The nested valid classes make up the template. Page content between their tokens fills the
template's *slots*, and the article is the slot that holds most of the prose across the host's pages.

A vector has one entry per page, so it is summed into a fingerprint that can be computed with
partial aggregation. No step collects all of a host's pages in one place.
"""

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)

from ratebook.llm.html_outline import HEADINGS, Node, OutlineParser
from ratebook.llm.tasks import (
    MEGABYTE,
    add_columns,
    arrow_schema,
    fits_broadcast,
    rebatch,
    repartition_if_small,
    text_or_empty,
)
from ratebook.operators.skew import find_hot_groups, join_lookup, join_salted
from ratebook.sources.scratch import materialize

_OUTLINE_SCHEMA = (
    "host long, article long, tokens array<long>, counts array<int>, prose array<int>"
)
_NOT_AN_ELEMENT = -1
_INVALID = 0
_BYTES_PER_TEMPLATE_TOKEN = 64

# Elements that may wrap an article, as opposed to being part of its content.
_WRAPPER_ELEMENTS = frozenset(
    "html body main article section div center form table tbody tr td".split()
)

# Prose weights used when locating the article: lower inside a list of records, such as comments
# or teasers, and higher inside an <article> element.
_RECORD_WEIGHT, _ARTICLE_WEIGHT = 0.1, 4.0
_DOMINANT_SHARE, _OWN_TEXT_SHARE = 0.6, 0.15


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with each page's main text, given its ``url`` and full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. Template text is removed, as are slots outside the
    article and slots marked up as boilerplate (menus, adverts, comments and so on).

    ``templates`` is inferred from ``pages`` by default. If a page's host has no template, or its
    url is null or has no host, only the page's own prose is used. Null or empty html produces
    empty text, and duplicate rows produce identical text. If two slots tie, both are kept. Other
    columns pass through; an existing ``text`` column is replaced.
    """
    templates = infer_templates(pages) if templates is None else templates
    keyed = repartition_if_small(pages).select(
        struct("*").alias("page"), _host_hash().alias("host")
    )

    def extract_batch(
        html_docs: pa.Array, hosts: pa.Array, members: pa.Array
    ) -> dict[str, pa.Array]:
        parser = OutlineParser()
        row_templates = _templates_by_row(hosts, members)
        outlines = (parser.outline(html).nodes for html in html_docs.to_pylist())
        return {
            "text": pa.array(
                map(_Template.main_text, row_templates, outlines), pa.string()
            )
        }

    inputs = [_sanitise_utf8("page.html"), col("host"), col("members")]
    extracted = add_columns(
        _join_by_host(keyed, templates), extract_batch, inputs, "text string"
    )
    passthrough_cols = [
        col("page")[name].alias(name) for name in pages.drop("text").columns
    ]
    return extracted.select(*passthrough_cols, "text")


def infer_templates(
    pages: DataFrame, min_share: float = 0.1, min_articles: int = 4
) -> DataFrame:
    """Return one row per hashed ``host``, with its template tokens in ``members``.

    A token is frequent if it occurs on at least two pages and on ``min_share`` of its host's pages,
    so a template is at most ``1 / min_share`` times the size of the host's average page. An invalid
    class is split into one class per tag. A text token is a member only if it shares a valid class
    with a tag and occurs on most pages of a host with at least ``min_articles`` distinct titles.
    A passage shared by only some articles, or by all copies of one article, counts as content.
    """
    schema = arrow_schema(_OUTLINE_SCHEMA)

    def tokenise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = OutlineParser()
        for batch in rebatch(batches, "html", 4 * MEGABYTE):
            rows = [_tokenise_page(parser, **page) for page in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    html_df = pages.select(
        _host_hash().alias("host"), _sanitise_utf8("html").alias("html")
    )
    html_df = repartition_if_small(html_df.filter("host IS NOT NULL AND html <> ''"))
    outlines = html_df.mapInArrow(tokenise_batches, _OUTLINE_SCHEMA)
    outlines = materialize(outlines.withColumn("page", monotonically_increasing_id()))
    classes = materialize(_find_equivalence_classes(outlines, min_share, min_articles))

    placements = _join_by_host(outlines.select("host", "tokens"), classes).mapInArrow(
        _extract_placements, "host long, vector long, placement long"
    )
    invalid_classes = (
        placements.groupBy("host", "vector")
        .agg(F.min("placement").alias("lowest"), F.max("placement").alias("highest"))
        .filter(f"lowest <> highest OR lowest = {_INVALID}")
        .groupBy("host")
        .agg(collect_list("vector").alias("invalid"))
    )
    members_expr = """
        transform(
            filter(members, m -> m.is_element OR NOT array_contains(invalid, m.vector)),
            m -> struct(
                m.token, IF(array_contains(invalid, m.vector), m.token, m.vector) AS vector,
                m.support, m.repeats, m.is_element, m.mean_prose))"""
    validated = classes.join(invalid_classes, "host", "left")
    validated = validated.withColumn("invalid", coalesce("invalid", array()))
    return materialize(validated.selectExpr("host", f"{members_expr} AS members"))


def _host_hash() -> Column:
    hostname = regexp_extract(
        lower("url"), r"^\s*(?:[a-z]+:)?//(?:[^/?#]*@)?([^/?#:\s]+)", 1
    )
    return when(hostname != "", xxhash64(hostname))


def _sanitise_utf8(column: str) -> Column:
    return make_valid_utf8(text_or_empty(column))


def _tokenise_page(parser: OutlineParser, host: int, html: str) -> dict:
    """Tokenise a page in document order. A token's first occurrence holds its count and prose total."""
    title, nodes = parser.outline(html)
    tokens = [node.token for node in nodes]
    counts = Counter(tokens)
    prose = _prose_by_slot(nodes)
    headings = [node.text for node in nodes if nodes[node.parent].name == "h1"]
    longest_text = max(nodes, key=lambda node: node.prose).text
    return {
        "host": host,
        "article": xxhash.xxh32_intdigest(title + "".join(headings) or longest_text),
        "tokens": tokens,
        "counts": [counts.pop(token, 0) for token in tokens],
        "prose": [
            prose[node.token] if node.name else _NOT_AN_ELEMENT for node in nodes
        ],
    }


def _prose_by_slot(
    nodes: list[Node], subset: Iterable[Node] | None = None
) -> dict[int, int]:
    prose = defaultdict(int)
    for node in nodes if subset is None else subset:
        prose[nodes[node.parent].token] += node.prose
    return prose


def _find_equivalence_classes(
    outlines: DataFrame, min_share: float, min_articles: int
) -> DataFrame:
    """Collect each host's frequent tokens into ``members``. Tokens sharing a ``vector`` form a class."""
    has_min_articles = (approx_count_distinct("article") >= min_articles).alias(
        "is_varied"
    )
    host_stats = outlines.groupBy("host").agg(
        count("*").alias("n_pages"), has_min_articles
    )
    token_stats = (
        outlines.selectExpr("host", "page", "inline(arrays_zip(tokens, counts, prose))")
        .filter("counts > 0")
        .groupBy("host", col("tokens").alias("token"))
        .agg(
            expr("sum(shiftright(xxhash64(page, counts), 24)) AS vector"),
            expr("count(*) AS support"),
            expr("max(counts) > 1 AS repeats"),
            expr("sum(prose) / count(*) AS mean_prose"),
        )
        .filter("support > 1")
        .withColumn("is_element", col("mean_prose") != _NOT_AN_ELEMENT)
    )
    is_frequent = f"""
        IF(is_element, support >= {min_share} * n_pages, is_varied AND support > n_pages / 2)"""
    member = struct("token", "vector", "support", "repeats", "is_element", "mean_prose")
    return (
        join_lookup(token_stats, host_stats, ["host"], "inner", is_frequent)
        .groupBy("host")
        .agg(
            collect_list(member).alias("members"),
            expr("collect_set(IF(is_element, vector, NULL)) AS with_tag"),
        )
        .selectExpr(
            "host",
            "filter(members, m -> array_contains(with_tag, m.vector)) AS members",
        )
    )


def _join_by_host(df: DataFrame, templates: DataFrame) -> DataFrame:
    """Left join templates on host, broadcasting them if small enough and salting hot keys otherwise."""
    n_tokens = templates.agg(F.sum(size("members"))).first()[0] or 0
    if fits_broadcast(df.sparkSession, n_tokens * _BYTES_PER_TEMPLATE_TOKEN):
        return df.join(broadcast(templates), "host", "left")
    return join_salted(df, templates, ["host"], find_hot_groups(df, ["host"]))


def _extract_placements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        templates = _templates_by_row(batch["host"], batch["members"])
        distinct_placements = {
            (host, *placement)
            for host, template, tokens in zip(
                batch["host"].to_pylist(), templates, batch["tokens"]
            )
            for placement in template.placements(tokens.values.to_numpy().tolist())
        }
        if distinct_placements:
            yield pa.record_batch(
                list(zip(*distinct_placements)), ["host", "vector", "placement"]
            )


def _templates_by_row(hosts: pa.Array, members: pa.Array) -> Iterator["_Template"]:
    cache = {}
    for row_idx, host in enumerate(hosts.to_pylist()):
        if host not in cache:
            cache[host] = _Template(members[row_idx].as_py() or [])
        yield cache[host]


class _Template:
    """Matches one host's equivalence classes against its pages."""

    def __init__(self, members: list[dict]):
        self._class_of = {member["token"]: member["vector"] for member in members}
        self._sizes = Counter(self._class_of.values())
        self._supports = {member["vector"]: member["support"] for member in members}
        elements = [member for member in members if member["is_element"]]
        self._mean_prose = {
            member["token"]: member["mean_prose"] for member in elements
        }
        self._repeating = {member["token"] for member in elements if member["repeats"]}
        # A record is an element and at least two fields that repeat together.
        self._in_records = {
            t for t in self._repeating if self._sizes[self._class_of[t]] >= 3
        }

    def placements(self, tokens: list[int]) -> Iterator[tuple[int, int]]:
        """Yield ``(vector, hash)`` for each occurrence of a multi-token class on a page.

        The hash covers token order and nesting. If two classes interleave instead of nesting,
        the one with lower support is reported as ``_INVALID``.
        """
        open_classes: dict[int, list[int]] = {}
        for token in tokens:
            vector = self._class_of.get(token)
            if self._sizes[vector] < 2:
                continue
            innermost = next(reversed(open_classes), None)
            if vector not in open_classes:
                open_classes[vector] = [
                    open_classes[innermost][-1] if open_classes else 0
                ]
            elif vector != innermost:
                supports = self._supports[vector], self._supports[innermost]
                for class_vector, support in zip((vector, innermost), supports):
                    if support == min(supports):
                        yield class_vector, _INVALID
            open_classes[vector].append(token)
            if len(open_classes[vector]) > self._sizes[vector]:
                parent_token, *order = open_classes.pop(vector)
                yield vector, (
                    hash((parent_token, *order))
                    if len(set(order)) == len(order)
                    else _INVALID
                )

    def main_text(self, nodes: list[Node]) -> str:
        in_article = _propagate_to_descendants(
            nodes, (node.name == "article" for node in nodes)
        )
        is_boilerplate = _flag_boilerplate(nodes, in_article)
        template_nodes = [
            node for node in nodes if node.text and node.token in self._class_of
        ]
        page_prose = _prose_by_slot(nodes)
        template_prose = _prose_by_slot(nodes, template_nodes)
        counts = Counter(node.token for node in nodes)

        def estimate_prose(slot: int) -> float:
            return max(
                self._mean_prose.get(slot, page_prose[slot]) - template_prose[slot], 0
            )

        in_record = _propagate_to_descendants(
            nodes, (node.token in self._in_records for node in nodes)
        )
        weights = [0.0] * len(nodes)
        for idx, node in enumerate(nodes):
            if node.name and not is_boilerplate[idx]:
                weights[idx] = estimate_prose(node.token) / counts[node.token]
                weights[idx] *= _RECORD_WEIGHT if in_record[idx] else 1
                weights[idx] *= _ARTICLE_WEIGHT if in_article[idx] else 1
        repeating_tokens = self._repeating.union(
            token for token, n in counts.items() if n > 1
        )
        wrapper_idx = _find_article_wrapper(nodes, weights, repeating_tokens)

        in_wrapper = _propagate_to_descendants(
            nodes, (idx == wrapper_idx for idx in range(len(nodes)))
        )
        headline, blocks = [], []
        for idx, node in enumerate(nodes):
            if not node.text or is_boilerplate[idx] or node.token in self._class_of:
                continue
            slot = nodes[node.parent]
            has_prose = node.prose or estimate_prose(slot.token)
            is_menu = not (has_prose or in_article[idx] or slot.name in HEADINGS)
            if in_wrapper[idx] and not is_menu:
                blocks.append(node.text)
            if slot.name == "h1" and (idx < wrapper_idx or in_wrapper[idx]):
                headline = [] if in_wrapper[idx] else [node.text]
        return "\n\n".join(headline + blocks)


def _propagate_to_descendants(nodes: list[Node], flags: Iterable[bool]) -> list[bool]:
    """Return, for each node, whether it or any of its ancestors is flagged."""
    flags = list(flags)
    if any(flags):
        for idx, node in enumerate(nodes):
            flags[idx] = flags[idx] or flags[node.parent]
    return flags


def _subtree_sums(nodes: list[Node], values: Iterable[float]) -> list[float]:
    totals = list(values)
    for idx in range(len(nodes) - 1, 0, -1):
        totals[nodes[idx].parent] += totals[idx]
    return totals


def _flag_boilerplate(nodes: list[Node], in_article: list[bool]) -> list[bool]:
    """Flag subtrees marked up as boilerplate, except the article's own header and wrappers."""
    prose = _subtree_sums(nodes, (node.prose for node in nodes))
    landmark_counts = _subtree_sums(
        nodes, (node.name in ("h1", "main") for node in nodes)
    )

    def should_exclude(idx: int, node: Node) -> bool:
        if node.name == "header":
            return not in_article[idx]
        return not (
            node.name in _WRAPPER_ELEMENTS
            and landmark_counts[idx]
            and prose[idx] > prose[0] / 2
        )

    return _propagate_to_descendants(
        nodes, (n.is_furniture and should_exclude(i, n) for i, n in enumerate(nodes))
    )


def _find_article_wrapper(
    nodes: list[Node], weights: list[float], repeating_tokens: set[int]
) -> int:
    """Descend from the root while one non-repeating child holds most of the weight; return its index."""
    totals = _subtree_sums(nodes, weights)
    children = defaultdict(list)
    for idx, node in itertools.islice(enumerate(nodes), 1, None):
        children[node.parent].append(idx)
    wrapper_idx = 0
    while nodes[wrapper_idx].name != "article" and children[wrapper_idx]:
        heaviest = max(children[wrapper_idx], key=totals.__getitem__)
        paragraph_weight = sum(
            totals[child] for child in children[wrapper_idx] if nodes[child].name == "p"
        )
        is_wrapper = (
            nodes[heaviest].name in _WRAPPER_ELEMENTS
            and nodes[heaviest].token not in repeating_tokens
        )
        has_own_text = paragraph_weight > _OWN_TEXT_SHARE * totals[wrapper_idx]
        if totals[heaviest] <= _DOMINANT_SHARE * totals[wrapper_idx]:
            break
        if nodes[heaviest].name != "article" and (has_own_text or not is_wrapper):
            break
        wrapper_idx = heaviest
    return wrapper_idx
