"""Main text extraction from web pages by inferring each site's template (Arasu and Garcia-Molina, 2003).

A token's *occurrence vector* holds its count on each page of its host. Tokens generated by the same part of a
template have equal vectors and form an *equivalence class*. A class is valid if its tokens always appear in the same
order and it nests with the other classes instead of overlapping them. The valid classes make up the template, and
the gaps between their tokens are its *slots*. The main text consists of the slots under the template element that
contains most of the prose in the host's slots, plus the prose surrounding that element.

Vectors are compared by an aggregated hash, so a host's pages never have to be collected into a single task.
"""

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_or,
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from outfall.llm.batches import split_batches
from outfall.llm.host_rules import host_name
from outfall.llm.markup import END, START, TEXT, Token, tokenize
from outfall.llm.stages import StagingTables
from outfall.operators.joins import salted_join, splittable_join

CONTENT_SHARE = 0.7
"""Minimum fraction of the prose that an element must contain to qualify as the main content."""

MIN_SLOT_SHARE = 0.1
"""Minimum fraction of a host's prose that must vary. Below this, the pages are copies of an article, not a template."""

BROADCAST_TOKENS = 2_000_000
"""Broadcast threshold in total template tokens (about 50 MB). Above this, a shuffle join is used."""

# Elements that can contain an article.
_CONTAINER_TAGS = frozenset("article main div section td center".split())
_WHOLE_PAGE = 0


def extract_main_text(
    pages: DataFrame, *, min_pages: int = 3, min_support: float = 0.3
) -> DataFrame:
    """Return ``page_id``, ``url`` and main ``text`` for each row of ``pages``, with one line per ``html`` block.

    Template text is excluded, as are slots in elements marked up as menus, ads, comments or similar boilerplate.
    If a page's host has no template, or the page does not follow it, extraction falls back to the page's own prose.
    A null or empty page yields an empty string. Duplicate rows are preserved, and other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html", host_name(col("url")).alias("host"))
    templates = infer_templates(pages, min_pages=min_pages, min_support=min_support)

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "html"):
            rows = zip(
                *(
                    chunk[name].to_pylist()
                    for name in ("html", "fixed_texts", "content_elements")
                )
            )
            texts = [
                extract_page_text(tokenize(html), set(fixed or ()), set(content or ()))
                for html, fixed, content in rows
            ]
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string"
    return _join_host_lists(pages, templates).mapInArrow(extract_texts, schema)


def infer_templates(
    pages: DataFrame, *, min_pages: int = 3, min_support: float = 0.3
) -> DataFrame:
    """Infer the roles of each host's ``fixed_texts`` and ``content_elements`` from ``pages`` (``host``, ``html``).

    A class must occur on at least ``min_pages`` pages and a ``min_support`` fraction of the host's pages, which also
    limits a template to a few pages' worth of tokens. Pages with identical prose are deduplicated.
    """
    with StagingTables(pages.sparkSession) as staging:
        outlines = staging.save(_build_page_outlines(pages.filter("host IS NOT NULL")))
        classes = staging.save(
            _find_equivalence_classes(outlines, min_pages, min_support)
        )
        members_agg = collect_list(struct("role", "vector", "support")).alias("members")
        valid = _find_valid_classes(
            _join_host_lists(
                outlines, staging.save(classes.groupBy("host").agg(members_agg))
            )
        )
        template = staging.save(classes.join(valid, ["host", "vector"], "left_semi"))
        texts_by_host = template.filter(col("kind") == TEXT).groupBy("host")
        fixed = staging.save(
            texts_by_host.agg(collect_list("role").alias("fixed_texts"))
        )
        content = _find_content_elements(
            _join_host_lists(outlines, fixed), template.filter(col("kind") == START)
        )
        return StagingTables(pages.sparkSession).save(
            content.join(fixed, "host", "left")
        )


def extract_page_text(
    tokens: Sequence[Token],
    fixed_texts: Collection[int],
    content_elements: Collection[int],
) -> str:
    """Return the slot text inside a page's content element, plus the headline and surrounding prose.

    If no content element is found, fall back to the whole page, excluding blocks that are mostly links.
    """
    slots = [
        token
        for token in tokens
        if not token.furniture and token.role not in fixed_texts
    ]
    content_span = _find_content_span(slots, content_elements)
    if content_span is None:
        return "\n".join(token.value for token in slots if _is_prose(token))
    start, end = content_span
    headlines = [
        pos + 1
        for pos, token in enumerate(slots[:end])
        if token.kind == START and token.value == "h1"
    ]
    positions = {
        *headlines[-1:],
        *range(start, end),
        *_find_surrounding_prose(slots, start, end),
    }
    return "\n".join(
        slots[pos].value for pos in sorted(positions) if slots[pos].kind == TEXT
    )


def hash_class_orders(
    roles: Sequence[int], class_by_role: Mapping[int, tuple[int, int]]
) -> dict[int, int | None]:
    """Return a hash of the token order for each class on a page, or ``None`` for classes that are invalid on it.

    ``class_by_role`` maps each role to its class as (support, vector). Every occurrence of a class must have the same
    token order and must not span a token of a higher-ranked class. Classes are ranked by highest support, then
    fewest occurrences, then earliest start.
    """
    positions = defaultdict(list)
    for pos, role in enumerate(roles):
        if role in class_by_role:
            positions[class_by_role[role]].append(pos)
    sizes = {
        key: len({roles[pos] for pos in class_positions})
        for key, class_positions in positions.items()
    }
    order_hashes, valid_positions = {}, []
    for key in sorted(
        positions,
        key=lambda key: (-key[0], len(positions[key]) / sizes[key], positions[key][0]),
    ):
        class_positions, size = positions[key], sizes[key]
        order = [roles[pos] for pos in class_positions]
        is_ordered = order == order[:size] * (len(class_positions) // size)
        spans = zip(class_positions[::size], class_positions[size - 1 :: size])
        is_nested = all(
            bisect(valid_positions, first) == bisect(valid_positions, last)
            for first, last in spans
        )
        order_hashes[key[1]] = (
            _hash_roles(order[:size]) if is_ordered and is_nested else None
        )
        if is_ordered and is_nested:
            valid_positions = sorted(valid_positions + class_positions)
    return order_hashes


def _build_page_outlines(pages: DataFrame) -> DataFrame:
    """Return the ``tokens`` of each distinct page, without their text values."""
    token_type = pa.struct(
        [("role", pa.int64()), ("kind", pa.int8()), ("weight", pa.int32())]
    )

    def tokenize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "html"):
            parsed = list(map(tokenize, chunk["html"].to_pylist()))
            content_hashes = [
                _hash_roles([token.role for token in tokens if token.weight])
                for tokens in parsed
            ]
            token_tuples = [
                [(token.role, token.kind, token.weight) for token in tokens]
                for tokens in parsed
            ]
            tokens = pa.array(token_tuples, pa.list_(token_type))
            yield pa.record_batch(
                {"host": chunk["host"], "page": content_hashes, "tokens": tokens}
            )

    schema = "host string, page long, tokens array<struct<role: long, kind: byte, weight: int>>"
    outlines = (
        pages.select("host", "html")
        .mapInArrow(tokenize_pages, schema)
        .filter("size(tokens) > 0")
    )
    return outlines.groupBy("host", "page").agg(F.max("tokens").alias("tokens"))


def _find_equivalence_classes(
    outlines: DataFrame, min_pages: int, min_support: float
) -> DataFrame:
    """Return each host's frequent tokens with the hash of their occurrence ``vector``, which identifies their class.

    A class must contain an element. Text that only co-occurs with other text is a shared passage, not template text.
    """
    counts = (
        outlines.select("host", "page", inline("tokens"))
        .groupBy("host", "page", "role", "kind")
        .count()
    )
    vectors = counts.groupBy("host", "role", "kind").agg(
        bit_xor(xxhash64("page", "count")).alias("vector"),
        F.count("*").alias("support"),
    )
    page_counts = outlines.groupBy("host").agg(F.count("*").alias("pages"))
    frequent = splittable_join(
        vectors.filter(col("support") >= min_pages), page_counts, ["host"]
    )
    frequent = frequent.filter(col("support") >= min_support * col("pages"))
    has_element = bool_or(col("kind") == START).over(
        Window.partitionBy("host", "vector")
    )
    return (
        frequent.withColumn("has_element", has_element)
        .filter("has_element")
        .drop("has_element", "pages")
    )


def _find_valid_classes(outlines: DataFrame) -> DataFrame:
    """Return the classes that are ordered and nested, with the same token order, on at least 90% of their pages."""

    def count_token_orders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order_counts, classes_by_host = Counter(), {}
            for host, roles, members in zip(
                batch["host"].to_pylist(), batch["roles"], batch["members"]
            ):
                if host not in classes_by_host:
                    classes_by_host[host] = {
                        row["role"]: (row["support"], row["vector"])
                        for row in members.as_py()
                    }
                order_hashes = hash_class_orders(
                    roles.values.to_numpy().tolist(), classes_by_host[host]
                )
                order_counts.update(
                    (host, vector, order_hash)
                    for vector, order_hash in order_hashes.items()
                )
            rows = [
                dict(zip(column_names, (*key, count)))
                for key, count in order_counts.items()
            ]
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema(zip(column_names, [pa.string(), *[pa.int64()] * 3]))
            )

    column_names = ["host", "vector", "token_order", "pages"]
    page_roles = outlines.filter("members IS NOT NULL").select(
        "host", col("tokens.role").alias("roles"), "members"
    )
    return (
        page_roles.mapInArrow(
            count_token_orders, "host string, vector long, token_order long, pages long"
        )
        .groupBy("host", "vector", "token_order")
        .agg(F.sum("pages").alias("pages"))
        .groupBy("host", "vector")
        .agg(
            expr(
                "max(pages) FILTER (WHERE token_order IS NOT NULL) >= 0.9 * sum(pages) AS valid"
            )
        )
        .filter("valid")
    )


def _find_content_elements(outlines: DataFrame, elements: DataFrame) -> DataFrame:
    """Return each host's frequent elements that contain most of the slot prose on average.

    Hosts whose pages are all near-duplicates are excluded.
    """

    def compute_prose_shares(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, tokens, fixed_texts in zip(
                batch["host"].to_pylist(), batch["tokens"], batch["fixed_texts"]
            ):
                roles, kinds, weights = (
                    field.to_numpy().tolist() for field in tokens.values.flatten()
                )
                fixed_roles = set(fixed_texts.as_py() or ())
                slot_weights = [
                    0 if role in fixed_roles else weight
                    for role, weight in zip(roles, weights)
                ]
                shares = Counter(
                    {_WHOLE_PAGE: sum(slot_weights) / max(sum(weights), 1)}
                )
                for start, _, share in _compute_element_spans(zip(kinds, slot_weights)):
                    shares[roles[start]] += share
                rows += [(host, role, float(share)) for role, share in shares.items()]
            yield pa.record_batch(
                list(map(list, zip(*rows))), names=["host", "role", "share"]
            )

    page_shares = outlines.mapInArrow(
        compute_prose_shares, "host string, role long, share double"
    )
    avg_shares = page_shares.groupBy("host", "role").agg(avg("share").alias("share"))
    return (
        avg_shares.join(
            elements.select("host", "role", "support"), ["host", "role"], "left"
        )
        .groupBy("host")
        .agg(
            expr(
                f"collect_list(role) FILTER (WHERE support > 0 AND share >= {CONTENT_SHARE}) AS content_elements"
            ),
            expr(
                f"bool_or(role = {_WHOLE_PAGE} AND share >= {MIN_SLOT_SHARE}) AS varies"
            ),
        )
        .filter("varies")
        .drop("varies")
    )


def _join_host_lists(df: DataFrame, host_lists: DataFrame) -> DataFrame:
    """Left-join a staged table of arrays on ``host``, using a broadcast join if small and a salted join otherwise."""
    token_count = sum(
        (
            greatest(F.size(name), lit(0))
            for name in host_lists.columns
            if name != "host"
        ),
        lit(4),
    )
    if (host_lists.select(F.sum(token_count)).first()[0] or 0) <= BROADCAST_TOKENS:
        return df.join(broadcast(host_lists), "host", "left")
    return salted_join(df, host_lists, ["host"], "left")


def _find_content_span(
    slots: Sequence[Token], content_elements: Collection[int]
) -> tuple[int, int] | None:
    """Return the span covering all occurrences of the page's content element, or ``None`` if there is none.

    Uses the innermost of the template's content elements, falling back to the innermost element that contains most
    of the page's prose. An enclosing ``article`` is returned in full instead, as is a single nested ``article``
    when no template content element matches.
    """
    elements = _compute_element_spans((token.kind, token.weight) for token in slots)
    spans = [
        (start, end, share)
        for start, end, share in elements
        if share and slots[start].value in _CONTAINER_TAGS
    ]
    template_starts = [
        start for start, _, _ in spans if slots[start].role in content_elements
    ]
    innermost = max(
        template_starts
        or [start for start, _, share in spans if share >= CONTENT_SHARE],
        default=None,
    )
    role_spans = [
        span
        for span in spans
        if innermost is not None and slots[span[0]].role == slots[innermost].role
    ]
    start, end = (
        (role_spans[0][0], role_spans[-1][1]) if role_spans else (0, len(slots))
    )
    articles = [
        (first, last) for first, last, _ in spans if slots[first].value == "article"
    ]
    enclosing_articles = [
        (first, last) for first, last in articles if first <= start and end <= last
    ]
    nested_articles = [
        (first, last) for first, last in articles if start <= first and last <= end
    ]
    if enclosing_articles or (len(nested_articles) == 1 and not template_starts):
        return max(enclosing_articles or nested_articles)
    return (start, end) if role_spans else None


def _find_surrounding_prose(slots: Sequence[Token], start: int, end: int) -> list[int]:
    """Return the positions of prose in the elements enclosing the content, such as a lead or closing paragraph.

    An enclosing ``article`` is already complete, and an enclosing ``main`` bounds the search. Without either, only
    the page's other top-level containers are excluded, since they share no container with the content.
    """
    elements = _compute_element_spans((token.kind, token.weight) for token in slots)
    spans = sorted(
        (first, last)
        for first, last, _ in elements
        if slots[first].value in _CONTAINER_TAGS
    )
    enclosing = {
        slots[first].value: range(first, last)
        for first, last in spans
        if first <= start and end <= last
    }
    if "article" in enclosing:
        return []
    positions = set(enclosing.get("main", range(len(slots))))
    max_end = -1
    for first, last in spans:
        if first > max_end and (last < start or end < first):
            positions.difference_update(range(first, last))
        max_end = max(max_end, last)
    return [pos for pos in positions if _is_prose(slots[pos])]


def _is_prose(token: Token) -> bool:
    return 2 * token.weight > len(token.value)


def _compute_element_spans(
    tokens: Iterable[tuple[int, int]],
) -> list[tuple[int, int, float]]:
    """Return each element's start, end and share of the prose, given a page's tokens as (kind, weight) pairs."""
    spans, stack, total_weight = [], [], 0
    for pos, (kind, weight) in enumerate(tokens):
        total_weight += weight
        if kind == START:
            stack.append((pos, total_weight))
        elif kind == END:
            start, weight_at_start = stack.pop()
            spans.append((start, pos, total_weight - weight_at_start))
    return [
        (start, end, span_weight / max(total_weight, 1))
        for start, end, span_weight in spans
    ]


def _hash_roles(roles: Sequence[int]) -> int:
    return xxh3_64_intdigest(np.array(roles, np.int64).tobytes()) >> 1
