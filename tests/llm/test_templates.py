"""Tests for main-text extraction. All sites and pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from outfall.llm.markup import END, START, tokenize
from outfall.llm.templates import (
    hash_class_orders,
    extract_main_text,
    extract_page_text,
)
from tests.llm.corpus import generate_sentence, with_clashing_columns

SCHEMA = "page_id long, url string, html string"


def make_unmarked_page(page_number, paragraphs):
    """Build a page with no tags or attributes that distinguish the article from boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div>Welcome to our site</div><div>Visitor {page_number}: {generate_sentence(-page_number, 20)}</div>"
        f"<div><h1>Story {page_number}</h1>{body}<p>Tell your friends about us</p></div>"
        f"<div>Terms of use: {generate_sentence(0, 900)}</div>"
    )


@pytest.mark.parametrize("broadcast_tokens", [10_000, 0])
def test_template_separates_article_from_unmarked_boilerplate(
    spark, monkeypatch, broadcast_tokens
):
    monkeypatch.setattr("outfall.llm.templates.BROADCAST_TOKENS", broadcast_tokens)
    articles = [
        [
            generate_sentence(10 * i + paragraph_index, 150)
            for paragraph_index in range(1 + i % 4)
        ]
        for i in range(12)
    ]
    articles += [["Brief."], [generate_sentence(1, 40_000)]]
    for article in articles[:8]:
        article.append("A line that many articles share")
    pages = [
        ("https://news.example/a", make_unmarked_page(i, article))
        for i, article in enumerate(articles)
    ]
    expected = [
        "\n".join([f"Story {i}", *article]) for i, article in enumerate(articles)
    ]
    duplicate_html = "<nav>Home</nav><article><p>The only article</p></article>"
    pages += [("http://copies.example", duplicate_html)] * 5 + [
        (None, duplicate_html),
        ("https://news.example", None),
        ("", ""),
    ]
    expected += ["The only article"] * 6 + ["", ""]
    pages += [
        (
            "http://mirror.example",
            f"<h1>Copy {i}</h1><p>{generate_sentence(5, 200)}</p>",
        )
        for i in range(4)
    ]
    expected += [f"Copy {i}\n{generate_sentence(5, 200)}" for i in range(4)]

    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], SCHEMA
    )
    result_df = extract_main_text(
        with_clashing_columns(pages_df.union(pages_df), "host", "text")
    )
    assert sorted((row.page_id, row.text) for row in result_df.collect()) == sorted(
        2 * list(enumerate(expected))
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div><p>Outside</p><main><h1>{}</h1><p>{}</p><div class=body><p>{}</p></div>{extras}<p>{}</p></main></div>",
        "<div class=post><h1>{}</h1><div class=lead>{}</div><div><div class=body>{}</div></div>{extras}<p>{}</p></div>",
        "<div>Outside</div><h1>{}</h1><p>{}</p><div class=body><p>{}</p></div>{extras}<p>{}</p>",
    ],
)
def test_preserves_lead_and_closing_paragraphs_outside_article_body(spark, layout):
    stories = [
        [
            f"Story {i}",
            generate_sentence(i, 40),
            generate_sentence(10 + i, 300),
            generate_sentence(20 + i, 20),
        ]
        for i in range(6)
    ]
    boilerplate = "<div class=ad>Offer {0}</div><p><a href=/next>Read story {0}</a></p>"
    pages = [
        layout.format(*story, extras=boilerplate.format(i))
        for i, story in enumerate(stories)
    ]
    pages_df = spark.createDataFrame(
        [(page_id, "https://blog.example", page) for page_id, page in enumerate(pages)],
        SCHEMA,
    )
    expected = ["\n".join(story) for story in stories]
    assert [
        row.text for row in sorted(extract_main_text(pages_df).collect())
    ] == expected
    assert [extract_page_text(tokenize(page), (), ()) for page in pages] == expected


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp; <b>b</b>c\n\t d&#233;<p>1 < 2 &lt;i&gt;<br>e",
            "a & bc dé\n1 < 2 <i>\ne",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            "<header>Site</header><article><header><h1>Head</h1></header><p>Body text</p></article>",
            "Head\nBody text",
        ),
        (
            '<main><p>Text<div class="ad-slot">Buy</div><form>Go</form><section id=comments>Nice</section>',
            "Text",
        ),
        (
            '<div class="has-sidebar"><h1>H</h1><div><p>The body</div><aside>More</aside>',
            "H\nThe body",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p hidden>no</article>",
            "a\nb\nc\nd",
        ),
        (
            "<a href=/>Home</a> | <a href=/news>News</a><p>Some <a href=/>linked</a> prose",
            "Some linked prose",
        ),
        (
            "<section>A first and much longer part</section><section>End</section>",
            "A first and much longer part\nEnd",
        ),
        ("plain text", "plain text"),
        ("<p>cut off<script>never closed", "cut off"),
    ],
)
def test_extracts_page_text_without_template(html, text):
    assert extract_page_text(tokenize(html), (), ()) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <h1> <article> <nav> </nav> <a> < > <!-- x".split()
        )
    )
)
def test_tokenizer_balances_tags_in_malformed_html(fragments):
    tokens = tokenize("".join(fragments))
    open_tags = []
    for token in tokens:
        if token.kind == START:
            open_tags.append(token.value)
        elif token.kind == END:
            assert open_tags.pop() == token.value
    assert not open_tags
    assert extract_page_text(tokens, (), ()).count("x") <= fragments.count("x")


@pytest.mark.parametrize(
    ("roles", "is_valid"),
    [
        ([1, 3, 4, 3, 4, 2], True),
        ([1, 2, 3, 4], True),
        ([1, 3, 2, 4], False),
        ([1, 3, 4, 4, 3, 2], False),
    ],
)
def test_equivalence_classes_must_be_ordered_and_nested(roles, is_valid):
    outer_class, inner_class = (9, 100), (5, 200)
    order_hashes = hash_class_orders(
        roles, {1: outer_class, 2: outer_class, 3: inner_class, 4: inner_class}
    )
    assert order_hashes[100] is not None
    assert (order_hashes[200] is not None) == is_valid
