"""Test tree matching against brute force, and article extraction on synthetic sites."""

import html
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from probelake.llm import corpus, html_trees, main_text
from probelake.llm.html_trees import Node
from tests.compare import assert_rows
from tests.llm.texts import column_by_id, random_text, with_conflicting_columns


def node(tag, children=()):
    return Node(tag, "", False, False, tuple(children))


TREES = st.recursive(
    st.builds(node, st.sampled_from("ab")),
    lambda subtrees: st.builds(
        node, st.sampled_from("ab"), st.lists(subtrees, max_size=3)
    ),
    max_leaves=7,
)


def make_paragraphs(seed, count):
    return [random_text(seed * 100 + i, 40) for i in range(count)]


def make_non_semantic_page(seed):
    """Return a page with no semantic markup and its expected article text."""
    title = random_text(seed, 5)
    body = make_paragraphs(seed, 2 + seed % 3)
    links = "".join(
        f'<li><a href="/{n}">{random_text(seed + n, 6)}</a>' for n in range(30)
    )
    comments = "".join(
        f"<div class=k><h4>{random_text(n, 1)}</h4><p>{p}</div>"
        for n, p in enumerate(make_paragraphs(seed + 50, 6))
    )
    page = (
        f"<div class=q><ul>{links}</ul></div><div class=w><p>{random_text(999, 300)}</div>"
        f"<div class=e><h1>{title}</h1>"
        f"<div class=r><p>{'<p>'.join(body)}<p>Thanks for reading.</div>"
        f"<div class=t>{comments}</div></div><div class=y>{random_text(seed + 70, 12)}</div>"
    )
    return page, " ".join([title, *body])


def make_semantic_page(seed, body):
    """Return a page with semantic markup around ``body``, inside a boilerplate-like wrapper."""
    noise = [random_text(seed * 10 + i, 90) for i in range(5)]
    return (
        f"<head><title>No</title><script>'</p>'</script></head><form><div class='has-sidebar'>"
        f"<header><h1>{noise[0]}</h1></header>"
        f"<main><article>{body}<div class='ad-3'>{noise[1]}</div>"
        f"<section id=comments><p>{noise[2]}</section><form><p>{noise[3]}</form></article></main>"
        f"<aside>{noise[4]}</aside><div hidden>{noise[1]}</div></div></form>"
    )


def make_template_padding():
    """Return enough empty elements to exceed the template node limit."""
    padding = "".join("<dl>" * depth + "</dl>" * depth for depth in range(50, 85))
    assert (
        len(list(html_trees.parse_page(padding)[0].walk()))
        > main_text.MAX_TEMPLATE_NODES
    )
    return padding


def assert_extracted(spark, cases):
    rows = [(i % 5 or None, url, page) for i, (url, page, _) in enumerate(cases)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    expected = [
        (page_id, url, text) for (page_id, url, _), (_, _, text) in zip(rows, cases)
    ]
    assert_rows(main_text.extract_main_text(pages_df), expected)


@settings(database=None, deadline=None)
@given(TREES, TREES)
def test_tree_matching_finds_the_largest_alignment(left, right):
    def max_matching_size(a, b):
        candidate_sizes = [
            sum(map(max_matching_size, a_children, b_children))
            for size in range(min(len(a.children), len(b.children)) + 1)
            for a_children in combinations(a.children, size)
            for b_children in combinations(b.children, size)
        ]
        return 1 + max(candidate_sizes) if a.tag == b.tag else 0

    left, right = node("a", [left]), node("a", [right])
    assert html_trees.match_trees(left, right).score == 3 * max_matching_size(
        left, right
    )
    sizes = [
        len(list(tree.walk()))
        for tree in (left, right, html_trees.merge_into_template(left, right))
    ]
    assert sizes[2] == sizes[0] + sizes[1] - max_matching_size(left, right)


def test_pruned_template_assigns_a_slot_to_every_node():
    common = node("a", [node("b")])
    rare = node("a", [node("b", [node("c")]), node("d")])
    template = html_trees.prune_template(
        html_trees.merge_into_template(common, rare), 2
    )
    assert [template_node.tag for template_node in template.walk()] == ["a", "b"]
    a, b, c, d = html_trees.assign_slots(rare, template)
    assert (a, b) == (0, 1) and c != d and max(c, d) < 0
    *shared_slots, second_d = html_trees.assign_slots(
        node("a", [node("b"), node("d"), node("d")]), template
    )
    assert shared_slots == [a, b, d] and second_d not in (a, b, c, d)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&;![-x '=", "<p>", "</div>", "<li", "<svg>", "<![", "<a href>"]
        )
    )
)
def test_parses_malformed_html(fragments):
    tree, blocks = html_trees.parse_page("".join(fragments))
    assert all(block.text and block.node < len(list(tree.walk())) for block in blocks)


@pytest.mark.parametrize("broadcast_bytes", [corpus.BROADCAST_BYTES, 0])
def test_removes_static_text_menus_and_comments_without_semantic_markup(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    hosts = ("http://plain.example", "HTTPS://www.Plain.example:8")
    cases = [(f"{hosts[n % 2]}/{n}", *make_non_semantic_page(n)) for n in range(1, 9)]
    assert_extracted(
        spark,
        cases + [("http://two.example", *make_non_semantic_page(n)) for n in (3, 6)],
    )


def test_handles_single_page_sites_and_duplicate_edge_case_and_long_pages(spark):
    article_html = "<header><h1>A &amp; B</h1></header>"
    article_html += "<p>caf&#233;\n\t<b>ol</b>é<br>x<ul><li>one<li>two</ul>"
    long_body = make_paragraphs(3, 3000)
    cases = [
        (
            "http://lone.example",
            make_semantic_page(1, article_html),
            "A & B café olé x one two",
        ),
        *[
            ("http://copy.example", make_semantic_page(n, "<p>Same text"), "Same text")
            for n in (2, 2, 3)
        ],
        (
            "http://long.example/a",
            make_semantic_page(4, "<p>" + "<p>".join(long_body)),
            " ".join(long_body),
        ),
        ("http://long.example/b", make_semantic_page(5, ""), ""),
        ("http://deep.example", "<div>" * 5000 + "far down", "far down"),
        (
            "http://number.example",
            f"<h2 id=social-life>a &#{'9' * 5000}; b",
            "a \ufffd b",
        ),
        ("not a url", "no markup at all", "no markup at all"),
        *[(None, page, "") for page in (None, "", "<nav>only a menu</nav>")],
    ]
    assert_extracted(spark, cases)


def test_extracts_full_article_from_multiple_divs_or_table_without_boilerplate(spark):
    def make_split_case(seed):
        title, (a, b, c, boilerplate) = random_text(seed, 4), make_paragraphs(seed, 4)
        page = f"<div><h1>{title}</h1><div class=t><p>{a}<div class=x>{boilerplate}</div></div>"
        page += f"<div class=y>{boilerplate}</div><div class=t><h2>{b}</h2><div><pre>{c}</div></div>"
        return f"http://split.example/{seed}", page, " ".join([title, a, b, c])

    def make_table_case(seed):
        a, b, sidebar = make_paragraphs(seed, 3)
        cells = f"<td>{sidebar}<td>{a}<span class=promo>Buy <span>it</span> now</span><br>{b}"
        return (
            f"http://table.example/{seed}",
            f"<form><table><tr>{cells}</table>",
            f"{a} {b}",
        )

    def make_div_case(seed):
        body = make_paragraphs(seed, 1 + seed % 4)
        page = f"<div id=text><div>{'</div><div>'.join(body)}</div></div><p>{random_text(seed, 5)}"
        return f"http://divs.example/{seed}", page, " ".join(body)

    assert_extracted(
        spark,
        [
            make_case(seed)
            for make_case in (make_split_case, make_table_case, make_div_case)
            for seed in range(1, 9)
        ],
    )


def test_extracts_full_article_beyond_template_node_limit_without_boilerplate(spark):
    def make_single_page_case(num_links):
        body = make_paragraphs(num_links, 3)
        menu = "".join(
            f'<li class={"x" * n}><a href="/">{random_text(n, 20)}</a>'
            for n in range(num_links)
        )
        page = f"{padding}<div><ul>{menu}</ul></div><div><p>{'<p>'.join(body)}</div>"
        return f"http://wide{num_links}.example", page, " ".join(body)

    padding = make_template_padding()
    pages = [make_non_semantic_page(seed) for seed in range(1, 7)]
    # This page's single long comment is only identifiable as a repeated record from the other pages.
    comment = f"<div class=t><div class=k><h4>Name</h4><p>{random_text(7, 900)}</div></div></div>"
    page, text = make_non_semantic_page(7)
    pages.append((page[: page.index("<div class=t>")] + comment, text))
    null_url_cases = [(None, padding + page, text) for page, text in pages]
    assert_extracted(
        spark, [make_single_page_case(5), make_single_page_case(60), *null_url_cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert_extracted(spark, [])


def test_extracts_articles_from_sample_data(spark, sample_data):
    articles = {
        page_id: " ".join(
            html.unescape(
                re.sub("<.*?>", " ", re.split("</?article>", page)[1])
            ).split()
        )
        for page_id, page in column_by_id(sample_data, "pages", "html").items()
    }
    expected = [(page_id, text, len(text)) for page_id, text in articles.items()]
    assert_rows(
        main_text.extract_page_articles(spark, sample_data).drop("url"), expected
    )
