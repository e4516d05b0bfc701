"""Test template-based and markup-based article extraction on synthetic sites."""

from __future__ import annotations

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streetbook.llm.web.html_extraction import extract_main_text
from streetbook.llm.web.page_trees import Node, parse_page
from streetbook.llm.web.wrappers import (
    Slot,
    induce_templates,
    extract_page_text,
    match_trees,
)
from tests.llm.corpora import (
    SCHEMAS,
    collect_sorted,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, create_df, timestamp_at_hour

TERMS_BOILERPLATE = (
    "Everything on this site is ours, and nothing on it is advice of any kind. " * 12
)
LAYOUTS = {
    # These layouts have no semantic tags or class names, and the terms boilerplate
    # is longer than the article.
    "bare.test": f"<div>Welcome to our site</div><div>{{ad}}</div><div><h1>{{title}}</h1>{{body}}"
    f"<div>Tell your friends about us</div></div><div><p>{TERMS_BOILERPLATE}</div>",
    "table.test": f"<table><tr><td>Home<br>About us<td><h2>{{title}}</h2>{{body}}<td>{{ad}}"
    f"<tr><td>{TERMS_BOILERPLATE}</table>",
    "coded.test": '<div class="k1"><div class="q7"><a href="/">{ad}</a></div><div class="zz">'
    '<h1>{title}</h1><div class="w">{body}</div></div><div class="u"><div class="v"><p>{remark}'
    '</p></div></div></div><div class="e">We use cookies on this site.</div>',
    "named.test": '<header><h1>Site</h1></header><nav><a href="/">{ad}</a></nav><main><article>'
    '<header><h1>{title}</h1></header><div class="ad-slot">{ad}</div>{body}'
    "<form>Mail <input></form><footer>Tags</footer></article>"
    '<section id="comments"><article>{remark}</article></section>'
    "</main><aside>{remark}</aside><footer>Imprint</footer>",
}


def generate_site_pages(
    host: str, n_pages: int, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate (HTML, expected article text) pairs using the layout for ``host``."""
    rng, pages = random.Random(seed), []
    for _ in range(n_pages):
        title, ad, remark = (" ".join(words(rng, n)) for n in (4, 5, 12))
        paragraphs = [" ".join(words(rng, 30)) for _ in range(rng.randint(2, 4))]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        html = LAYOUTS[host].format(title=title, ad=ad, remark=remark, body=body)
        pages.append((html, " ".join([title, *paragraphs])))
    return pages


def extract_single_page(html: str) -> str:
    return extract_page_text(parse_page(html), [])


@pytest.mark.parametrize("host", LAYOUTS)
@pytest.mark.parametrize("n_examples", [2, 10])
def test_templates_generalize_to_unseen_pages(host, n_examples):
    templates = induce_templates(
        parse_page(html) for html, _ in generate_site_pages(host, n_examples)
    )
    for html, article in generate_site_pages(host, 5, seed=1):
        assert extract_page_text(parse_page(html), templates) == article


def test_removing_unmarked_boilerplate_requires_template():
    [(html, article)] = generate_site_pages("bare.test", 1)
    assert extract_single_page(html) != article


def test_supports_multiple_layouts_per_host():
    pages = generate_site_pages("bare.test", 4) + generate_site_pages(
        "table.test", 4, seed=1
    )
    templates = induce_templates(parse_page(html) for html, _ in pages)
    assert len(templates) == 2
    assert all(
        extract_page_text(parse_page(html), templates) == article
        for html, article in pages
    )


def test_missing_optional_block_does_not_shift_alignment():
    rng, pages = random.Random(3), []
    for n in range(12):
        article, ad = " ".join(words(rng, 150)), " ".join(words(rng, 6))
        blocks = ["Welcome", *[ad] * (n % 2), article, "Goodbye for now"]
        pages.append(
            (parse_page("".join(f"<div>{block}</div>" for block in blocks)), article)
        )
    templates = induce_templates(page for page, _ in pages)
    assert all(extract_page_text(page, templates) == article for page, article in pages)


def test_article_exceeding_template_slot_limit_is_not_truncated():
    articles = [[f"part {n} of {name}" for n in range(700)] for name in ("one", "two")]
    pages = [parse_page("<div>" + "</div><div>".join(blocks)) for blocks in articles]
    assert extract_page_text(pages[0], induce_templates(pages)) == " ".join(articles[0])


@pytest.mark.parametrize(("n_sections", "n_parts"), [(1, 150), (30, 20)])
def test_removes_trailing_boilerplate_from_large_page(n_sections, n_parts):
    rng, pages = random.Random(6), []
    for n in range(3):
        sections = [
            [" ".join(words(rng, 5)) for _ in range(n_parts)] for _ in range(n_sections)
        ]
        article = " ".join([f"Title {n}", *map(" ".join, sections)])
        sections[-1].append("Tell your friends about us")
        body = "".join(
            f"<section><div>{'</div><div>'.join(s)}</div></section>" for s in sections
        )
        pages.append((parse_page(f"<article><h1>Title {n}</h1>{body}"), article))
    templates = induce_templates(page for page, _ in pages)
    assert all(extract_page_text(page, templates) == article for page, article in pages)


def test_finds_content_slot_after_many_menus():
    menus = '<nav><a href="/">Go</a></nav>' * 120
    pages = [
        (parse_page(menus + html), article)
        for html, article in generate_site_pages("bare.test", 4)
    ]
    templates = induce_templates(page for page, _ in pages[:3])
    assert all(extract_page_text(page, templates) == article for page, article in pages)


def test_duplicated_article_is_not_treated_as_boilerplate():
    [(html, article)] = generate_site_pages("named.test", 1)
    copies = [parse_page(html.replace("Imprint", f"Visitor {n}")) for n in range(10)]
    assert extract_page_text(parse_page(html), induce_templates(copies)) == article


def test_paragraph_is_boilerplate_only_when_shared_by_enough_pages():
    pages = [
        (h.replace("<form>", "<p>Read on.<form>"), text)
        for h, text in generate_site_pages("named.test", 8)
    ]
    trees = [parse_page(html) for html, _ in pages]
    assert extract_page_text(trees[0], induce_templates(trees)) == pages[0][1]
    assert (
        extract_page_text(trees[0], induce_templates(trees[:3]))
        == f"{pages[0][1]} Read on."
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain &amp; simple&nbsp;&#233;&eacute &lt;p&gt;", "plain & simple éé <p>"),
        (
            "<p>a<b>b</b>c \n\t d<br>e<p><i>f<p>g</i><ul><li>h<li>i</ul>j",
            "abc d e f g h i j",
        ),
        (
            "<title>a<b></title><script>x='</p><p>'</script><style>p{}</style><!-- c --><p>d",
            "d",
        ),
        (
            '<p>a <a href="/x">link</a><span class="ad">buy</span><p hidden>b<p>c',
            "a link c",
        ),
        (
            "<form><nav>menu</nav><h1>Title</h1><p>All in one form.</form>",
            "Title All in one form.",
        ),
        ("<p>1 < 2 <![if x]> 3 </q></div><p>cut <a href='", "1 < 2 3 cut"),
        ("<div>" * 5000 + "deep<p>down", "deep down"),
        ("<nav>menu</nav><footer>imprint</footer>", ""),
        (
            '<div class="has-sidebar"><p id="x3ad4">a<p class="cookieBar">b<p id="ad1">c',
            "a",
        ),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "\ufffd A"),
        (f'<p class="{"a" * 10**5} {"A-" * 10**5}">long names', "long names"),
        ("<b><article><h1>Title</h1></b><p>goes on</article>", "Title goes on"),
        ("<header><h1>Site</h1><article><h1>Title</h1><p>left open", "Title left open"),
        (
            f"<div>{'lead ' * 9}<div>{'body ' * 90}",
            ("lead " * 9 + "body " * 90).strip(),
        ),
    ],
    ids=range(14),
)
def test_extracts_text_from_markup_without_template(html, text):
    assert extract_single_page(html) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / ! [ & # - ' p div li td a x <p> <div> </p> <svg>".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    page = parse_page("".join(fragments))
    assert isinstance(
        extract_page_text(page, induce_templates([page, parse_page("<div>a")])), str
    )


def test_tree_matching_finds_maximum_alignment():
    rng = random.Random(5)

    def build_random_tree(make_node, depth: int):
        children = [
            build_random_tree(make_node, depth - 1)
            for _ in range(rng.randint(0, 4) if depth else 0)
        ]
        return make_node(rng.choice("ab") if depth < 3 else "root", children)

    @cache
    def count_max_matches(slots: tuple, nodes: tuple) -> int:
        if not slots or not nodes:
            return 0
        child_matches = count_max_matches(
            tuple(slots[0].children), tuple(nodes[0].children)
        )
        paired_matches = (slots[0].label == nodes[0].label) * (
            1 + child_matches
        ) + count_max_matches(slots[1:], nodes[1:])
        return max(
            paired_matches,
            count_max_matches(slots[1:], nodes),
            count_max_matches(slots, nodes[1:]),
        )

    for _ in range(50):
        slot = build_random_tree(Slot, 3)
        node = build_random_tree(
            lambda tag, children: Node(tag, tag, children=children), 3
        )
        assert len(match_trees(slot, node)) == count_max_matches((slot,), (node,))


def test_handles_multiple_hosts_edge_case_rows_and_conflicting_columns(
    spark, many_partitions
):
    cases = [
        (f"http://{host}/{n}", *page)
        for host, n_pages in zip(LAYOUTS, (300, 2, 5, 1))
        for n, page in enumerate(generate_site_pages(host, n_pages))
    ]
    lines = generate_prose(random.Random(2), 200_000).split("\n")
    cases += [
        ("http://bare.test/none", None, ""),
        ("http://bare.test/empty", "", ""),
        ("http://bare.test/long", "<article><p>" + "<p>".join(lines), " ".join(lines)),
        (None, *generate_site_pages("named.test", 1)[0]),
    ]
    rows = [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    pages_df = with_conflicting_columns(
        create_df(spark, SCHEMAS["pages"], rows + rows[-1:]), "host", "row", "text"
    )

    extracted = collect_sorted(extract_main_text(pages_df), "page_id")
    assert [row["text"] for row in extracted] == [
        text for *_, text in cases + cases[-1:]
    ]
    assert {(row["host"], row["row"]) for row in extracted} == {("mine", "mine")}


def extract_same_host_pages(spark, pages: list[tuple[str, str]]) -> list[str]:
    rows = [(n, f"http://one.test/{n}", html) for n, (html, _) in enumerate(pages)]
    extracted_df = extract_main_text(create_df(spark, SCHEMAS["pages"], rows))
    return [row["text"] for row in collect_sorted(extracted_df, "page_id")]


def test_rare_layout_extraction_is_unaffected_by_dominant_layout(spark):
    pages = generate_site_pages("bare.test", 10) + generate_site_pages(
        "table.test", 10_000, seed=1
    )
    articles = [article for _, article in pages]
    full_host_texts = extract_same_host_pages(spark, pages)
    assert full_host_texts[:10] == extract_same_host_pages(spark, pages[:10])
    assert full_host_texts == articles


def test_groups_pages_by_layout_despite_page_specific_elements(spark):
    def append_asides(html: str, class_names: list[str]) -> str:
        return html + "".join(
            f'<aside class="{name}">More</aside>' for name in class_names
        )

    rare_pages = generate_site_pages("bare.test", 10)
    common_pages = generate_site_pages("coded.test", 6000, seed=1)
    pages = [
        (append_asides(html, [f"x{n}"]), text)
        for n, (html, text) in enumerate(rare_pages + common_pages)
    ]
    assert extract_same_host_pages(spark, pages) == [article for _, article in pages]

    (html, article), *other_pages = generate_site_pages("bare.test", 300)
    outlier_page = append_asides(html, [f"x{n}" for n in range(30)]), article
    assert extract_same_host_pages(spark, [outlier_page, *other_pages])[0] == article


def test_preserves_timestamp_column(spark):
    pages_df = create_df(
        spark,
        "url string, html string, fetched_at timestamp",
        [("a://b", "c", timestamp_at_hour(1))],
    )
    assert_same_rows(
        extract_main_text(pages_df), [("a://b", timestamp_at_hour(1), "c")]
    )
