"""Unit and property tests for wrapper inference, plus extraction tests on synthetic sites with known articles."""

import html
import itertools
import random
import re
from dataclasses import asdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.articles import extract_article_text
from tallyhouse.llm.extraction import extract_articles, infer_wrappers
from tallyhouse.llm.html_tokens import parse_page
from tallyhouse.llm.queries import page_articles
from tallyhouse.llm.wrappers import Pattern
from tests.llm.support import write_corpus, generate_text
from tests.support import make_df, sort_rows, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string, host string"
# Synthetic site layouts. Only the first four identify their sections with semantic markup.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{links}</nav></header><div class="cookieNotice">{noise}</div>
        <main><article>
        <header><h1>{title}</h1><p>by {noise}</p></header>{paragraphs}<div class="ad-slot">{noise}</div>
        <section id="comments">{comments}</section></article><aside>{noise}</aside></main><footer>{noise}</footer>""",
    "wrapped": """<form><div class="has-sidebar"><h1>{title}</h1><div id="post-{number}">{paragraphs}</div>
        <div class="sidebar"><p>{noise}</p></div><article></article></div></form>""",
    "blog": """<div class="site-header"><h1>{noise}</h1></div><div class="qa"><div class="entry-header">
        <div class="qb"><h1>{title}</h1></div><p>by {noise}</p></div><div class="qc">{paragraphs}</div></div>""",
    "threaded": """<article><h1>{title}</h1>{paragraphs}<section><h2>Your views</h2>
        <article><p>{noise}</p></article></section></article>""",
    "subtitled": """<div class="qa"><h1>Site</h1>{links}</div><div class="qb"><h2>{title}</h2>
        <div class="qc">{paragraphs}</div><div class="qd">{noise}</div></div>""",
    "obscure": """<div class="qa">{links}</div><div class="qb"><p>{terms}</p></div><div class="qc"><h1>{title}</h1>
        <div class="qd">{paragraphs}<div class="qe">Tell a friend</div><ul class="qf">{links}</ul></div>
        <div class="qg">{comments}</div></div><div class="qh">{noise}</div>""",
    "nameless": """<div><h1>Site</h1>{links}</div><div><p>{noise}</p></div><div><h1>{title}</h1>{paragraphs}</div>
        <div><h3>Your views</h3>{rant}</div><div>{noise}</div>""",
    "boxes": """<div id="qa"><div>{title}</div>{boxes}</div><div id="qb">{noise}</div><div id="qc">{terms}</div>""",
    "table": """<table><tr><td>{links}<td><h1>{title}</h1>{paragraphs}<tr><td>{terms}</table>""",
    "rotating": """<article><h1>{title}</h1><div class="qa">{advert}</div>{paragraphs}<p class="qb">{advert}""",
    "announcing": """<div class="qa"><h1>{title}</h1><div class="qb">{advert} {advert} {advert} {advert}</div>
        <div class="qc">{paragraphs}</div></div>""",
    "signed": """<article><h1>{title}</h1>{paragraphs}<div class="qa"><h3>Your views</h3>{signed}</div></article>""",
    "counted": """<article><h1>{title}</h1>{paragraphs}<div><h3>{number} Comments</h3>{rant}</div></article>""",
}
# Synthetic layouts where all text in the first container belongs to the article, regardless of element type.
WHOLE_ARTICLES = {
    "lead": "<h1>{short}</h1><div class='qa'>{medium}</div><div class='qb'><p>{long}<p>{long}</div>",
    "continued": "<h1>{short}</h1><div class='qa'><p>{long}</div><div class='qb'><p>{long}<p>{long}</div>",
    "sections": "<h1>{short}</h1><section id='qa'><p>{long}</section><section id='qb'><p>{medium}</section>",
    "headed": "<h1>{short}</h1><p>{long}<h2>Outlook</h2><p>{long}",
    "tabled": "<h1>{short}</h1><p>{long}<table><tr><th>Name<th>Sold<tr><td>{short}<td>yes</table>",
    "figured": "<h1>{short}</h1><figure><figcaption>{short}</figcaption></figure><div class='qa'><p>{long}</div>",
    "steps": "<h1>{short}</h1><p>{long}<div class='qa'><div>Step 1<p>{medium}</div><div>Step 2<p>{medium}</div></div>",
}
BOILERPLATE_SITES = ["adverts", "recrawled", "notice", "seldom", "copied"]
TAGS = "<div> </div> <p> </p> <ul> <li> <h1> </h1> <h2> <br> <a> <nav> <article> <section> <table> <td> x y"
TAG_SOUP = st.lists(st.sampled_from(TAGS.split())).map("".join)


def make_site_page(layout: str, page_number: int) -> tuple[str, str]:
    """Return a page's HTML and expected article text. Every fourth article is shorter than its boilerplate."""
    rng = random.Random(page_number)
    title, *lines = generate_text(
        page_number, 14 if page_number % 4 == 0 else rng.randrange(200, 400)
    ).split("\n")
    page = LAYOUTS[layout].format(
        number=page_number,
        title=title,
        paragraphs="".join(
            f"<{tag}>{line}</{tag}>"
            for line in lines
            for tag in rng.choices(["p", "h2"], [5, 1])
        ),
        links="".join(
            f"<li><a href='/{word}'>{word}</a>"
            for word in generate_text(-page_number, 30).split()
        ),
        comments="".join(
            f"<div class='qi'><p>{generate_text(page_number * n, 40)}</p></div>"
            for n in range(rng.randrange(9))
        ),
        signed="".join(
            f"<div>{generate_text(page_number + n, 2)}<p>{generate_text(page_number * n, 40)}</div>"
            for n in range(page_number % 4)
        ),
        advert=generate_text(3000 + page_number % 5, 30),
        boxes="".join(f"<div>{line}</div>" for line in lines),
        rant="<p>" + generate_text(2000 + page_number, 400).replace("\n", "<p>"),
        noise=generate_text(1000 + page_number, 20),
        terms=generate_text(77, 500),
    )
    return page, "\n".join([title, *lines])


def fit_wrapper(*pages: str) -> Pattern:
    wrapper, *patterns = (Pattern.of(parse_page(page)) for page in pages)
    for pattern in patterns:
        wrapper.absorb(pattern)
    return wrapper


def test_mismatches_become_optional_and_repeated_groups():
    wrapper = fit_wrapper(
        "<h1>a</h1><ul><li>b</ul><p>c<h2>d</h2><p>e",
        "<h1>f</h1><div class='note n1'>g</div><ul><li>h<li>i</ul><p>j",
    )
    assert (
        str(wrapper)
        == "<body>(<h1>(#text) <div.n.note>(#text)? <ul>(<li>(#text)+) (<h2>(#text)? <p>(#text)?)+)"
    )
    assert wrapper.match(parse_page("<h1>k</h1><ul><li>l<li>m<li>n</ul><h2>o</h2>"), {})
    assert not wrapper.match(parse_page("<ul><li>no title</ul><p>p"), {})


@given(
    st.lists(TAG_SOUP, min_size=1, max_size=4),
    st.lists(TAG_SOUP, min_size=1, max_size=4),
)
@settings(deadline=None, max_examples=300, database=None)
def test_wrapper_matches_all_training_pages_and_extraction_ignores_merge_order(
    left_pages, right_pages
):
    merged = fit_wrapper(*right_pages[::-1])
    merged.absorb(fit_wrapper(*left_pages))
    sequential = fit_wrapper(*left_pages, *right_pages)
    for page in map(parse_page, left_pages + right_pages):
        assert merged.match(page, {}) and sequential.match(page, {})
        assert extract_article_text(page, merged) == extract_article_text(
            page, sequential
        )


@given(st.lists(TAG_SOUP, min_size=1, max_size=4))
@settings(deadline=None, database=None)
def test_wrapper_round_trips_through_json(pages):
    wrapper = fit_wrapper(*pages)
    assert asdict(Pattern.from_json(wrapper.to_json())) == asdict(wrapper)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp; b&#x1F600;&nbsp;&lt;p&gt; &bogus; 1 < 2</p>",
            "a & b😀 <p> &bogus; 1 < 2",
        ),
        (
            "<P title='a>b'> un<b>bro</b>ken \n\t <a href=/x/>word</a>s<br>next<p>open",
            "unbroken words\nnext\nopen",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>x -->kept<script>cut",
            "kept",
        ),
        (
            "<p>a<span class='ad'>b<span>c</span>d</span> <button>e</button>f</p><p hidden>g</p></div></b>",
            "a f",
        ),
        ("<nav><a href=x>only a menu</a></nav>", ""),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "inline",
        "scripts",
        "hidden",
        "no article",
        "huge reference",
        "deep",
    ],
)
def test_strips_markup_and_preserves_text(page, text):
    assert extract_article_text(parse_page(page), None) == text


@pytest.mark.parametrize("depth", [57, 58, 70, 119, 125, 3000])
@pytest.mark.parametrize(
    "start", ["{}<article>", "<div><article>{}"], ids=["around", "inside"]
)
def test_deep_nesting_preserves_boilerplate_markers_and_end_tag_matching(start, depth):
    boilerplate = "<nav>menu</nav><div hidden>hidden</div><div class='comments'><div>first</div>second</div>"
    nested = (
        "<div class='promo'>" + "<div>offer" * depth + "</div>" * depth + "offer</div>"
    )
    page = f"{start.format('<div>' * depth)}<h1>Title</h1><p>one</p>{boilerplate}{nested}<p>two</p>"
    page += (
        "</div>" * depth * start.endswith("{}")
        + "<p>three</p></article><footer>imprint</footer>"
    )
    for wrapper in (None, Pattern.from_json(fit_wrapper(page, page).to_json())):
        assert (
            extract_article_text(parse_page(page), wrapper) == "Title\none\ntwo\nthree"
        )


def test_drops_hidden_text_in_deeply_nested_inline_elements():
    page = (
        "<p>"
        + "<span>" * 100
        + "one <span hidden>not <span>this</span> either</span>two"
    )
    assert extract_article_text(parse_page(page), None) == "one two"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_site_wrapper_separates_articles_from_longer_boilerplate(layout):
    pages, articles = zip(
        *(make_site_page(layout, page_number) for page_number in range(1, 41))
    )
    wrapper = fit_wrapper(*pages)
    assert (
        tuple(extract_article_text(parse_page(page), wrapper) for page in pages)
        == articles
    )


@pytest.mark.parametrize("layout", WHOLE_ARTICLES)
def test_preserves_article_lead_sections_tables_and_recurring_headings(layout):
    seeds = itertools.count()
    lengths = {"short": 6, "medium": 30, "long": 150}
    articles = [
        re.sub(
            r"{(\w+)}",
            lambda match: generate_text(next(seeds), lengths[match[1]], 150),
            WHOLE_ARTICLES[layout],
        )
        for _ in range(20)
    ]
    pages = [
        f"<div class='qx'>{article}</div><div class='qy'>{generate_text(next(seeds), 30)}</div>"
        for article in articles
    ]
    wrapper = fit_wrapper(*pages)
    for page, article in zip(pages, articles):
        assert (
            extract_article_text(parse_page(page), wrapper)
            == re.sub("(<[^>]*>)+", "\n", article).strip()
        )


def test_blocks_of_heavily_duplicated_articles_are_not_treated_as_ads():
    texts = [
        [
            generate_text(seed, 6),
            generate_text(10 + seed, 12),
            *generate_text(20 + seed, 400).split("\n"),
        ]
        for seed in range(3)
    ]
    pages = [
        f"<article><h1>{title}</h1><div id=qa>{block}</div><p>{'<p>'.join(rest)}"
        for title, block, *rest in texts
    ]
    wrapper = fit_wrapper(*pages * 10)
    assert [
        extract_article_text(parse_page(page), wrapper).split("\n") for page in pages
    ] == texts


def test_extracts_articles_from_all_site_layouts(spark, tmp_path):
    cases = [
        (f"https://{layout}.example/{n}", *make_site_page(layout, n))
        for layout in LAYOUTS
        for n in range(1, 25)
    ]
    cases += [("https://copies.example/", *make_site_page("semantic", 1))] * 4
    cases += [
        (None, *make_site_page("wrapped", 2)),
        ("https://table.example/null", None, ""),
        ("no url", "", ""),
    ]
    cases += [
        ("https://deep.example/", "<div>" * 500 + text, text) for text in ("one", "two")
    ]
    long_text = generate_text(0, 100_000)
    cases += [
        (
            "https://table.example/long",
            "<article><p>" + long_text.replace("\n", "<p>"),
            long_text,
        )
    ]
    rows = [(i // 2, url, page, "clash") for i, (url, page, _) in enumerate(cases)]
    expected = [
        (i // 2, url, text, len(text)) for i, (url, _, text) in enumerate(cases)
    ]
    assert collect_rows(
        page_articles(spark, write_corpus(tmp_path, rows, "pages", PAGE_SCHEMA))
    ) == sort_rows(expected)


def test_wrapper_covers_all_pages_when_every_page_of_a_host_is_noisy(spark):
    noisy_markup = [
        "".join(
            f"<div class='{word}'></div>" for word in generate_text(seed, 4000).split()
        )
        for seed in range(3)
    ]
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [
            (n, "//wild.example", f"{noise}<p>text {n}", None)
            for n, noise in enumerate(noisy_markup)
        ],
    )
    wrappers_df = infer_wrappers(pages_df)
    (row,) = wrappers_df.where("host = 'wild.example'").collect()
    assert Pattern.from_json(row.wrapper).pages == 3
    assert collect_rows(extract_articles(pages_df, wrappers_df), "text") == [
        ("text 0",),
        ("text 1",),
        ("text 2",),
    ]


def make_slug(number: int) -> str:
    return "on-" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


@pytest.mark.parametrize(
    "clutter", ["<div class='{0}'></div>", "<{0}></{0}>"], ids=["classes", "tags"]
)
def test_large_host_keeps_template_despite_unique_anchor_ids_and_a_noisy_page(
    spark, clutter
):
    rows = [(-1, "//other.example", "<p>alone", None), (-2, None, None, None)]
    expected = [(-1, "alone"), (-2, "")]
    for n in range(600):
        title, *lines = generate_text(n, 72).split("\n")
        sections = "".join(
            f"<h2 id='{make_slug(5 * n + i)}'>{line[:30]}.</h2><p>{line}</p>"
            for i, line in enumerate(lines)
        )
        page = f"<article id='{make_slug(n + 9000)}'><h1>{title}</h1>{sections}<div class='qa'>Tell a friend</div></article>"
        noise = (
            ""
            if n
            else "".join(clutter.format(make_slug(i)) for i in range(10_000, 16_000))
        )
        rows.append((n, f"//large.example/{n}", page + noise, None))
        expected.append(
            (n, "\n".join([title, *(f"{line[:30]}.\n{line}" for line in lines)]))
        )
    pages_df = make_df(spark, PAGE_SCHEMA, rows).repartition(3)
    wrappers_df = infer_wrappers(pages_df)
    assert collect_rows(
        extract_articles(pages_df, wrappers_df), "page_id", "text"
    ) == sort_rows(expected)
    (row,) = wrappers_df.where("host = 'large.example'").collect()
    assert row.names == '["qa"]' and ".on-" not in row.wrapper


def test_names_excluded_from_labels_still_classify_elements():
    page, article = make_site_page("blog", 1)
    assert (
        extract_article_text(
            parse_page(page, set()), Pattern.of(parse_page(page, {"qc"}))
        )
        == article
    )
    assert (
        extract_article_text(
            parse_page(page, set()), Pattern.of(parse_page(page, set()))
        )
        == article
    )


def make_boilerplate_page(site: str, page_number: int) -> tuple[str, str]:
    """Return a synthetic page containing a block with a non-semantic class name, and its expected article text."""
    ad_text = generate_text(3000 + page_number % 41, 12)
    unique_text = generate_text(4000 + page_number, 12)
    block, is_content = {
        "adverts": (ad_text, False),
        "recrawled": (generate_text(3000, 12), False),
        "notice": (
            (unique_text, True)
            if page_number < 40
            else (generate_text(3000, 12), False)
        ),
        "seldom": (unique_text, True) if page_number % 2 else (ad_text, False),
        "copied": (generate_text(4000 + max(page_number, 9), 12), True),
    }[site]
    title, *lines = generate_text(
        {"recrawled": page_number // 3, "copied": max(page_number, 9)}.get(
            site, page_number
        ),
        120,
    ).split("\n")
    cells = [str(page_number % 37), str(page_number % 5)]
    page = f"<article><h1>{title}</h1><div class='qa'>{block}</div><p>{'<p>'.join(lines)}<table><td>{'<td>'.join(cells)}"
    return page, "\n".join([title, *[block] * is_content, *lines, *cells])


@pytest.mark.parametrize("site", BOILERPLATE_SITES)
def test_each_block_text_is_classified_by_its_own_frequency(site):
    pages, articles = zip(
        *(make_boilerplate_page(site, page_number) for page_number in range(300))
    )
    wrapper = fit_wrapper(*pages)
    assert (
        tuple(extract_article_text(parse_page(page), wrapper) for page in pages)
        == articles
    )


def test_single_outlier_page_does_not_invalidate_template_literal():
    texts = [generate_text(seed, 60).split("\n") for seed in range(20)]
    pages = [
        f"<article><h1>{title}</h1><p>{'<p>'.join(rest)}<blockquote>"
        for title, *rest in texts
    ]
    pages = [
        page + ("Tell a friend" if i else "A quotation") for i, page in enumerate(pages)
    ]
    texts[0].append("A quotation")
    wrapper = fit_wrapper(*pages)
    assert [
        extract_article_text(parse_page(page), wrapper).split("\n") for page in pages
    ] == texts


def test_text_counts_aggregate_across_partitions_and_apply_to_a_later_crawl(spark):
    cases = [
        (n, f"//{site}.example/{n}", *make_boilerplate_page(site, n))
        for site in BOILERPLATE_SITES
        for n in range(302)
    ]
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(n, url, page, None) for n, url, page, _ in cases]
    ).repartition(3)
    first_crawl_df = pages_df.where("page_id < 300")
    later_crawl_df = pages_df.where("page_id >= 300")
    expected = [(n, url, text) for n, url, _, text in cases]
    assert collect_rows(extract_articles(first_crawl_df)) == sort_rows(
        [row for row in expected if row[0] < 300]
    )
    assert collect_rows(
        extract_articles(later_crawl_df, infer_wrappers(first_crawl_df))
    ) == sort_rows([row for row in expected if row[0] >= 300])


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    def extract_expected_text(page: str) -> str:
        article = page[page.index("<article>") : page.index("</article>")]
        fragments = (fragment.partition(">")[2] for fragment in article.split("<"))
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], extract_expected_text(page["html"])) for page in pages
    ]
    assert collect_rows(page_articles(spark, sample_dir), "page_id", "text") == sorted(
        expected
    )


def test_empty_input_returns_no_articles(spark, tmp_path):
    assert page_articles(
        spark, write_corpus(tmp_path, [], "pages", PAGE_SCHEMA)
    ).isEmpty()
