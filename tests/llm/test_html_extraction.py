"""Tests for wrapper induction and main text extraction, using synthetic pages."""

import html
import random
import re
import time
from collections.abc import Sequence

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.articles import Site
from factorloom.llm.html_extraction import extract_main_text, infer_host_wrappers
from factorloom.llm.html_tokens import Node, parse_page
from factorloom.llm.jobs import page_texts
from factorloom.llm.wrappers import Group, Term, infer_wrapper
from tests.llm.support import collect_by_id, generate_text, with_clashing_columns
from tests.support import frame, to_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{menu}</nav><main><article>{article}
        <div class="ad">{advert}</div><section id="comments">{comments}</section></article></main>
        <aside><p>{aside}</p></aside><form><label>Your address</label></form>
        <footer>{footer}</footer>""",
    "named": """<div class="cookie-notice"><p>{aside}</p></div><div id="menu">{menu}</div>
        <div class="page has-sidebar"><div class="post">{article}</div>
        <div class="sponsored">{advert}</div>
        <div class="commentList">{comments}</div></div><div class="site-footer">{footer}</div>""",
    "nameless": """<div class="q1">{menu}</div>
        <div class="w"><p>We use biscuits to serve you.</p></div>
        <div class="e"><div class="r">{article}</div><div class="t">{comments}</div></div>
        <div class="y"><p>{aside}</p></div><div class="u">{advert}</div>
        <div class="i">{footer}</div>""",
    "table": """<table><tr><td>{menu}<td>{article}<td>{advert}</table><div>{comments}</div>
        <center>{footer}</center>""",
    "flat": "<div>{menu}</div>{article}<div>{advert}</div><div>{comments}</div><div>{footer}</div>",
    "comments_inside": "<article>{article}<section><h2>{advert}</h2>{comments}</section></article>",
    "listed_comments": """<div class="a">{article}</div>
        <div class="b"><ol><li><b>Ann</b><p>{aside} {aside}
        <li><b>Bo</b><p>{aside} {advert}</ol></div>""",
    "lead_and_rest": """<div class="a">{menu}</div><div class="b"><h1>{title}</h1>
        <div class="c">{lead}</div><div class="d">{rest}</div></div>
        <div class="e">{footer}</div>""",
    "lesser_headline": """<div id="a"><h1><a href="/">The Site</a></h1>{menu}</div>
        <div id="b"><h2>{title}</h2><div class="c">{lead}{rest}</div></div><div>{footer}</div>""",
    "line_breaks": "<table><tr><td>{menu}<td><h1>{title}</h1>{lines}<tr><td>{footer}</table>",
    "small_print": f"""<div class="a"><p>{generate_text("terms", 600)}</p></div>
        <div class="b">{{article}}</div><div class="c"><p>{{aside}}</p></div>""",
}

# Article content that resembles boilerplate, as (markup, expected text blocks).
BOILERPLATE_LOOKALIKES = {
    "anchored_sections": (
        '<div><h2><a href="#one">One</a></h2><p>{0}</div><div><h2><a href="/#2">Two</a></h2><p>{1}',
        "One|{0}|Two|{1}",
    ),
    "steps": (
        "<ol><li><b>Step 1</b><p>{0}</p></li><li><b>Step 2</b><p>{1}</p></li></ol>",
        "Step 1|{0}|Step 2|{1}",
    ),
    "boxed_steps": (
        "<div><b>Step 1</b><p>{0}</p></div><div><b>Why?</b><p>{1}</p></div>",
        "Step 1|{0}|Why?|{1}",
    ),
    "subjects": (
        '<section id="market-share"><p>{0}</section><section id="social-history"><p>{1}</section>',
        "{0}|{1}",
    ),
    "lead": ("<header><h2>{0}</h2><p>{1}</p></header>", "{0}|{1}"),
    "links": (
        "<ul><li><a href=/a>{0}</a><li><a href=/b>Source</a></ul><p>{1}",
        "{0}|Source|{1}",
    ),
    "closing_heading": ("<p>{0}<h2>{1}</h2>", "{0}|{1}"),
    "shared_headings": (
        "<h2>Ingredients</h2><p>{0}<table><tr><th>Amount<tr><td>{1}<tr><td>Total</table>",
        "Ingredients|{0}|Amount|{1}|Total",
    ),
}

# Content distinguishable from comments and footers only by being directly inside ``<article>``.
CONTENT_PLACEMENT_CASES = {
    "interview": (
        "<div><b>Ann:</b><p>{0}</div><div><b>Bo:</b><p>{1}</div>",
        "Ann:|{0}|Bo:|{1}",
    ),
    "facts": (
        "<div><div>Weight</div><div>{0}</div></div><div><div>Size</div><div>{1}</div></div>",
        "Weight|{0}|Size|{1}",
    ),
    "entries": (
        "<article><h2>Noon</h2><p>{0} {0}</article><article><header><h3>Dusk</header>{1}</article>",
        "Noon|{0} {0}|Dusk|{1}",
    ),
    "quotation": ("<blockquote><p>{0}<footer>{1}</footer></blockquote>", "{0}|{1}"),
}

COMMENT_THREADS = [
    "",
    "<div><div><b>Cy</b><p>I agree.</div><div><b>Di</b><p>I do not.</div></div>",
    "<section><article><h4>Too long</h4><p>I gave up.</article></section>",
    "<article><footer>Cy</footer><p>I agree.</article><footer>Filed under news</footer>",
]


def run_extraction(spark, pages: list[str | None], **options: int) -> list[str]:
    rows = [
        (page_id, f"https://site.example/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    return collect_by_id(
        extract_main_text(
            with_clashing_columns(frame(spark, rows, PAGES_SCHEMA)), **options
        ),
        "text",
    )


def extract_site_texts(html_pages: Sequence[str]) -> list[str]:
    pages = list(map(parse_page, html_pages))
    return list(map(Site(pages).main_text, pages))


def make_page_and_expected_text(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    title = random_text(3, 6)
    paragraphs = [random_text(5, 80) for _ in range(rng.randint(1, 6))]
    lead, *rest = (f"<p>{paragraph}</p>" for paragraph in paragraphs)
    body = LAYOUTS[layout].format(
        article=f"<h1>{title}</h1>{lead}{''.join(rest)}",
        title=title,
        lead=lead,
        rest="".join(rest),
        lines="<br> <br>".join(paragraphs),
        menu="<ul>"
        + "".join(f"<li><a href=/>{random_text(1, 3)}</a>" for _ in range(8))
        + "</ul>",
        comments="".join(
            f"<div><b>{random_text(1, 2)}</b><p>{random_text(5, 60)}</p></div>"
            for _ in range(rng.randrange(7))
        ),
        advert=random_text(5, 15),
        aside=random_text(10, 30),
        footer=f"&copy; {random_text(2, 4)}",
    )
    head = f"<head><title>{title}</title><style>p{{}}</style><script>'</p>'</script></head>"
    page = f"<!DOCTYPE html><html>{head}<body>{body}</body></html>"
    return page, "\n\n".join([title, *paragraphs])


def as_pattern(part: Term | Group) -> str:
    if isinstance(part, Group):
        body = "".join(map(as_pattern, part.terms))
    else:
        body = f"<{re.escape(part.label)}>{''.join(map(as_pattern, part.content))}</>"
    return f"(?:{body}){{{int(not part.optional)},{'' if part.repeated else 1}}}"


def as_tokens(node: Node) -> str:
    return f"<{node.label}>{''.join(map(as_tokens, node.children))}</>"


def test_mismatches_generalize_to_text_slots_optionals_and_repeats():
    pages = [
        "<h1>News</h1><dl><dt>a<dd>b</dl>",
        "<h1>News</h1><h2>Extra</h2><dl><dt>c<dd>d<dt>e<dd>f</dl>",
    ]
    assert str(infer_wrapper([parse_page(page) for page in pages])) == (
        "<body><h1>'News'</>(<h2>'Extra'</>)?<dl>(<dt>#text</><dd>#text</>)+</></>"
    )


FRAGMENTS = "<p>a</p> <h2>b</h2> <pre>c</pre> <ul> <li> </ul> <nav> </nav> d".split()


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12), min_size=1, max_size=5)
)
def test_inferred_wrapper_matches_every_input_page(fragments_per_page):
    pages = [parse_page("".join(fragments)) for fragments in fragments_per_page]
    wrapper = infer_wrapper(pages)
    assert all(
        re.fullmatch(as_pattern(wrapper), as_tokens(page.nodes[0])) for page in pages
    )
    assert sum(len(term.members) for term in wrapper.terms()) == sum(
        len(page.nodes) for page in pages
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(spark, layout):
    pages, texts = zip(
        *(make_page_and_expected_text(layout, seed) for seed in range(40))
    )
    assert run_extraction(spark, pages, group_pages=16) == list(texts)


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_single_page_is_extracted_using_markup_hints(spark, layout):
    page, text = make_page_and_expected_text(layout, 3)
    assert run_extraction(spark, [page]) == [text]


def test_removing_long_boilerplate_requires_page_alignment():
    pages, texts = zip(
        *(make_page_and_expected_text("small_print", seed) for seed in range(16))
    )
    assert extract_site_texts(pages) == list(texts) and extract_site_texts(
        pages[:2]
    ) == list(texts[:2])
    assert all(extract_site_texts([page]) != [text] for page, text in zip(pages, texts))


@pytest.mark.parametrize("n_pages", [1, 3, 64])
@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize("part", BOILERPLATE_LOOKALIKES)
def test_keeps_boilerplate_like_content_at_any_group_size(part, tag, n_pages):
    markup, blocks = BOILERPLATE_LOOKALIKES[part]
    template = (
        f"<nav><a href=/>Home</a></nav><{tag}><h1>{{2}}</h1><p>{{3}}{markup}</{tag}>"
    )
    slot_values = [
        [generate_text(f"{seed} {n}", 12) for n in range(4)] for seed in range(n_pages)
    ]
    expected = [
        f"{{2}}|{{3}}|{blocks}".format(*values).replace("|", "\n\n")
        for values in slot_values
    ]
    assert (
        extract_site_texts([template.format(*values) for values in slot_values])
        == expected
    )


@pytest.mark.parametrize("n_pages", [1, 3, 64])
@pytest.mark.parametrize(
    "thread", COMMENT_THREADS, ids=["none", "boxes", "section", "nested"]
)
@pytest.mark.parametrize("part", CONTENT_PLACEMENT_CASES)
def test_keeps_labelled_content_and_drops_trailing_comments(part, thread, n_pages):
    markup, blocks = CONTENT_PLACEMENT_CASES[part]
    template = f"<article><h1>{{2}}</h1><p>{{3}}{markup}{thread}</article>"
    slot_values = [
        [generate_text(f"{seed} {n}", 12) for n in range(4)] for seed in range(n_pages)
    ]
    expected = [
        f"{{2}}|{{3}}|{blocks}".format(*values).replace("|", "\n\n")
        for values in slot_values
    ]
    assert (
        extract_site_texts([template.format(*values) for values in slot_values])
        == expected
    )


@pytest.mark.parametrize(
    "body",
    [
        "<header><h1>The Site</h1></header><h1>Story</h1><article><p>lead<p>rest</article>",
        "<div><header><h1>Story</h1><p>lead</header><p>rest</div>",
        "<article><header><h1>Story</h1><div>lead</div></header><div><p>rest</div></article>",
        "<main><article><h1>Story</h1><p>lead<p>rest</article><div><p>a far longer text beside it",
    ],
)
def test_extracts_headline_and_lead_regardless_of_position(body):
    assert extract_site_texts([f"<title>Story | The Site</title>{body}"]) == [
        "Story\n\nlead\n\nrest"
    ]


def test_class_or_id_marks_boilerplate_unless_it_describes_content():
    content_attrs = [
        'id="cookie-recipes"',
        'class="market-share"',
        'class="has-comments"',
    ]
    boilerplate_attrs = [
        'class="ad-leaderboard"',
        'id="cookie-banner"',
        'class="shareButtons"',
        'id="ad7"',
    ]
    divs = "".join(
        f"<div {attr}><p>{attr}</div>" for attr in boilerplate_attrs + content_attrs
    )
    assert extract_site_texts([f"<article><p>text{divs}"]) == [
        "\n\n".join(["text", *content_attrs])
    ]


@pytest.mark.parametrize("layout", ["semantic", "nameless"])
def test_deep_nesting_does_not_change_extracted_text(layout):
    pages, texts = zip(
        *(make_page_and_expected_text(layout, seed) for seed in range(8))
    )
    pages = [page.replace("<body>", "<body>" + "<div>" * 5000) for page in pages]
    assert extract_site_texts(pages) == list(texts)
    assert str(infer_wrapper([parse_page(pages[0])])).count("<div") >= 5000


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<![ endif ]-->", ""),
        ("<![foo]>", ""),
        ("<![CDATA[ x < y ]]>", ""),
        ("<![image](x.png)", "<![image](x.png)"),
        pytest.param(f"&#{'9' * 5000};", "\ufffd", id="huge_number"),
        pytest.param(f"&#{'0' * 5000}233;", "é", id="leading_zeros"),
    ],
)
def test_preserves_text_around_malformed_markup(markup, text):
    pages = [f"<p>a{markup}b", f"<p>a{markup}b<p>c"]
    assert extract_site_texts(pages) == [f"a{text}b", f"a{text}b\n\nc"]


MARKUP_FUZZ_TOKENS = [
    *"<![ <! <? <!-- --> ]]> &# &#x & ; < > / = ' \" [ ] </ <a <h1> <div> </div> <li> <td>".split(),
    *"<article> </article> <header> <script> <title> <b> <p> href=/ CDATA[ if word".split(),
    *(" ", "\x00", "55296", "9" * 4400),
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP_FUZZ_TOKENS), max_size=25),
        min_size=1,
        max_size=3,
    )
)
def test_fuzzed_markup_never_raises(tokens_per_page):
    for text in extract_site_texts(["".join(tokens) for tokens in tokens_per_page]):
        assert text.encode().decode() == text.strip()


def test_decodes_entities_once_and_collapses_whitespace(spark):
    page = """<article><h1> A &amp;amp;\n B </h1>
        <p>un<b>bro</b>ken<br>line &#233;&lt;p&gt;<!-- no -->
        <p hidden>no<p>see <a href=/>this</a> too<ul><li>one<li>two</ul></article>"""
    assert run_extraction(spark, [page]) == [
        "A &amp; B\n\nunbroken line é<p>\n\nsee this too\n\none\n\ntwo"
    ]


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    page, text = make_page_and_expected_text("nameless", 1)
    assert set(run_extraction(spark, [page] * 8)) == {text}


def test_edge_case_pages_return_full_or_empty_text(spark):
    long_text = generate_text(0, 200_000)
    expected = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "<script>open": "",
        "</p></div>plain": "plain",
    }
    expected |= {
        "<div>" * 5000 + "deep": "deep",
        f"<p>{long_text}": long_text,
        "<p>a<![if x]><![b": "a",
    }
    rows = [(page_id, f"x://{page_id}", page) for page_id, page in enumerate(expected)]
    assert collect_by_id(
        extract_main_text(frame(spark, rows, PAGES_SCHEMA)), "text"
    ) == list(expected.values())


def test_many_siblings_and_unmatched_tags_take_linear_time():
    class_names = (generate_text(seed, 8).replace(" ", "") for seed in range(40_000))
    divs = "".join(
        f'<div class="{name}"><b>x</b><p>y</p></div>' for name in class_names
    )
    start_time = time.process_time()
    page = parse_page(f"<article>{divs}</article><svg>{'<g></x>' * 100_000}")
    assert len(Site([page]).main_text(page).split()) == 80_000
    assert time.process_time() - start_time < 40


def test_extracts_every_distinct_row_regardless_of_id_and_url(spark):
    pages = frame(
        spark,
        [(None, None, "<p>a"), *[(1, "", "<p>b"), (1, "", "<p>c")] * 2],
        PAGES_SCHEMA,
    )
    assert to_sorted_tuples(extract_main_text(pages)) == [
        (None, None, "a"),
        (1, "", "b"),
        (1, "", "c"),
    ]
    assert run_extraction(spark, []) == []


def test_large_host_is_split_into_bounded_groups(spark):
    rows = [(page_id, f"x://hot/{page_id}", f"<p>{page_id}") for page_id in range(600)]
    rows += [(0, "x://hot/0", "<p>0")] * 300
    sizes = [
        group.n_pages
        for group in infer_host_wrappers(frame(spark, rows, PAGES_SCHEMA), 30).collect()
    ]
    assert sum(sizes) == 600 and max(sizes) <= 60


def test_long_pages_are_grouped_by_byte_size_without_truncation(spark):
    texts = [generate_text(seed, 2000) for seed in range(24)]
    pages = [f"<p>{text}" for text in texts]
    group_bytes = 3 * len(pages[0])
    pages_df = frame(
        spark,
        [(n, f"x://long/{n}", page) for n, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    sizes = [
        group.n_pages
        for group in infer_host_wrappers(pages_df, group_bytes=group_bytes).collect()
    ]
    assert sum(sizes) == 24 and max(sizes) <= 8
    assert run_extraction(spark, pages, group_bytes=group_bytes) == texts


def test_extracts_article_blocks_from_sample_pages(spark, corpus):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    expected = [
        (text, len(text))
        for text in map(extract_article_text, collect_by_id(corpus.pages(), "html"))
    ]
    assert (
        collect_by_id(page_texts(spark, corpus.folder), "text", "n_chars") == expected
    )
