"""Test main-text extraction on synthetic sites with known article text."""

import random

import pytest

from ordermill.llm.extraction import extract_main_text
from ordermill.llm.wrappers import extract_main_texts
from tests.llm.support import PAGES_SCHEMA, random_text, table, normalize_rows

LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><style>p {{}}</style></head>
        <body><header><h1>{motto}</h1></header><nav>{links}</nav><div class="ad">{noise}</div>
        <main><article><header><h1>{title}</h1></header>{body}<aside>{noise}</aside></article>
        <section id="comments">{comments}</section></main><footer>{noise}</footer>""",
    "named": """<div class="page has-sidebar"><div id="topMenu">{links}</div>
        <div class="cookie-bar">{legal}</div><div class="post"><h1>{title}</h1>{first}
        <div class="sponsored">{noise}</div>{rest}<form><p>{noise}</p></form></div>
        <div class="sidebar"><p>{noise}</p></div></div>""",
    "unnamed": """<div class="x"><div class="qa">{links}</div><div class="qb">{legal}</div>
        <div class="qc"><h1>{title}</h1><div class="qd">{first}<div class="qe">{motto}</div>{rest}
        <ul>{links}</ul></div></div><div class="qf">{comments}</div>
        <div class="qg">{noise}</div>""",
    "bare": """<div>{links}</div><div>{legal}</div><div><h2>{title}</h2>{body}<p>{motto}</p></div>
        <div>{noise}</div>""",
    "table": """<form><table><tr><td colspan=2>{legal}<tr><td>{links}<td><h1>{title}</h1>{body}
        <tr><td>{noise}</table></form>""",
    "lively": """<div class="header">{noise}</div><div class="u"><h2>{title}</h2>{body}</div>
        <div class="v">{comments}{comments}{comments}{comments}</div>""",
    "lead": """<div class="w"><div class="post-header"><h1>{title}</h1><p>{noise}</p></div>
        <div class="lead">{first}</div><div class="text">{rest}</div></div><p>{legal}</p>""",
    "line breaks": """<div class="k"><p>{legal}</p></div>
        <div class="m"><h2 class="title">{title}</h2><div class="n">{lines}</div></div>""",
    "divisions": """<div>{links}</div><div><h1>{title}</h1>{divisions}</div><div>{noise}</div>""",
    "sections": """<div id="top">{links}</div><div id="story"><h1>{title}</h1>
        <section class="part">{first}</section><section class="part">{rest}</section></div>
        <div id="end">{legal}</div>""",
    "labelled thread": """<article><h1>{title}</h1>{body}
        <section><h3>Comments</h3>{comments}</section></article>""",
    "closing thread": """<div><h1>{title}</h1>{body}<h3>Replies (3)</h3>{comments}
        <div>{noise}</div></div>""",
    "signed thread": """<div class="a"><h1>{title}</h1>{body}
        <div class="z"><h3>{noise}</h3>{thread}</div></div>""",
    "long thread": """<div class="a"><h1>{title}</h1>{body}<div class="z">"""
    + "{thread}" * 60,
    "teasers": """<div class="col"><h1>{title}</h1>{body}</div>
        <div class="col"><p>{noise}</p>{teasers}</div>""",
    "generated names": """<div class="c1">{links}</div><div class="c2">{noise}</div>
        <h1>{title}</h1><div class="c3">{body}</div><div class="c4">{thread}</div>""",
    "modifiers": """<div class="post has-comments tag-social"><h2>{title}</h2>{body}</div>
        <div class="comments">{legal}{comments}</div>""",
    "framed": """<div class="widget"><div class="post"><h3>{title}</h3>{body}</div></div>
        <div class="widget">{noise}</div><footer>{legal}</footer>""",
    "glued names": """<div><h1>{title}</h1>{first}<div class="adbox">{noise}</div>{rest}
        <div id="commentlist"><p>{noise}</p></div></div>""",
    "labelled advert": """<div><h1>{title}</h1>{first}
        <div><small>Advertisement</small><p>{noise}</p></div>{rest}</div>""",
}
# Article sections that repeat a short block and a long block, resembling comments and teasers.
REPEATED_PARTS = {
    "anchors": '<section><h2><a href="#part{0}">{1}</a></h2><p>{2}</p></section>',
    "titles": '<div class="s"><div class="title">{1}</div><p>{2}</p></div>',
    "headings": '<div class="part part-{0}"><h2>{1}</h2><div>{2}</div></div>',
    "numbers": '<div class="part{0}"><h2>{1}</h2><p>{2}</p></div>',
    "paragraphs": '<div class="s"><p class="t">{1}</p><p class="t">{2}</p></div>',
    "definitions": "<div><dt>{1}<dd>{2}</div>",
    "quotes": "<blockquote><div>{1}</div><p>{2}</blockquote>",
}
COMMENT_TEMPLATE = '<div class="e"><div class="f">{}</div><p>{}</p></div>'
TEASER_TEMPLATE = '<div class="t"><h4><a href="/">{}</a></h4><p>{}</p></div>'


def entries(rng, template, count):
    return "".join(
        template.format(random_text(rng, 2), random_text(rng, 30)) for _ in range(count)
    )


def make_site_pages(layout, num_pages, seed=0):
    """Yield (HTML, expected article text) pairs for pages with the given layout."""
    rng = random.Random(seed)
    boilerplate = {"motto": random_text(rng, 8), "legal": random_text(rng, 150)}
    for _ in range(num_pages):
        title = random_text(rng, 5)
        texts = [
            random_text(rng, rng.randint(10, 90)) for _ in range(rng.randint(2, 8))
        ]
        paragraphs = [f"<p>{text}</p>" for text in texts]
        html = LAYOUTS[layout].format(
            title=title,
            body="\n".join(paragraphs),
            lines="<br><br>".join(texts),
            divisions="".join(f"<div>{text}</div>" for text in texts),
            first=paragraphs[0],
            rest="".join(paragraphs[1:]),
            links="".join(
                f'<li><a href="/">{random_text(rng, 3)}</a>'
                for _ in range(rng.randint(3, 7))
            ),
            comments="".join(
                f"<div><p>{random_text(rng, 30)}</div>"
                for _ in range(rng.randint(0, 9))
            ),
            thread=entries(rng, COMMENT_TEMPLATE, rng.randint(0, 6)),
            teasers=entries(rng, TEASER_TEMPLATE, 4),
            noise=random_text(rng, 15),
            **boilerplate,
        )
        yield html, " ".join([title, *texts])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_every_layout(layout):
    pages, expected = zip(*make_site_pages(layout, 20))
    assert extract_main_texts(pages) == list(expected)


@pytest.mark.parametrize("form", REPEATED_PARTS.values(), ids=REPEATED_PARTS)
def test_repeated_article_sections_are_not_treated_as_comments(form):
    rng = random.Random(3)
    lead = random_text(rng, 50)
    sections = [
        (random_text(rng, 3), random_text(rng, num_words))
        for num_words in (20, 300, 40)
    ]
    body = "".join(form.format(i, *section) for i, section in enumerate(sections))
    actual = extract_main_texts([f"<div><h1>Title</h1><p>{lead}</p>{body}</div>"])
    assert actual == [" ".join(["Title", lead, *map(" ".join, sections)])]


def test_keeps_comments_when_site_has_no_other_content():
    posts = COMMENT_TEMPLATE.format("first", "a question") + COMMENT_TEMPLATE.format(
        "second", "an answer"
    )
    assert extract_main_texts([f"<h1>Topic</h1>{posts}"]) == [
        "Topic first a question second an answer"
    ]


def test_malformed_html_yields_only_source_words_in_order():
    rng = random.Random(4)
    tags = "a article b div form h1 h3 header li main nav p section table td ul".split()
    attributes = [
        "",
        'class="c1"',
        'class="widget post"',
        'href="#x"',
        'href="/"',
        "href",
        'id="7"',
    ]

    def make_fragment(position):
        tag = rng.choice(tags)
        return rng.choice(
            [
                f"<{tag} {rng.choice(attributes)}>",
                f"</{tag}>",
                f" {position} ",
                " Comments ",
            ]
        )

    for _ in range(100):
        for text in extract_main_texts(
            ["".join(map(make_fragment, range(150))) for _ in range(3)]
        ):
            positions = [int(word) for word in text.split() if word != "Comments"]
            assert positions == sorted(set(positions))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>un<b>bro</b>ken &amp; &#x41;&eacute;&lt;p&gt;\n\t a<br>b",
            "unbroken & Aé<p> a b",
        ),
        ("<article><p><b>one<p>two</i></span><ul><li>3<li>4</article>", "one two 3 4"),
        (
            '<p>a<script>x="</p>"</script>b<!-- c --><span hidden>d</span>e<![bad]></p>',
            "abe",
        ),
        (
            '<p>a <span class="ad">b <span>c</span> d</span> e <a href="/">f</a></p>',
            "a e f",
        ),
        ("<div>" * 5_000 + "deep<p>down", "deep down"),
        ("1 < 2 and plain text", "1 < 2 and plain text"),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", "A\ufffd"),
        ("<p>cut short" + "<a " * 100_000, "cut short"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=[
        "inline",
        "unclosed",
        "invisible",
        "advert",
        "deep",
        "plain",
        "digits",
        "cut",
        "nothing",
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_main_texts([html]) == [text]


def test_aligns_pages_with_many_similar_elements_in_linear_time():
    def make_grid(cell):
        for _ in range(3):
            cell = f"<div>{cell}</div>" * 20
        return cell

    assert extract_main_texts([make_grid("x"), make_grid("y")]) == [
        " ".join(cell * 8_000) for cell in "xy"
    ]


def test_duplicate_pages_and_shared_paragraphs_are_not_boilerplate():
    (html, text), (other_html, other_text) = make_site_pages("semantic", 2)
    assert extract_main_texts([html] * 12 + [other_html]) == [text] * 12 + [other_text]
    extended_html = html.replace("<aside>", "<p>more</p><aside>")
    assert extract_main_texts([html, extended_html]) == [text, f"{text} more"]


def test_uses_site_template_to_extract_short_article_next_to_long_ad():
    render_page = '<div class="k">{}</div><div class="m"><p>{}</p></div>'.format
    rng = random.Random(16)
    pages = [render_page(random_text(rng, 20), random_text(rng, 200)) for _ in range(5)]
    assert (
        extract_main_texts([*pages, render_page(random_text(rng, 20), "brief")])[-1]
        == "brief"
    )


def test_handles_skewed_hosts_and_edge_case_rows(spark):
    rows = [(None, "http://a.example/", "<p>x", "x"), (1, None, "<p>🙂é", "🙂é")]
    rows += [(2, "?", None, ""), *[(3, "http://b.example", "", "")] * 2]
    rows.append(
        (4, "http://c.example", "<p>long</p><hr>" * 50_000, " ".join(["long"] * 50_000))
    )
    for layout, num_pages in (("unnamed", 400), ("bare", 9), ("semantic", 1)):
        for html, text in make_site_pages(layout, num_pages):
            rows.append(
                (len(rows), f"https://{layout}.example/{len(rows)}", html, text)
            )
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, [row[:3] for row in rows]))
    assert normalize_rows(result_df) == normalize_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )


def find_mismatched_pages(spark, pages):
    """Run extraction on one host's (HTML, expected text) pairs and return mismatched indices."""
    rows = [
        (page_id, f"https://a.example/{page_id}", html)
        for page_id, (html, _) in enumerate(pages)
    ]
    result_rows = extract_main_text(table(spark, PAGES_SCHEMA, rows)).collect()
    text_by_id = {row.page_id: row.text for row in result_rows}
    return [
        page_id
        for page_id, (_, expected) in enumerate(pages)
        if text_by_id[page_id] != expected
    ]


def make_article_page(rng, suffix_html="", expected_suffix=None):
    """Return an article with a unique CSS class, ending in ``suffix_html``, and its expected text."""
    title = random_text(rng, 5)
    body = random_text(rng, 40)
    html = f'<article class="v{rng.random()} post"><h1>{title}</h1><p>{body}</p>{suffix_html}</article>'
    return html, " ".join(filter(None, [title, body, expected_suffix]))


@pytest.mark.parametrize(("size", "step"), [(4_000, 20), (2_000, 1_000)])
def test_removes_infrequent_boilerplate_on_large_host(spark, size, step):
    rng = random.Random(5)
    notice = '<div class="qe">a constant notice</div>'
    pages = [make_article_page(rng, notice * (i % step == 0)) for i in range(size)]
    assert find_mismatched_pages(spark, pages) == []


def test_keeps_duplicate_pages_and_frequent_variable_slot_text_on_large_host(spark):
    rng = random.Random(6)
    pages = [make_article_page(rng) for _ in range(400)]
    pages += [
        make_article_page(rng, '<div class="qe">one story</div>', "one story")
    ] * 30
    pages += [
        make_article_page(rng, f'<div class="qf">{text}</div>', text)
        for text in ["yes", "no"] * 20
    ]
    assert find_mismatched_pages(spark, pages) == []


@pytest.mark.parametrize(
    "lengths", [(10, 60, 200), (200, 60, 10), (10, 10, 5_000, 4_000)]
)
def test_removes_boilerplate_after_any_number_of_paragraphs(lengths):
    rng, pages = random.Random(7), []
    for length in lengths:
        texts = [random_text(rng, 8) for _ in range(length)]
        body = "".join(f'<p class="t">{text}</p>' for text in texts)
        pages.append(
            make_article_page(
                rng, f'{body}<div class="qe">a constant notice</div>', " ".join(texts)
            )
        )
    html_pages, expected = zip(*pages)
    assert extract_main_texts(html_pages) == list(expected)


def test_removes_boilerplate_among_many_similar_elements():
    rng, pages = random.Random(8), []
    for length in (38, 2):
        texts = [random_text(rng, 8) for _ in range(length)]
        body = "".join(f'<div class="s"><p>{text}</p></div>' for text in texts)
        notice = (
            f'<div class="s"><div class="qe v{length}">a constant notice</div></div>'
        )
        pages.append(make_article_page(rng, body + notice, " ".join(texts)))
    html_pages, expected = zip(*pages)
    assert extract_main_texts(html_pages) == list(expected)


def test_removes_boilerplate_blocks_in_either_order():
    rng = random.Random(9)
    block_a = '<div class="qe">one</div>'
    block_b = '<div class="qf">other</div>'
    html_pages, expected = zip(
        make_article_page(rng, block_a + block_b),
        make_article_page(rng, block_b + block_a),
    )
    assert extract_main_texts(html_pages) == list(expected)


def test_empty_table(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).isEmpty()
