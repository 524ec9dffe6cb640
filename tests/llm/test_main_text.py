"""Tests for main-text extraction on synthetic pages and sample data."""

import html
import random
import re

from aidloom.llm import queries
from aidloom.llm.main_text import BlockRules, extract_main_text, classify_blocks
from tests.llm.corpus import sample, table
from tests.support import assert_rows, data_dir, physical_plan

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = " ".join(
    [
        "The river rose in the night, and by morning it had reached the steps of the old mill."
    ]
    * 3
)
MEDIUM_TEXT = "It is not yet known when the road to the coast will be open to traffic again this year."
RUSSIAN_TEXT = " ".join(
    ["Ночью река поднялась, и к утру вода дошла до ступеней старой мельницы."] * 3
)
FINNISH_TEXT = " ".join(
    ["Joki nousi yöllä, ja aamulla vesi ylsi vanhan myllyn portaille saakka."] * 3
)
LINKS_HTML = '<div><a href="/a">Home</a> <a href="/b">News</a></div>'
KEYWORDS_HTML = "<div>" + "cheap flights hotels insurance " * 10 + "</div>"

CASES = [
    (None, ""),
    ("", ""),
    (LINKS_HTML + KEYWORDS_HTML, ""),
    (MEDIUM_TEXT, MEDIUM_TEXT),
    (f"{LINKS_HTML}<h1>Gone</h1><p>Sold out.</p><div>Top</div>", "Gone Sold out."),
    (
        f"<div><p>{LONG_TEXT}</div>{LINKS_HTML}<article>Next</article>",
        f"{LONG_TEXT} Next",
    ),
    (
        f'<div>{MEDIUM_TEXT}</div><div id="content"><div>Price: 4 + 5 + 6 + 7 + 8</div></div>',
        "Price: 4 + 5 + 6 + 7 + 8",
    ),
    (
        f"<main><h1>Flood</h1><article>{LONG_TEXT}</article><div>{LONG_TEXT}</div></main>",
        f"Flood {LONG_TEXT}",
    ),
    # Without semantic markup, blocks are classified by their text metrics and neighboring blocks.
    (
        f"{LINKS_HTML}<div>Sign in</div>{LINKS_HTML}<h2>Flood</h2><div><p>{LONG_TEXT}<p>Why?<p>{LONG_TEXT}<p>The end.</div>"
        f"<div>Print this</div>{KEYWORDS_HTML}<div>{MEDIUM_TEXT}</div><div>© 2020 {LONG_TEXT}</div>",
        f"Flood {LONG_TEXT} Why? {LONG_TEXT} The end.",
    ),
    (
        f'<body class="with-sidebar"><header><h1>Site</h1></header><div id="cookie-notice">{LONG_TEXT}</div><form><main>'
        f'<article><header><h1>Title</h1>Share</header><p class="ad">Buy<p>One<div class="ads">{LONG_TEXT}</div><p>Two'
        f'{LINKS_HTML}<p>More</p>{LINKS_HTML}<form><label>Mail</label></form></article><section id="comments"><article>{LONG_TEXT}'
        f"</article></section><aside>{LONG_TEXT}</aside></main></form><div>{LONG_TEXT}</div><footer>{LONG_TEXT}</footer>",
        "Title One Two",
    ),
    (
        '<title>T</title><script>a="</p><p>no"</script><style>p{}</style><article><p>A&amp;B &lt;i&gt;\n\t<b>bo</b>ld'
        '<br>&#233;&#x1F600;<!-- <p>no --><span hidden>no</span><i style="display: none">no</i><![odd]> end',
        "A&B <i> bold é😀 end",
    ),
    (
        f"<h1>Site</h1>{LINKS_HTML}<div><h1>Flood</h1><p>{LONG_TEXT}</div>",
        f"Flood {LONG_TEXT}",
    ),
    (
        f"<h1>Site</h1><article><h1>Flood</h1><p>{LONG_TEXT}</article>",
        f"Flood {LONG_TEXT}",
    ),
    (
        f'<article><h1><a href="/">Flood</a></h1>{LINKS_HTML}<p>{MEDIUM_TEXT}</p>{KEYWORDS_HTML}</article>',
        f"Flood {MEDIUM_TEXT}",
    ),
    # Class names and IDs count as hints only when they are unambiguous and on block-level elements.
    (
        f'<article class="post tag-social-media comments-open"><p>{LONG_TEXT}</article>',
        LONG_TEXT,
    ),
    (
        f'<div class="content-sidebar-wrap"><article><p>{LONG_TEXT}</article><div class="sidebar">{LONG_TEXT}</div></div>',
        LONG_TEXT,
    ),
    (
        f'<article><p>{LONG_TEXT}<section id="related-work"><h2 id="social">Social</h2><p>{MEDIUM_TEXT}</section></article>',
        f"{LONG_TEXT} Social {MEDIUM_TEXT}",
    ),
    (
        '<article><p>At <span class="share">41 dollars</span> on Monday</article>',
        "At 41 dollars on Monday",
    ),
    (
        f"<article><header><h1>Flood</h1><p>{MEDIUM_TEXT}</header><p>{LONG_TEXT}</article>",
        f"Flood {MEDIUM_TEXT} {LONG_TEXT}",
    ),
    (
        f"<form>{LINKS_HTML}<div>{LONG_TEXT}</div><div>{MEDIUM_TEXT}</div></form>",
        f"{LONG_TEXT} {MEDIUM_TEXT}",
    ),
    (f"<div>{LONG_TEXT}</div><form><p>{MEDIUM_TEXT}</form>", LONG_TEXT),
    (
        f"{LINKS_HTML}<div>{RUSSIAN_TEXT}</div><div>{RUSSIAN_TEXT}</div><footer>{LONG_TEXT}</footer>",
        f"{RUSSIAN_TEXT} {RUSSIAN_TEXT}",
    ),
    (f"{LINKS_HTML}<div>{FINNISH_TEXT}</div>{KEYWORDS_HTML}", FINNISH_TEXT),
    (
        f"<div>{LONG_TEXT} It bears a © sign.</div><div>Text © 2020 by the mill</div>",
        f"{LONG_TEXT} It bears a © sign.",
    ),
    (
        f"<article><p>{LONG_TEXT}</p>{KEYWORDS_HTML}<p>Later.</article>",
        f"{LONG_TEXT} Later.",
    ),
    (
        f'<div>{LONG_TEXT}</div><ol class="comment-list"><li>{LONG_TEXT * 20}</ol>',
        LONG_TEXT,
    ),
    (f"<article>&#{'9' * 5000};</nav></div>", "�"),
    ("<article>" + "<div>" * 5000 + "<p>x" * 20_000, " ".join("x" * 20_000)),
]


def test_extracts_main_text_from_synthetic_pages(spark):
    rows = [(page_id, None, page) for page_id, (page, _) in enumerate(CASES)] + [
        (None, "u", LONG_TEXT)
    ] * 2
    result = extract_main_text(table(spark, rows, PAGES_SCHEMA))
    assert_rows(
        result,
        [(page_id, None, text) for page_id, (_, text) in enumerate(CASES)]
        + [(None, "u", LONG_TEXT)] * 2,
    )
    assert "Exchange" not in physical_plan(result)


def test_first_pass_labels_are_reported(spark):
    page = f"{LINKS_HTML}<div>{LONG_TEXT}</div><div>{MEDIUM_TEXT}</div>{KEYWORDS_HTML}<div>Top</div>"
    blocks = (
        classify_blocks(table(spark, [(1, None, page)], PAGES_SCHEMA)).first().blocks
    )
    actual = [(block.label, block.is_main) for block in blocks]
    assert actual == [
        ("bad", False),
        ("good", True),
        ("likely", True),
        ("bad", False),
        ("short", False),
    ]


def test_empty_table(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def reference_block_labels(blocks):
    """Return ``(label, is_main)`` per block under the default rules. Assumes English pages without notices."""

    def is_link_heavy(block):
        return block.link_density > (
            0.3 if block.zone != "content" else 1 if block.tag == "h1" else 0.6
        )

    content, unmarked = (
        [b for b in blocks if b.zone == zone and not is_link_heavy(b)]
        for zone in ("content", "unmarked")
    )
    has_title = "h1" in [b.tag for b in content]
    has_content_zone = has_title or sum(b.length for b in content) > 0.2 * sum(
        b.length for b in unmarked
    )
    outside_content = [
        b.zone == "unmarked" and has_content_zone and (has_title or b.tag != "h1")
        for b in blocks
    ]
    likely_boilerplate = [
        is_outside or b.zone == "furniture"
        for b, is_outside in zip(blocks, outside_content)
    ]

    def get_first_pass_label(block, is_likely_boilerplate, next_block):
        length = block.length / (20 if is_likely_boilerplate else 1)
        is_title = block.tag == "h1" and (
            block.zone == "content" or not (next_block and is_link_heavy(next_block))
        )
        if is_link_heavy(block) or block.zone == "comments":
            return "bad"
        if (is_title and not is_likely_boilerplate) or (
            length >= 200 and block.stop_density >= 0.2
        ):
            return "good"
        if length >= 70 and block.stop_density >= 0.1:
            return "likely"
        return "bad" if length >= 70 and block.tag == "div" else "short"

    def is_main_block(index, block):
        if labels[index] in ("good", "bad") or likely_boilerplate[index]:
            return labels[index] == "good"
        prev_index = max(i for i in decided_indices if i < index)
        next_index = min(i for i in decided_indices if i > index)
        neighbors = [i for i in (prev_index, next_index) if 0 <= i < len(blocks)]
        good_neighbors = [
            i
            for i in neighbors
            if labels[i] == "good" and (i == prev_index or blocks[i].tag != "h1")
        ]
        if block.zone == "content":
            n_bad = sum(
                labels[i] == "bad" and blocks[i].zone == "content" for i in neighbors
            )
            return labels[index] == "likely" or n_bad < 2
        if "good" not in labels:
            return labels[index] == "likely" or block.tag == "p"
        siblings = [
            blocks[i] for i in good_neighbors if blocks[i].parent == block.parent
        ]
        compatible_siblings = [
            sibling
            for sibling in siblings
            if block.tag != "div" or sibling.tag == "div"
        ]
        return (
            len(good_neighbors) >= (1 if labels[index] == "likely" else 2)
            or bool(compatible_siblings)
            or (block.tag == "h2" and next_index in good_neighbors)
        )

    labels = list(
        map(get_first_pass_label, blocks, likely_boilerplate, [*blocks[1:], None])
    )
    decided_indices = [
        -1,
        *(i for i, label in enumerate(labels) if label in ("good", "bad")),
        len(blocks),
    ]
    return [(labels[i], is_main_block(i, block)) for i, block in enumerate(blocks)]


def test_both_passes_match_reference_on_random_pages(spark):
    rng = random.Random(0)
    texts = [
        LONG_TEXT,
        LONG_TEXT * 18,
        MEDIUM_TEXT,
        "Top",
        "cheap flights " * 20,
        '<a href="/">Home page</a> of all',
    ]
    wrappers = ["div", "div", "div", "div", "article", "aside", 'div id="comments"']

    def make_section():
        wrapper = rng.choice(wrappers)
        tags = rng.choices(["p", "div", "h2", "h1"], [5, 5, 2, 1], k=rng.randint(1, 4))
        return f"<{wrapper}>{''.join(f'<{tag}>{rng.choice(texts)}</{tag}>' for tag in tags)}</{wrapper.split()[0]}>"

    pages = [
        (page_id, None, "".join(make_section() for _ in range(rng.randint(1, 4))))
        for page_id in range(400)
    ]
    for page in classify_blocks(table(spark, pages, PAGES_SCHEMA)).collect():
        assert [
            (block.label, block.is_main) for block in page.blocks
        ] == reference_block_labels(page.blocks)


def article(page):
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL).group(1)
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def exact_match_rate(spark, transform_html, rules=BlockRules(), scale="sf0.01"):
    pages = dict(sample("pages", "page_id", "html", scale=scale))
    result = extract_main_text(
        table(
            spark,
            [(page_id, None, transform_html(page)) for page_id, page in pages.items()],
            PAGES_SCHEMA,
        ),
        rules,
    )
    return sum(
        row.text == article(pages[row.page_id]) for row in result.collect()
    ) / len(pages)


def without_hints(page):
    return re.sub(r'(</?)(?:article|nav|footer|div class="\w+")>', r"\1div>", page)


def test_text_metrics_alone_extract_articles_but_markup_hints_alone_do_not(spark):
    assert exact_match_rate(spark, without_hints) >= 0.97
    hints_only_rules = BlockRules(
        0, 0, 0.0, 0.0, max_link_density=1.0, max_link_density_in_content=1.0
    )
    assert exact_match_rate(spark, str, hints_only_rules) == 0


def test_query_extracts_articles_from_sample_data(spark):
    expected = [
        (*key, article(page), len(article(page)))
        for *key, page in sample("pages", "page_id", "url", "html")
    ]
    assert_rows(queries.page_texts(spark, data_dir("sf0.01")), expected)
