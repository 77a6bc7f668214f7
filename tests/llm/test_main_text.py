import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hostsieve.llm.main_text import STOP_WORDS, extract_main_text, extract_page_text
from hostsieve.llm.page_blocks import split_blocks
from tests.compare import assert_rows_equal, get_data_dir
from tests.helpers import frame
from tests.llm.brute_force import two_passes
from tests.llm.corpus import generate_prose, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
ONE, TWO, OTHER = (generate_prose(random.Random(seed), 60) for seed in range(3))
MENU = "<ul>" + '<li><a href="/">Home page</a>' * 4 + "</ul>"
SPAM_KEYWORDS = "cheap watches loans casino " * 10
COMMENTS = f'<section id="comments"><h2>Comments</h2><p>{OTHER}</p></section>'
TAGS = "div p h1 h2 article main header nav li b span body".split()
TAG_SOUP = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    ONE,
    "Name",
    "Comments",
]
TAG_SOUP += ["<a href=x>", "</a>", "<br>", "<div class=post>", "<div class=ad>"]
# Synthetic sentences in languages that have no stop word list.
UNSUPPORTED_LANGUAGE_TEXTS = {
    "ru": "Утром мы вышли из дома и пошли к реке, где на берегу уже стояли лодки рыбаков. "
    * 3,
    "zh": "早上我们离开家走到河边，渔民的船已经停在岸上，大家都在等太阳升起来。" * 7,
    "pl": "Rano wyszliśmy z domu i poszliśmy nad rzekę, gdzie na brzegu stały już łodzie. "
    * 3,
    "ta": "காலையில் நாங்கள் வீட்டிலிருந்து புறப்பட்டு ஆற்றங்கரைக்குச் சென்றோம். " * 4,
}


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        pytest.param(
            f"<div>Sign in</div>{MENU}<div><h2>Title</h2><p>{ONE}<p>Yes.<p>{TWO}<p>End.</div>"
            f"<div>Print</div>{MENU}<div>{SPAM_KEYWORDS}</div><div>All rights reserved</div>",
            ["Title", ONE, "Yes.", TWO, "End."],
            id="short blocks follow their neighbours where no markup helps",
        ),
        pytest.param(
            f"{MENU}<div><h1>Title</h1><p>{ONE[:150]}.</p></div>{MENU}",
            ["Title", ONE[:150] + "."],
            id="a brief page keeps its only prose",
        ),
        pytest.param(
            f'<header><h1>Site</h1></header><div id="cookieNotice">{OTHER}</div><main><article>'
            f'<header><h1><a href="/x">Title</a></h1></header><p>{ONE}</p><div class="ad">{OTHER}'
            f"</div><p>So.</p><p>{SPAM_KEYWORDS}</p><h3>More</h3>{MENU}</article><aside>{OTHER}</aside>"
            f'<section class="comments"><article>{OTHER}</article></section></main>'
            f"<form><p>{OTHER}</form><footer>{OTHER}</footer>",
            ["Title", ONE, "So.", SPAM_KEYWORDS.strip()],
            id="furniture goes however much it reads like prose",
        ),
        pytest.param(
            f'<body class="sidebar"><form><div class="with-sidebar"><h1>Title</h1><p>{ONE}<p>{TWO}'
            f'<p class="promo">Buy now<p>End.<div class="sidebar">{OTHER}</div></div></form>',
            ["Title", ONE, TWO, "End."],
            id="a wrapper is not furniture for its name",
        ),
        pytest.param(
            f"<div><p>{OTHER}</div><div><h1>Title</h1><p>{ONE}<p>{TWO}<ul><li>Item</ul></div>"
            f"<div><p>{TWO}<p>{ONE}</div><div><div><b>Reader</b><p>{OTHER}</div></div>",
            ["Title", ONE, TWO, "Item", TWO, ONE],
            id="unnamed notices and comments stand apart from the title's paragraphs",
        ),
        pytest.param(
            f"<div><p>{ONE}</p><p>{TWO}</p></div>{MENU}<article>A teaser</article>",
            [ONE, TWO],
            id="a teaser is not the article",
        ),
        pytest.param(
            '<title>x</title><script>a="</p>"</script><style>p{}</style><article><p>a&amp;b &#233;'
            "&#x4e2d;&nbsp;\n\t<b>c</b>d<br>e<br> <br>f &lt;p&gt;"
            "<!-- <p>x --><i hidden>x</i><p>1 < 2",
            ["a&b é中 cd e", "f <p>", "1 < 2"],
            id="references, white space and hidden text",
        ),
        pytest.param(
            f"{MENU}<main><h1>Title</h1><p>{ONE}</p><section><h2>First</h2><p>{TWO}</p></section>"
            f"<section><p>Thank you.</p></section>{COMMENTS}</main><div>{OTHER}</div>",
            ["Title", ONE, "First", TWO, "Thank you."],
            id="sections of one paragraph",
        ),
        pytest.param(
            f"{MENU}<div><h1>Title</h1><p>{ONE}</p><div><p>{TWO}</p></div></div>"
            f"<div><p>{ONE[:120]}.</p></div>{MENU}<div><p>{OTHER}</p></div>",
            ["Title", ONE, TWO, ONE[:120] + "."],
            id="last paragraphs in containers of their own",
        ),
        pytest.param(
            f'<article><h1>Title</h1><section id="side-effects"><h2>Side effects</h2><p>{ONE}'
            f'</section><div class="related-work"><p>{TWO}</div><section id="navigation"><p>Stars.'
            f'</section><div class="related-posts"><p>{OTHER}</div>{COMMENTS}</article>',
            ["Title", "Side effects", ONE, TWO, "Stars."],
            id="sections named after their subjects",
        ),
        pytest.param(
            f'{MENU}<article class="post tag-social-media has-comments"><h2>Title</h2><p>{ONE}</p>'
            f"</article>{COMMENTS * 3}",
            ["Title", ONE],
            id="an article filed under a furniture word",
        ),
        pytest.param(
            f'{MENU}<div class="widget"><h3>Title</h3><p>{ONE}<p>{TWO}</div>'
            f'<div class="widget"><h3>About</h3><p>{OTHER}</div>',
            ["Title", ONE, TWO],
            id="a wrapper around a lesser title",
        ),
        pytest.param(
            f'{MENU}<h1>Title</h1><div class="entry"><p>{ONE}</div><p>{TWO}</p>'
            f'<div class="entry"><p>{ONE}</div><p>{OTHER}</p>',
            ["Title", ONE, TWO, ONE],
            id="the second pass restores what lies between two marked parts",
        ),
        pytest.param(
            f'<div><h1 class="post-title">Title</h1><p class="post-lead">{ONE}</div>{MENU}'
            f"<div><p>{TWO}<p>{ONE}</div>",
            ["Title", ONE, TWO, ONE],
            id="an article that goes on after its table of contents",
        ),
        pytest.param(
            f"<div><p>{ONE}</p><section><h2>Part</h2><p>{TWO}</section></div>",
            [ONE, "Part", TWO],
            id="text before the first heading",
        ),
        pytest.param(
            f"{MENU}<div>Sign in</div><div><h2>Title</h2><p>One line<p>And another</div>{MENU}",
            ["Title", "One line", "And another"],
            id="nothing but short paragraphs",
        ),
        pytest.param(
            f"<article><h1>Title</h1><p>{ONE}<p>See <a href=/x>the whole report</a>.<p>{TWO}"
            f"<article><p>{OTHER}</article></article><article><p>{OTHER[:99]}</article>",
            ["Title", ONE, "See the whole report.", TWO],
            id="a linked sentence stays, but other articles are teasers and comments",
        ),
        pytest.param(
            f"<div><h1>Title</h1><section><h2>Comments</h2><p>{ONE}</section><h2>Names</h2>"
            f"<p>{TWO}</div><div><h3>2 comments</h3><p>{OTHER}<p>{OTHER}</div>",
            ["Title", "Comments", ONE, "Names", TWO],
            id="only a closing heading announces comments",
        ),
        pytest.param(
            f"<div><h1>Site</h1></div>{MENU}<article><p>{ONE}</article>",
            [ONE],
            id="the name of the site is no title",
        ),
        pytest.param(
            f'<div class="sidebar-right"><p>{ONE}<p>{TWO}<div class="sidebar">{OTHER}</div></div>',
            [ONE, TWO],
            id="a wrapper on a page without headings",
        ),
        pytest.param(
            f"<p>{ONE}</p>{COMMENTS * 3}", [ONE], id="comments longer than the text"
        ),
    ],
)
def test_extracts_expected_content_blocks(html, blocks):
    assert extract_page_text(html).split("\n") == blocks


@pytest.mark.parametrize(
    "paragraph", UNSUPPORTED_LANGUAGE_TEXTS.values(), ids=UNSUPPORTED_LANGUAGE_TEXTS
)
def test_extracts_text_in_languages_without_stop_word_list(paragraph):
    blocks = [paragraph.strip(), f"{paragraph[:9]}.", paragraph.strip()]
    html = f"{MENU}<p>{'<p>'.join(blocks)}{MENU}<footer>{OTHER}</footer>"
    assert extract_page_text(html).split("\n") == blocks


def test_short_words_distinguish_prose_from_keyword_spam_without_stop_word_list():
    keywords = "дешёвые часы кредиты казино " * 10
    assert (
        extract_page_text(f"<p>{UNSUPPORTED_LANGUAGE_TEXTS['ru']}<p>{keywords}")
        == UNSUPPORTED_LANGUAGE_TEXTS["ru"].strip()
    )


def make_sample_pages(tag_pattern: str) -> list[tuple[str, str]]:
    """Pair each sample page with a copy that drops class names and turns matching tags into `div`."""
    pages = pq.read_table(f"{get_data_dir('sf0.01')}/pages.parquet")["html"].to_pylist()
    classless_pages = (re.sub(r' class="[^"]*"', "", page) for page in pages)
    return list(
        zip(
            pages,
            (
                re.sub(f"<(/?)(?:{tag_pattern})>", r"<\1div>", p)
                for p in classless_pages
            ),
        )
    )


def test_falls_back_to_two_pass_classification_without_semantic_markup():
    n_matched_chars = n_expected_chars = 0
    for page, stripped_page in make_sample_pages("nav|article|footer|h1"):
        assert extract_page_text(stripped_page) == two_passes(stripped_page, STOP_WORDS)
        actual, expected = (
            set(extract_page_text(html).split("\n")) for html in (stripped_page, page)
        )
        n_matched_chars += sum(map(len, actual & expected))
        n_expected_chars += sum(map(len, expected))
    assert n_matched_chars > 0.95 * n_expected_chars


def test_title_markup_alone_extracts_most_articles_exactly():
    pages = make_sample_pages("nav|article|footer")
    assert sum(
        extract_page_text(page) == extract_page_text(stripped_page)
        for page, stripped_page in pages
    ) > 0.95 * len(pages)


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TAG_SOUP), max_size=40))
def test_tag_soup_output_is_subsequence_of_input_blocks(fragments):
    blocks = iter(block.text for block in split_blocks("".join(fragments)))
    assert all(
        line in blocks for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div><b>" * 20_000 + ONE + "</i></span>" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", MENU),
        (4, "u", "<![x <p <a href='"),
    ]
    rows += [
        (None, "u", nested_html),
        (5, "u", f"<p>{ONE}" * 3000),
        (6, "u", ONE),
        (6, "u", ONE),
    ]
    expected_texts = ["", "", "", "", ONE, "\n".join([ONE] * 3000), ONE, ONE]
    result = extract_main_text(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows)).selectExpr(
            "*", "1 AS text"
        )
    )
    assert_rows_equal(
        result, [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    )


def test_empty_input(spark):
    assert_rows_equal(extract_main_text(frame(spark, PAGES_SCHEMA, [])), [])
