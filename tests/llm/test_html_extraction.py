"""Tests for main text extraction on synthetic pages, with and without semantic markup."""

import pytest

from fitloom.execution import create_small_dataframe
from fitloom.llm.dom import parse_page
from fitloom.llm.html_extraction import extract_main_text
from fitloom.llm.tree_matching import (
    Shape,
    align_page,
    get_page_shape,
    make_tree_matcher,
)
from tests.llm.support import collect_sorted, prose


def extract_aligned_blocks(page: str, pivot: str = "") -> list[tuple[int, str]]:
    return align_page(
        parse_page(page), get_page_shape(parse_page(pivot)), make_tree_matcher()
    )[0]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a\n<b>b</b>c<br>d&nbsp;&amp;lt; &#233;<p>1 < 2</P>",
            ["a bc d &lt; é", "1 < 2"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->x",
            ["x"],
        ),
        ("<p title='a>b'>x<ul><li>y<li>z</ul>tail<p", ["x", "y", "z", "tail"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<nav>n</nav><aside>s</aside><form>f</form><p>x</p><footer>f", ["x"]),
        ("<header>site</header><article><header><h1>x</h1></header></article>", ["x"]),
        (
            "<div id=cookieNotice>c</div><div class='a ad-1'>a</div><p hidden>h<p class=add>x",
            ["x"],
        ),
        ("<div class=comments><article>long reader comment</article></div><p>x", ["x"]),
        ("<form><div class=has-sidebar><h1>x</h1><p>y</div></form>", ["x", "y"]),
        (
            "<p>a <span class=ad>b<span>c</span>d</span><svg/><button>e</button>f",
            ["a f"],
        ),
        ("<pre>x <span class=comment># why</span></pre>", ["x # why"]),
        ("<p>x<!-- never closed <p>y", ["x"]),
        pytest.param(
            f"a&#{'9' * 5000};b", ["a\N{REPLACEMENT CHARACTER}b"], id="endless number"
        ),
    ],
)
def test_extracts_text_blocks(page, expected):
    assert [text for _, text in extract_aligned_blocks(page)] == expected


@pytest.mark.parametrize(
    "unit", ["<div>w ", "<p>w ", "<b class=x>w </i>", "<div>w </div>", "w < "]
)
def test_preserves_all_words_in_deep_wide_and_malformed_pages(unit):
    page = unit * 10_000
    assert (
        " ".join(text for _, text in extract_aligned_blocks(page, page))
        .split()
        .count("w")
        == 10_000
    )


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    leaf = Shape("b", ())
    branch = Shape("b", (Shape("c", ()), Shape("d", ())))
    left = Shape("a", (leaf, branch, Shape("e", ())))
    right = Shape("a", (Shape("e", ()), branch))
    assert make_tree_matcher()(left, right) == (4, {1: 1})


def test_inserted_element_does_not_shift_slots():
    pivot = "<div><h1>a</h1><p>b</div><div><ul><li>c</ul></div>"
    page = "<div>new</div><div><h1>a</h1><p>b<p>b</div><div><ul><li>c</ul></div>"
    headline, paragraph, item = extract_aligned_blocks(pivot, pivot)
    assert extract_aligned_blocks(page, pivot)[1:] == [
        headline,
        paragraph,
        paragraph,
        item,
    ]


def make_unlabelled_page(seed: int) -> tuple[str, str]:
    """Return a page without semantic markup, along with its expected main text."""
    title = prose(seed, 4)
    body = [prose(100 * seed + n, 30) for n in range(seed % 4)] + ["Bye"]
    body[-1] += f" {seed // 2}"
    banner = f"<div>{prose(seed + 7, 5)}</div>" * (seed % 2)
    page = (
        f"{banner}<div><a href=/>{prose(seed + 1, 90)}</a></div>"
        f"<div><h1>{title}</h1><div><p>{'<p>'.join(body)}<p>Tell your friends."
        f"<ul><li><a href=/next>{prose(seed + 2, 6)}</a></ul></div></div>"
        f"<div><p>{prose(seed + 3, 12)}</div><div>{prose(0, 300)}</div>"
    )
    return page, " ".join([title, *body])


def make_labelled_page(
    title: str, *paragraphs: str, advert: str = ""
) -> tuple[str, str]:
    article = f"<article><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</article>"
    page = f"<div class=ad>{advert}</div>{article}<div>imprint</div>"
    return page, " ".join([title, *paragraphs])


def test_removes_host_boilerplate_but_keeps_duplicate_articles(spark):
    body = prose(1, 60)
    edits = [f"edit {n}" for n in range(5)]
    cases = [
        (f"HTTPS://Soup.example/{seed}?a=b", *make_unlabelled_page(seed))
        for seed in range(1, 13)
    ]
    cases += [
        ("//copies.example/", *make_labelled_page("Same", body, advert=edit))
        for edit in edits
    ]
    cases += [
        ("near.example/a", *make_labelled_page("Same", body, edit)) for edit in edits
    ]
    cases += [
        ("http://two.example", *make_labelled_page("Same", prose(seed, 9)))
        for seed in range(2)
    ]
    cases += [
        ("http://long.example", *make_labelled_page("Long", *[prose(2, 50)] * 4000))
    ]
    cases += [
        (None, *make_labelled_page("Lost", body)),
        cases[0],
        ("", "just text", "just text"),
    ]
    cases += [("http://soup.example", None, ""), ("http://void.example", "", "")]
    rows = [(idx, url, page, "old", "mine") for idx, (url, page, _) in enumerate(cases)]
    pages = create_small_dataframe(
        spark, rows, "n long, url string, html string, text string, host string"
    )

    extracted = collect_sorted(extract_main_text(pages), "n")
    assert [row.text for row in extracted] == [text for *_, text in cases]
    assert extracted[0][:3] == (0, cases[0][0], "mine")


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(
            create_small_dataframe(spark, [], "url string, html string")
        ).collect()
        == []
    )
