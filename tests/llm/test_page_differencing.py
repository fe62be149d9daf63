"""Tests for main text extraction on synthetic sites with known article text."""

import html
import random
import re
from collections import Counter

import pytest

from forecourt.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from forecourt.llm.page_lines import read_lines
from forecourt.llm.queries import page_main_text
from tests.llm.corpus import (
    generate_random_words,
    stored_rows,
    tally,
    with_conflicting_columns,
)

# Page layouts ranging from no structural hints to fully semantic article markup.
LAYOUTS = {
    "flat": "<p>{0}<p>{1}</p>{article}<p>{2}</p>",
    "tables": "<table><tr><td>{0}<td>{article}<tr><td>{1}<br><br>{2}</table>",
    "opaque": (
        "<div class=x1><h1>{0}</h1></div><div class=x2><div><h1>{title}</h1>{article}<p>{1}</div>"
        "<div><h3>{2}</h3><p>{comment}</p></div></div><div><a href=/>{advert}</a></div>"
    ),
    "semantic": (
        "<header>{0}</header><div class='page sidebar-left'><article><header><h1>{title}</h1>"
        "</header>{article}<div class=ad>{advert}</div><p>{1}</p><section id=comments><article>"
        "{comment}</article></section></article><aside>{advert}</aside></div><footer>{2}"
    ),
}


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(df)


def lcs_length(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row = row[:]
        for j, y in enumerate(b):
            row[j + 1] = prev_row[j] + 1 if x == y else max(row[j], prev_row[j + 1])
    return row[-1]


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(17)
    sizes = [(rng.randrange(25), rng.randrange(25), 5) for _ in range(300)]
    for size_a, size_b, alphabet_size in [*sizes, (4_500, 150, 400)]:
        a, b = (rng.choices(range(alphabet_size), k=size) for size in (size_a, size_b))
        indices, b_iter = longest_common_subsequence(a, b), iter(b)
        assert indices == sorted(set(indices)) and all(
            a[idx] in b_iter for idx in indices
        )
        assert len(indices) == lcs_length(a, b)


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<P>a&amp;&#233;&nbsp; <B>c</B>d\n e<br>f<p>1 < 2 &lt;p&gt;",
            ["a&é cd e f", "1 < 2 <p>"],
        ),
        (
            '<script>x="</p><p>no"</SCRIPT><!-- <p>no --><p title="a>b">yes<style>no',
            ["yes"],
        ),
        (
            "<p><b>a<br><p>b</b> c</p></div></p><ul><li>x<li>y</ul>z",
            ["a", "b c", "x", "y", "z"],
        ),
        ("<form><label>Search</label></form><p hidden>no<p>yes<nav><p>no", ["yes"]),
        ("<form><h1>Title</h1><p>text</p></form>", ["Title", "text"]),
        ("<div>" * 50_000 + "deep &#" + "9" * 5_000 + ";<a href='", ["deep �"]),
    ],
    ids=range(6),
)
def test_parses_html_into_text_lines(markup, expected):
    assert [line.text for line in read_lines(markup)] == expected


@pytest.mark.parametrize("pages_per_stretch", [4, 256])
def test_removes_boilerplate_per_host_and_section(spark, pages_per_stretch):
    rng, rows, expected = random.Random(18), [], {}

    def make_sentence(n_words: int) -> str:
        return " ".join(generate_random_words(rng, n_words))

    for host, n_articles in (("big.example", 40), ("small.example", 8)):
        for section, layout in LAYOUTS.items():
            template = [make_sentence(n_words) for n_words in (3, 12, 6)]
            host_name = host if section != "semantic" else f"news.{host}"
            for idx in range(n_articles):
                title = make_sentence(4)
                body = [make_sentence(30) for _ in range(rng.randint(1, 5))]
                fields = {
                    "comment": make_sentence(10),
                    "advert": make_sentence(8),
                    "title": title,
                }
                markup = layout.format(
                    *template, article=f"<p>{'<p>'.join(body)}</p>", **fields
                )
                # Some articles are crawled under multiple URLs.
                for suffix in ("", "?ref=a", "#top")[: 1 if idx % 5 else 3]:
                    expected[len(rows)] = "\n".join(
                        [title] * ("{title}" in layout) + body
                    )
                    url = f"https://{host_name}/{section}/{idx}{suffix}"
                    rows.append((len(rows), url, markup))
    extracted_df = extract_main_text(
        make_pages_df(spark, rows), pages_per_stretch=pages_per_stretch
    )
    assert dict(extracted_df.select("page_id", "text").collect()) == expected


def generate_flat_articles(
    rng, n_articles: int, lines: int, notice_words: int = 12
) -> list[tuple[str, str]]:
    """Return (HTML, text) pairs for synthetic articles that share one flat template."""

    def make_sentence(n_words: int) -> str:
        return " ".join(generate_random_words(rng, n_words))

    template = [make_sentence(n_words) for n_words in (3, notice_words, 6)]
    bodies = [[make_sentence(30) for _ in range(lines)] for _ in range(n_articles)]
    return [
        (
            LAYOUTS["flat"].format(*template, article=f"<p>{'<p>'.join(body)}</p>"),
            "\n".join(body),
        )
        for body in bodies
    ]


def assert_extracted_texts(spark, pages: dict[str, tuple[str, str]], **options) -> None:
    rows = [(n, f"https://{url}", pages[url][0]) for n, url in enumerate(pages)]
    extracted_df = extract_main_text(make_pages_df(spark, rows), **options)
    expected = Counter((f"https://{url}", text) for url, (_, text) in pages.items())
    actual = tally(extracted_df, "url", "text")
    assert (len(expected - actual), actual.total()) == (0, len(pages))


@pytest.mark.parametrize("pages_per_stretch", [4, 256])
def test_removes_boilerplate_from_many_adjacent_duplicates(spark, pages_per_stretch):
    rng, pages = random.Random(19), {}
    for duplicated_idx in (0, 4, 7):
        for idx, article in enumerate(generate_flat_articles(rng, 8, lines=3)):
            for copy_idx in range(100 if idx == duplicated_idx else 1):
                pages[f"h{duplicated_idx}.example/flat/{idx}?ref={copy_idx}"] = article
    assert_extracted_texts(spark, pages, pages_per_stretch=pages_per_stretch)


@pytest.mark.parametrize("pages_per_stretch", [4, 256])
def test_skips_near_duplicates_when_selecting_comparison_pages(
    spark, pages_per_stretch
):
    rng, pages = random.Random(20), {}
    articles_by_host = {
        "long.example": generate_flat_articles(rng, 40, lines=5),
        "short.example": generate_flat_articles(rng, 8, lines=1),
        "one-headline.example": generate_flat_articles(
            rng, 8, lines=5, notice_words=90
        ),
    }
    for host, articles in articles_by_host.items():
        pages |= {f"{host}/flat/{idx}": article for idx, article in enumerate(articles)}
        markup, text = articles[3]
        for n in range(100):
            pages[f"{host}/flat/3?visit={n}"] = (
                f"{markup}<p>Visit {n}",
                f"{text}\nVisit {n}",
            )
    assert_extracted_texts(spark, pages, pages_per_stretch=pages_per_stretch)


def test_removes_boilerplate_from_duplicate_whose_neighbors_use_another_template(
    spark, as_if_large
):
    rng, pages = random.Random(21), {}
    for section in ("blog", "news"):
        articles = enumerate(generate_flat_articles(rng, 40, lines=3))
        pages |= {f"a.example/{section}/{idx}": article for idx, article in articles}
    pages["a.example/about/featured"] = pages["a.example/news/5"]
    assert_extracted_texts(spark, pages)


def test_uses_markup_heuristics_without_comparison_pages(spark):
    first = "The first half of the text."
    second = "Its second half, a little longer."
    markups = [
        f"<main><h1>Title</h1><article><p>{first}<p>{second}</article><p>Teaser</main>",
        f"<div><h1>Title</h1><p>{first}<p>{second}</div><article>Teaser</article>",
        f"<div class=part><h1>Title</h1>{first}</div><div>Buy</div><div class=part>{second}</div>",
        f"<a href=/>Home</a><td><h2>Title</h2>{first}<br><br>{second}<td>Weather",
        f"<div><p>Weather</div><div><p>Title<p>{first}<p>{second}</div><div><p>Well said!</div>",
        f"<div><h1>Title</h1><p>{first}<p>{second}</div>"
        + "<div><p>Ann<p>Well said!</div>" * 30,
    ]
    extracted_df = extract_main_text(
        make_pages_df(spark, [(n, None, x) for n, x in enumerate(markups)])
    )
    assert tally(extracted_df, "text") == {(f"Title\n{first}\n{second}",): len(markups)}


def test_handles_edge_case_rows(spark):
    long_html = "<p>" + "<p>".join(map(str, range(30_000)))
    rows = [
        (1, None, "<p>no url"),
        (2, "nonsense", "plain 🙂"),
        (3, "http://a.example/1", None),
    ]
    rows += [
        (4, "http://a.example/2", ""),
        *[(None, "http://a.example/3", "<p>one<p>two")] * 2,
    ]
    rows += [(5, "http://b.example/1", f"<p>shared{long_html}")]
    rows += [(n, "HTTP://B.example:80", "<p>shared<p>own") for n in (6, 6, 7)]
    texts = [
        "no url",
        "plain 🙂",
        "",
        "",
        "one\ntwo",
        "one\ntwo",
        long_html[3:].replace("<p>", "\n"),
    ]
    texts += ["own"] * 3
    expected = Counter(
        (row[0], row[1], text, len(text)) for row, text in zip(rows, texts)
    )
    assert (
        tally(extract_main_text(make_pages_df(spark, rows)).drop("n_shared_lines"))
        == expected
    )


def test_handles_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def test_query_extracts_article_text(spark, folders):
    expected = Counter()
    for page in stored_rows(folders["medium"], "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert (
        tally(page_main_text(spark, folders["medium"]).drop("n_shared_lines"))
        == expected
    )
