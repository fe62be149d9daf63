"""Extract the main text of web pages by diffing each against *partner* pages at nearby URLs.

Pages on the same host whose paths sort next to each other usually share a template. Their text
lines are aligned by longest common subsequence, and the shared lines are removed.

Diffing cannot detect boilerplate that changes from page to page, such as rotating adverts and
reader comments. Elements that the markup identifies as boilerplate are therefore dropped first,
and the remaining lines are restricted to the element that contains the article.

Only URLs and line hashes are sorted. The sorted pages are split into equal-sized chunks, so a host
with most of the pages does not cause skew. Exact duplicates are diffed once, and the partner search
skips any number of near-duplicates.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, zip_longest
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import split_batches
from forecourt.llm.frames import repartition_if_small
from forecourt.llm.page_lines import Line, select_article_lines, read_lines
from forecourt.operators.lookup import LookupTable
from forecourt.operators.ordered import add_row_numbers
from forecourt.scratch import checkpoint

PARTNERS = 6
# Partners are chosen from this many distinct articles on each side, regardless of row distance.
MAX_PARTNER_DISTANCE = 16
# Articles quote and repeat each other, so a line inside a marked-up article is removed only if all
# partners share it and there are at least this many partners.
PARTNERS_AGAINST_ARTICLE = 4
PAGES_PER_CHUNK = 256
# A near-duplicate has the same headline, and fewer than one in this many of its lines differ.
CHANGED_ONE_IN = 5

_OUTLINE_SCHEMA = (
    "page_key long, host string, path string, headline int, lines array<int>"
)


def extract_main_text(
    pages: DataFrame,
    max_partners: int = PARTNERS,
    pages_per_stretch: int = PAGES_PER_CHUNK,
) -> DataFrame:
    """Extract the main text of each page.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_shared_lines``, the number of shared
    lines removed. Lines are joined with a single newline. Null or textless HTML yields an empty
    string. If a page is the only one on its host, or its URL is null or has no host, only its
    markup is used. A page's duplicates are not used as its partners, and identical pages on the
    same host get identical text. Duplicate rows and rows with a null id are preserved.
    """
    keyed_pages = repartition_if_small(
        pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            F.col("html").cast("string").alias("text"),
        )
    ).withColumn("page_key", F.xxhash64("url", "text"))
    pages_with_host = keyed_pages.select(
        "page_key", *_host_and_path(F.col("url")), "text"
    ).filter("host != ''")
    outlines = checkpoint(
        pages_with_host.mapInArrow(_build_outlines, _OUTLINE_SCHEMA).filter(
            F.size("lines") > 0
        )
    )
    votes = LookupTable(
        _find_shared_lines(outlines, max_partners, pages_per_stretch), ["page_key"]
    )
    extracted = votes.attach(keyed_pages).mapInArrow(
        _extract_text_batches,
        "page_id long, url string, text string, n_shared_lines long",
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared_lines")


def longest_common_subsequence(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """Return the indices in ``a`` of a longest common subsequence with ``b``.

    Uses Hirschberg's algorithm with bit-parallel rows, so memory stays linear for very long pages.
    """
    common_items = set(a).intersection(b)
    indices = [i for i, item in enumerate(a) if item in common_items]
    a, b = [a[i] for i in indices], [item for item in b if item in common_items]
    if a == b or len(a) == 1:
        return indices
    mid = len(a) // 2
    forward = _lcs_prefix_lengths(a[:mid], b)
    backward = _lcs_prefix_lengths(a[mid:][::-1], b[::-1])
    split = max(range(len(b) + 1), key=lambda j: forward[j] + backward[len(b) - j])
    left = longest_common_subsequence(a[:mid], b[:split])
    right = longest_common_subsequence(a[mid:], b[split:])
    return [indices[i] for i in left] + [indices[mid + i] for i in right]


def _lcs_prefix_lengths(a: list[int], b: list[int]) -> list[int]:
    """Return the length of the longest common subsequence of ``a`` and each prefix of ``b``."""
    lengths = [0] * (len(b) + 1)
    carries = [0] * len(b)
    block_size = 2048
    for start in range(0, len(a), block_size):
        items = a[start : start + block_size]
        match_masks = {}
        for bit, item in enumerate(items):
            match_masks[item] = match_masks.get(item, 0) | 1 << bit
        row = full_mask = (1 << len(items)) - 1
        for j, item in enumerate(b):
            matched = row & match_masks.get(item, 0)
            total = row + matched + carries[j]
            row, carries[j] = (total | row - matched) & full_mask, total >> len(items)
            lengths[j + 1] += len(items) - row.bit_count()
    return lengths


class _Outline(NamedTuple):
    place: int
    content: int
    host: str
    path: str
    headline: int
    lines: list[int]
    opens: list[str]
    is_own: bool


def _host_and_path(url: Column) -> list[Column]:
    url_pattern = (
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
    )
    host = F.regexp_extract(url, url_pattern, 1)
    path = F.regexp_extract(url, url_pattern, 2)
    return [F.lower(host).alias("host"), path.alias("path")]


def _line_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 33


def _build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        pages = [read_lines(html) for html in batch["text"].to_pylist()]
        headlines = [_line_hash(_headline(lines)) for lines in pages]
        hashes = [[_line_hash(line.text) for line in lines] for lines in pages]
        outlines = batch.drop_columns("text")
        outlines = outlines.append_column("headline", pa.array(headlines, pa.int32()))
        yield outlines.append_column("lines", pa.array(hashes, pa.list_(pa.int32())))


def _headline(lines: list[Line]) -> str:
    """Return the text that identifies an article: its main headings and its longest line."""
    headings = [line.text for line in lines if line.element.tag in ("h1", "h2")]
    return "\n".join(
        [*headings, max((line.text for line in lines), key=len, default="")]
    )


def _find_shared_lines(
    outlines: DataFrame, max_partners: int, pages_per_stretch: int
) -> DataFrame:
    """Return ``n_partners`` and per-line boilerplate ``votes`` for pages with any shared line."""
    outlines = outlines.withColumn("content", F.xxhash64("host", "headline", "lines"))
    # Deduplicate per folder, as only some folders may contain other pages with the same template.
    deduplicated = (
        outlines.withColumn("folder", F.regexp_extract("path", "^[^?]*/", 0))
        .groupBy("content", "folder", "host", "headline", "lines")
        .agg(F.min("path").alias("path"))
    )
    ranked = add_row_numbers(deduplicated.drop("folder"), ["host", "path", "content"])

    def get_chunk_id(position_col: str) -> Column:
        return F.floor(F.coalesce(position_col, "place") / pages_per_stretch)

    def count_chunk_votes(rows: pa.Table) -> pa.Table:
        columns = rows.sort_by("place").select(list(_Outline._fields)).to_pydict()
        return _vote_on_pages(list(map(_Outline, *columns.values())), max_partners)

    # Replicate pages, for use as partners only, to every other chunk that may need them.
    page_votes = (
        ranked.join(_partner_spans(ranked).hint("merge"), "place", "left")
        .withColumn("opens", F.coalesce("opens", F.array()))
        .withColumn(
            "stretch",
            F.explode(F.sequence(get_chunk_id("first"), get_chunk_id("last"))),
        )
        .withColumn("is_own", F.col("stretch") == get_chunk_id("place"))
        .groupBy("stretch")
        .applyInArrow(
            count_chunk_votes, "content long, n_partners int, votes array<int>"
        )
    )
    # All duplicates use the result with the most votes, as it identifies the most of the template.
    total_votes = F.aggregate("votes", F.lit(0), lambda acc, count: acc + count).alias(
        "total"
    )
    best_votes = page_votes.groupBy("content").agg(
        F.max(F.struct(total_votes, "n_partners", "votes")).alias("of")
    )
    votes = LookupTable(
        best_votes.select("content", "of.n_partners", "of.votes"), ["content"]
    )
    return votes.attach(
        outlines.select("page_key", "content").distinct(), "inner"
    ).drop("content")


def _partner_spans(ranked: DataFrame) -> DataFrame:
    """Return candidate partners with the ``first`` and ``last`` row number that may need each.

    ``opens`` records whether a page starts a run of adjacent near-duplicates, an article (it is
    the host's first page with its headline), or both. Run starts keep the search local; article
    starts let it skip any number of runs that repeat the same few headlines.
    """
    articles = (
        ranked.groupBy("host", "headline").agg(F.min("place").alias("at")).select("at")
    )
    runs = _run_starts(ranked).withColumn("kind", F.lit("run"))
    starts = add_row_numbers(
        runs.union(articles.withColumn("kind", F.lit("article"))), ["kind", "at"]
    )

    def shift_starts(offset: int, output_col: str) -> DataFrame:
        position = (F.col("place") - offset).alias("place")
        return starts.select("kind", position, F.col("at").alias(output_col)).hint(
            "merge"
        )

    return (
        starts.join(
            shift_starts(-MAX_PARTNER_DISTANCE, "first"), ["kind", "place"], "left"
        )
        .join(shift_starts(MAX_PARTNER_DISTANCE, "last"), ["kind", "place"], "left")
        .fillna({"first": 1, "last": ranked.count()})
        .groupBy(F.col("at").alias("place"))
        .agg(
            F.collect_set("kind").alias("opens"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )


def _run_starts(ranked: DataFrame) -> DataFrame:
    """Return the row numbers (``at``) of pages that are not near-duplicates of the previous one."""
    page = F.struct("host", "headline", F.array_distinct("lines").alias("lines"))
    previous_pages = ranked.select(
        (F.col("place") + 1).alias("at"), page.alias("before")
    )
    pages = ranked.select(F.col("place").alias("at"), page.alias("page"))

    def is_near_duplicate_of(a: Column, b: Column) -> Column:
        has_few_changes = CHANGED_ONE_IN * F.size(
            F.array_except(a.lines, b.lines)
        ) < F.size(a.lines)
        return (a.host == b.host) & (a.headline == b.headline) & has_few_changes

    is_near_duplicate = is_near_duplicate_of(
        F.col("page"), F.col("before")
    ) & is_near_duplicate_of(F.col("before"), F.col("page"))
    pairs = pages.join(previous_pages.hint("merge"), "at", "left")
    return pairs.filter(F.isnull("before") | ~is_near_duplicate).select("at")


def _vote_on_pages(pages: list[_Outline], max_partners: int) -> pa.Table:
    runs, articles = (
        [x for x in pages if kind in x.opens] for kind in ("run", "article")
    )
    content_hashes = []
    partner_counts = []
    page_votes = []
    for page in pages:
        if not page.is_own:
            continue
        candidates = _find_other_articles(
            page, _find_nearest_pages(page, runs), _find_nearest_pages(page, articles)
        )
        nearest = _in_nearest_folders(page, candidates)
        partners = nearest[:max_partners]
        votes = _count_line_votes(page, partners, nearest[max_partners:])
        if any(votes):
            content_hashes.append(page.content)
            partner_counts.append(len(partners))
            page_votes.append(votes)
    return pa.table(
        {
            "content": pa.array(content_hashes, pa.int64()),
            "n_partners": pa.array(partner_counts, pa.int32()),
            "votes": pa.array(page_votes, pa.list_(pa.int32())),
        }
    )


def _find_nearest_pages(page: _Outline, sorted_pages: list[_Outline]) -> list[_Outline]:
    """Return same-host pages within ``MAX_PARTNER_DISTANCE`` entries of ``page``, nearest first."""
    start = bisect_left(sorted_pages, page.place, key=lambda other: other.place)
    stop = bisect_right(sorted_pages, page.place, key=lambda other: other.place)
    sides = (
        reversed(sorted_pages[max(start - MAX_PARTNER_DISTANCE, 0) : start]),
        sorted_pages[stop : stop + MAX_PARTNER_DISTANCE],
    )
    return [
        other
        for other in chain(*zip_longest(*sides))
        if other and other.host == page.host
    ]


def _count_line_votes(
    page: _Outline, partners: list[_Outline], extra_pages: list[_Outline]
) -> list[int]:
    """Count the partners that share each line.

    If most ``extra_pages`` lack a line, its count is capped so that the vote is not unanimous.
    """
    votes = [0] * len(page.lines)
    for partner in partners:
        for line_index in longest_common_subsequence(page.lines, partner.lines):
            votes[line_index] += 1
    if len(partners) not in votes:
        return votes
    doc_frequency = Counter(line for other in extra_pages for line in set(other.lines))
    return [
        (
            min(count, len(partners) - 1)
            if 2 * doc_frequency[line] < len(extra_pages)
            else count
        )
        for line, count in zip(page.lines, votes)
    ]


def _common_path_depth(page: _Outline, other: _Outline) -> int:
    return commonprefix([page.path, other.path]).count("/")


def _in_nearest_folders(page: _Outline, candidates: list[_Outline]) -> list[_Outline]:
    """Return the candidates under the deepest folder of the page's path that has at least two.

    A third candidate is always included, if available, to break ties.
    """
    depths = {other.path: _common_path_depth(page, other) for other in candidates}
    by_depth = sorted(candidates, key=lambda other: -depths[other.path])
    return by_depth[:3] + [
        x for x in by_depth[3:] if depths[x.path] == depths[by_depth[1].path]
    ]


def _find_other_articles(
    page: _Outline, nearby: list[_Outline], distant: list[_Outline]
) -> list[_Outline]:
    """Return one page for each other article, listing nearby pages before distant ones."""
    articles = {page.headline: page}
    for other in nearby + distant:
        articles.setdefault(other.headline, other)
    other_articles = list(articles.values())[1:]
    if any(other.headline != page.headline for other in nearby):
        return other_articles
    # The headings and longest line may be boilerplate, so fall back to detecting near-duplicates
    # by the fraction of changed lines.
    page_lines = set(page.lines)
    changed_pages = [
        x
        for x in nearby
        if CHANGED_ONE_IN * len(page_lines.difference(x.lines)) >= len(page_lines)
    ]
    # Near-duplicates of a short page also count as changed, so prefer same-template articles.
    min_depth = min(
        (_common_path_depth(page, other) for other in changed_pages), default=0
    )
    if any(
        _common_path_depth(page, x) >= min_depth and not page_lines.isdisjoint(x.lines)
        for x in other_articles
    ):
        return other_articles
    return changed_pages


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts, removed_counts = [], []
        for page in batch.select(["text", "n_partners", "votes"]).to_pylist():
            lines = read_lines(page["text"])
            content_lines = (
                _remove_shared_lines(lines, page["votes"], page["n_partners"])
                if page["votes"]
                else lines
            )
            texts.append(
                "\n".join(line.text for line in select_article_lines(content_lines))
            )
            removed_counts.append(len(lines) - len(content_lines))
        result = batch.select(["page_id", "url"]).append_column("text", pa.array(texts))
        yield result.append_column(
            "n_shared_lines", pa.array(removed_counts, pa.int64())
        )


def _remove_shared_lines(
    lines: list[Line], votes: list[int], n_partners: int
) -> list[Line]:
    """Remove lines shared by most partners. Likely main content is removed only if all share it."""

    def get_element_key(line: Line) -> tuple:
        return line.element.parent, line.element.tag, frozenset(line.element.names)

    content_element_keys = {
        get_element_key(line) for line in lines if not votes[line.number]
    }

    def is_template(line: Line) -> bool:
        if line.element.region == "article":
            return votes[line.number] >= max(n_partners, PARTNERS_AGAINST_ARTICLE)
        if line.element.tag == "h1" or get_element_key(line) in content_element_keys:
            return votes[line.number] == n_partners
        return 2 * votes[line.number] > n_partners

    return [line for line in lines if not is_template(line)]
