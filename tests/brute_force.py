"""Brute-force reference implementations of jobs that SQL cannot express, using a DOM and loops."""

import json
import re
from collections import Counter, defaultdict
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter

from forecourt.plans.page_layout import DATA_CLASS_HINTS
from forecourt.sources.schemas import DETAIL, DETAIL_FIELDS, LISTING
from tests.support import select_columns, read_input

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}
BY_FETCH_TIME = itemgetter("fetched_at", "fetch_id")
BY_LINE = itemgetter("line_no")


@dataclass
class Element:
    tag: str = ""
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    @property
    def classes(self) -> list[str]:
        return self.attributes.get("class", "").split()

    @property
    def nodes(self) -> list[str]:
        nested = (
            c.nodes if isinstance(c, Element) else [c.strip()] for c in self.children
        )
        return [node for nodes in nested for node in nodes if node]

    @property
    def text(self) -> str:
        return "".join(self.nodes)

    def all(
        self, css_class: str | None = None, tag: str | None = None
    ) -> list["Element"]:
        descendants = [
            e for c in self.children if isinstance(c, Element) for e in (c, *c.all())
        ]
        return [
            e
            for e in descendants
            if tag in (None, e.tag) and css_class in (None, *e.classes)
        ]

    def first(
        self, css_class: str | None = None, tag: str | None = None
    ) -> "Element | None":
        return next(iter(self.all(css_class, tag)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element()]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in attrs})
        self.open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        if tag in (element.tag for element in self.open):
            while self.open.pop().tag != tag:
                pass
        self.handle_comment("")

    def handle_comment(self, data):
        self.open[-1].children.append("")

    handle_decl = handle_comment

    def handle_data(self, data):
        children = self.open[-1].children
        if self.open[-1].tag not in ("script", "style"):
            children.append(
                (children.pop() if children and isinstance(children[-1], str) else "")
                + data
            )


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def get_text(element: Element | None) -> str | None:
    return element and element.text


def get_first_per_ad(rows: list[dict], order=BY_FETCH_TIME) -> dict[int, dict]:
    return {row["id"]: row for row in sorted(rows, key=order, reverse=True)}


def lcs_length(a: str, b: str) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        previous, row = row, [0]
        for j, y in enumerate(b):
            row.append(previous[j] + 1 if x == y else max(previous[j + 1], row[j]))
    return row[-1]


def similarity(a: str, b: str) -> float:
    a, b = (" ".join(sorted(text.split())) for text in (a, b))
    return 200 * lcs_length(a, b) / (len(a) + len(b)) if a or b else 100.0


def find_tile_elements(page: dict) -> list[Element] | None:
    try:
        listing = json.loads(page["body"], parse_constant={}.__getitem__)["listing"]
    except (ValueError, TypeError, KeyError):
        return None
    is_valid = page["http_status"] == 200 and isinstance(listing, str)
    return parse_html(listing).all("d3-ad-tile", "div") if is_valid else None


def parse_tiles(page: dict) -> list[dict]:
    records = []
    for tile_no, tile in enumerate(find_tile_elements(page) or [], 1):
        href = (tile.first("d3-ad-tile__description", "a") or Element()).attributes.get(
            "href", ""
        )
        *path, id_segment = href.split("/")
        if not re.fullmatch("[0-9]{1,18}", id_segment):
            continue
        title = (tile.first("d3-ad-tile__photo", "img") or Element()).attributes.get(
            "alt"
        ), "alt"
        if not title[0]:
            title = get_text(tile.first("d3-ad-tile__title", "h2")), "heading"
        if title[0] is None:
            title = path[-1].replace("-", " ").title() if path else None, "slug"
        items = [item.text for item in tile.all("d3-ad-tile__details-item", "li")] + [
            None
        ] * 4
        records.append(
            select_columns(
                [page], "fetch_id", "run_id", "region", "page_no", "fetched_at"
            )[0]
            | dict(zip(("anio", "combustible", "transmision", "kilometraje"), items))
            | {
                "tile_no": tile_no,
                "id": int(id_segment),
                "url": "https://avisos.example" + href,
                "titulo": title[0],
                "title_source": title[1],
                "precio_clp": get_text(tile.first("d3-ad-tile__price")),
                "vendedor": get_text(
                    (tile.first("d3-ad-tile__seller", "div") or Element()).first(
                        tag="span"
                    )
                ),
                "destacado": "d3-ad-tile--feat-plat" in tile.classes,
            }
        )
    return records


def parse_seller(page: Element) -> dict:
    block = page.first("d3-property-contact__address-details")
    if block is None:
        return {
            "empresa": None,
            "direccion": None,
            "tipo_vendedor": "sin_info",
            "pieces": [],
        }
    lines = [line.text for line in block.all("contact_address")]
    if len(lines) >= 2:
        company = lines[0]
        address = lines[1]
        seller_type = "profesional"
    else:
        company = get_text(block.first("contact_name"))
        seller_type = "particular"
        address = re.sub("^[- ]*", "", lines[0]).strip() if lines else None
    titles = [image.attributes.get("title") for image in block.all(tag="img")]
    seller_type = next(
        (title.lower() for title in titles if title in ("Profesional", "Particular")),
        seller_type,
    )
    parts = [
        part.strip() for node in block.nodes for part in node.split("|") if part.strip()
    ]
    return {
        "empresa": company,
        "direccion": address,
        "tipo_vendedor": seller_type,
        "pieces": parts,
    }


def parse_attribute_pairs(page: Element) -> list[dict]:
    pairs = [
        {
            "attribute_no": attribute_no,
            "label_text": get_text(
                attribute.first("d3-property-insight__attribute-title")
            ),
            "value_text": get_text(
                attribute.first("d3-property-insight__attribute-value")
            ),
        }
        for attribute_no, attribute in enumerate(
            page.all("d3-property-insight__attribute"), 1
        )
    ]
    return [pair for pair in pairs if None not in pair.values()]


def parse_detail(fetch: dict, honour_expiry: bool = True) -> dict:
    record = {"id": fetch["id"]} | dict.fromkeys(DETAIL_FIELDS.names)
    page = parse_html(fetch["html"])
    if fetch["http_status"] is None:
        return record | {"error": fetch["failure"]}
    if fetch["http_status"] != 200:
        return record | {"error": f"HTTP {fetch['http_status']}"}
    if honour_expiry and page.all("exp"):
        return record | {"tipo_vendedor": "expirado", "error": "anuncio_expirado"}
    if header := page.first("d3-property-info__header-data"):
        parts = map(str.strip, "|".join(header.nodes).split("|"))
        record |= dict(zip(("comuna", "fecha_publicacion"), parts))
    for pair in parse_attribute_pairs(page):
        for name in [
            name for name in ("marca", "modelo") if name in pair["label_text"].lower()
        ][:1]:
            record[name] = pair["value_text"]
    record["descripcion"] = get_text(page.first("d3-property-about__text"))
    return select_columns([record | parse_seller(page)], *DETAIL.names)[0]


class ReferenceCrawler:
    """Expected results of the page-parsing jobs for one dataset. Methods are named after the jobs."""

    def __init__(self, data_dir: str):
        def read_distinct_fetches(table_name: str) -> list[dict]:
            return list(
                {
                    row["fetch_id"]: row for row in read_input(data_dir, table_name)
                }.values()
            )

        self.search_pages = read_distinct_fetches("search_pages")
        self.ad_pages = read_distinct_fetches("ad_pages")
        self.listings = read_input(data_dir, "listing_raw")
        self.details = read_input(data_dir, "detail_raw")
        self.regions = sorted(
            read_input(data_dir, "crawl_regions"), key=itemgetter("crawl_order")
        )
        self.listed, self.detailed = (
            {row["id"] for row in rows} for rows in (self.listings, self.details)
        )

    @cached_property
    def tiles(self) -> dict[int, list[dict]]:
        return {page["fetch_id"]: parse_tiles(page) for page in self.search_pages}

    @cached_property
    def answered(self) -> list[tuple[dict, Element]]:
        fetches = [fetch for fetch in self.ad_pages if fetch["http_status"] == 200]
        return [
            (select_columns([fetch], "fetch_id", "id")[0], parse_html(fetch["html"]))
            for fetch in fetches
        ]

    @cached_property
    def runs(self) -> list[list[dict]]:
        sorted_pages = sorted(
            self.search_pages,
            key=itemgetter("run_id", "page_no", "fetched_at", "fetch_id"),
        )
        return [list(pages) for _, pages in groupby(sorted_pages, itemgetter("run_id"))]

    def walk(
        self, run: list[dict], known_ids: set[int]
    ) -> tuple[list[dict], list[dict]]:
        """Replay a crawl run and return its per-region summaries and newly discovered ads."""
        summaries, new_ads = [], {}
        for region in self.regions:
            streak = 0
            initial_count = len(new_ads)
            summary = None
            pages = (
                p for p in run if p["region"] == region["slug"] and p["page_no"] <= 60
            )
            for fetch_count, page in enumerate(pages, 1):
                for tile in self.tiles[page["fetch_id"]]:
                    is_new = (
                        tile["id"] not in known_ids
                        and new_ads.setdefault(tile["id"], tile) is tile
                    )
                    streak = 0 if is_new else streak + 1
                summary = select_columns([page], "run_id", "region")[0] | {
                    "last_page": page["page_no"],
                    "n_fetches": fetch_count,
                    "n_new": len(new_ads) - initial_count,
                    "streak": streak,
                    "stopped": streak >= 15,
                }
                if summary["stopped"]:
                    break
            summaries += [summary] if summary else []
        return summaries, list(new_ads.values())

    def extract_tiles(self) -> list[dict]:
        return [tile for tiles in self.tiles.values() for tile in tiles]

    def first_sightings(self) -> list[dict]:
        order = itemgetter("fetched_at", "fetch_id", "tile_no")
        return list(get_first_per_ad(self.extract_tiles(), order).values())

    def listing_full_pass(self) -> list[dict]:
        return select_columns(
            map(_with_scrape_date, self.first_sightings()), *LISTING.names
        )

    def search_fetch_audit(self) -> list[dict]:
        counts = defaultdict(Counter)
        ad_ids = defaultdict(set)
        for page in self.search_pages:
            key, elements = (page["run_id"], page["region"]), find_tile_elements(page)
            valid_tiles, tile_count = self.tiles[page["fetch_id"]], len(elements or [])
            failure_metric = {None: "n_no_answer", 200: "n_bad_body"}.get(
                page["http_status"], "n_http_error"
            )
            counts[key].update(
                ["n_fetches", failure_metric if elements is None else "n_ok"]
            )
            counts[key].update(
                n_tiles=tile_count, n_rejected=tile_count - len(valid_tiles)
            )
            ad_ids[key] |= {tile["id"] for tile in valid_tiles}
        zeros = dict.fromkeys(("n_no_answer", "n_http_error", "n_bad_body", "n_ok"), 0)
        return [
            {
                "run_id": key[0],
                "region": key[1],
                **zeros,
                **counts[key],
                "n_ads": len(ad_ids[key]),
            }
            for key in counts
        ]

    def extract_details(self) -> list[dict]:
        return [
            {"fetch_id": fetch["fetch_id"]} | parse_detail(fetch)
            for fetch in self.ad_pages
        ]

    def extract_sellers(self) -> list[dict]:
        return [fetch | parse_seller(page) for fetch, page in self.answered]

    def ad_attribute_pairs(self) -> list[dict]:
        return [
            fetch | pair
            for fetch, page in self.answered
            for pair in parse_attribute_pairs(page)
        ]

    def class_vocabulary(self) -> list[dict]:
        element_counts, page_counts = Counter(), Counter()
        for _, page in self.answered:
            tokens = [token for element in page.all() for token in set(element.classes)]
            element_counts.update(tokens)
            page_counts.update(set(tokens))
        return [
            {
                "class_token": token,
                "n_elements": element_counts[token],
                "n_pages": page_counts[token],
            }
            for token in element_counts
            if any(hint in token.lower() for hint in DATA_CLASS_HINTS)
        ]

    def element_search(self) -> list[dict]:
        matches = []
        for fetch, page in self.answered:
            for element_no, element in enumerate(page.all(), 1):
                text = element.text
                status_pattern = (
                    "publicad|hace|expirado|disponible|desactivado|eliminado|pausado"
                )
                flags = {
                    "has_date": bool(
                        re.search(r"\d\d?[/-]\d\d?[/-]\d\d", text, re.ASCII)
                    ),
                    "has_status": bool(re.search(status_pattern, text.lower())),
                    "price_class": bool(
                        re.search("price|precio", " ".join(element.classes).lower())
                    ),
                }
                location = {
                    "fetch_id": fetch["fetch_id"],
                    "element_no": element_no,
                    "tag_name": element.tag,
                }
                matches += (
                    [location | flags | {"snippet": text[:80]}]
                    if any(flags.values())
                    else []
                )
        return matches

    def detail_pass_resume(self) -> list[dict]:
        fetches = get_first_per_ad(self.ad_pages)
        pending_ids = (self.listed - self.detailed) & fetches.keys()
        new_details = [
            parse_detail(fetches[ad_id]) | {"line_no": 0, "origin": "fetched"}
            for ad_id in pending_ids
        ]
        return [row | {"origin": "checkpoint"} for row in self.details] + new_details

    def detail_retry_errors(self) -> list[dict]:
        successful_fetches = get_first_per_ad(
            [fetch for fetch in self.ad_pages if fetch["http_status"] == 200]
        )
        ignored_errors = {
            None,
            "",
            "NA",
            "N/A",
            "n/a",
            "NaN",
            "nan",
            "NULL",
            "null",
            "None",
            "anuncio_expirado",
        }
        return [
            (
                parse_detail(successful_fetches[ad_id]) | {"retried": True}
                if row["error"] not in ignored_errors and ad_id in successful_fetches
                else select_columns([row], *DETAIL.names)[0] | {"retried": False}
            )
            for ad_id, row in get_first_per_ad(self.details, BY_LINE).items()
        ]

    def refresh_stop_pages(self) -> list[dict]:
        return [
            summary for run in self.runs for summary in self.walk(run, self.listed)[0]
        ]

    def refresh_new_ads(self) -> list[dict]:
        new_ads = get_first_per_ad(
            [tile for run in self.runs for tile in self.walk(run, self.listed)[1]]
        )
        listings = (
            tile if tile["title_source"] == "alt" else tile | {"titulo": None}
            for tile in new_ads.values()
        )
        return select_columns(
            map(_with_scrape_date, listings),
            *(set(LISTING.names) - {"vendedor", "destacado"}),
        )

    def refresh_listing_history(self) -> list[dict]:
        return select_columns(
            [
                *get_first_per_ad(self.listings, BY_LINE).values(),
                *self.refresh_new_ads(),
            ],
            *LISTING.names,
        )

    def refresh_detail_history(self) -> list[dict]:
        fetches = get_first_per_ad(self.ad_pages)
        pending_ids = (
            {ad["id"] for ad in self.refresh_new_ads()} - self.detailed
        ) & fetches.keys()
        new_details = [
            parse_detail(fetches[ad_id], honour_expiry=False) for ad_id in pending_ids
        ]
        return select_columns(
            [*get_first_per_ad(self.details, BY_LINE).values(), *new_details],
            *DETAIL.names,
        )

    def refresh_replay_by_day(self) -> list[dict]:
        def get_run_date(run: list[dict]):
            return min(page["fetched_at"] for page in run).date()

        known_ids, discovered_ads = set(self.listed), []
        for day, runs in groupby(sorted(self.runs, key=get_run_date), get_run_date):
            new_ads = get_first_per_ad(
                [tile for run in runs for tile in self.walk(run, known_ids)[1]]
            )
            known_ids |= new_ads.keys()
            discovered_ads += [tile | {"run_day": day} for tile in new_ads.values()]
        return select_columns(
            discovered_ads, "id", "run_day", "run_id", "region", "page_no", "precio_clp"
        )

    def ad_price_history(self) -> list[dict]:
        records = [(row, (0, row["line_no"])) for row in self.listings]
        records += [
            (_with_scrape_date(t), (1, *BY_FETCH_TIME(t), t["tile_no"]))
            for t in self.extract_tiles()
        ]
        observations = []
        for row, order in records:
            digits = re.sub(
                "[^0-9]", "", re.split("-[0-9,.]+%", row["precio_clp"] or "")[0]
            )
            with suppress(ValueError):
                day = date.fromisoformat(row["fecha_scraping"])
                if (
                    str(day) == row["fecha_scraping"]
                    and 10**6 <= int(digits) <= 250 * 10**6
                ):
                    observations.append((row["id"], day, order, int(digits)))
        periods = []
        for (ad_id, price), group in groupby(sorted(observations), itemgetter(0, 3)):
            days = [day for _, day, _, _ in group]
            previous = periods[-1] if periods and periods[-1]["id"] == ad_id else None
            periods.append(
                {
                    "id": ad_id,
                    "spell_no": previous["spell_no"] + 1 if previous else 1,
                    "precio_clp": price,
                }
                | {
                    "first_seen": days[0],
                    "last_seen": days[-1],
                    "n_sightings": len(days),
                }
                | {"change_clp": previous and price - previous["precio_clp"]}
            )
        return periods

    def stream_first_seen_ads(self) -> list[dict]:
        observations = (
            tile | {"first_seen": tile["fetched_at"]} for tile in self.first_sightings()
        )
        return select_columns(
            observations,
            "id",
            "first_seen",
            "fetch_id",
            "region",
            "url",
            "titulo",
            "precio_clp",
        )

    def stream_detail_history(self) -> list[dict]:
        fetches = [
            fetch
            for ad_id, fetch in get_first_per_ad(self.ad_pages).items()
            if ad_id not in self.detailed
        ]
        return [
            {"fetch_id": fetch["fetch_id"]} | parse_detail(fetch) for fetch in fetches
        ]

    def stream_fetch_outcomes(self) -> list[dict]:
        def classify_fetch(fetch: dict) -> str:
            if fetch["http_status"] == 200:
                return "expired" if parse_html(fetch["html"]).all("exp") else "ok"
            return (
                "no_answer"
                if fetch["http_status"] is None
                else f"HTTP {fetch['http_status']}"
            )

        hours = (
            fetch["fetched_at"].replace(minute=0, second=0, microsecond=0)
            for fetch in self.ad_pages
        )
        counts = Counter(zip(hours, map(classify_fetch, self.ad_pages)))
        return [
            {"hour_start": hour, "outcome": outcome, "n_fetches": n}
            for (hour, outcome), n in counts.items()
        ]


def _with_scrape_date(tile: dict) -> dict:
    return tile | {"fecha_scraping": tile["fetched_at"].date().isoformat()}
