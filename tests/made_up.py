"""Synthetic test data. All names, ads and pages are fictional; many are deliberately malformed."""

import json
import random
from datetime import date, datetime, timedelta

START_TIME = datetime(2026, 4, 1, 8)
REGIONS = [
    {"slug": "south", "crawl_order": 30, "nombre": "Sur"},
    {"slug": "north", "crawl_order": -1, "nombre": "Norte"},
    {"slug": "centre", "crawl_order": 7, "nombre": "Centro"},
]


def tile(ad: int | str, price: str = "$5.000.000", inside: str = "") -> str:
    specs = ("2018", "Bencina", "Manual", "40.000 km")
    items = "".join(
        f'<li class="d3-ad-tile__details-item"><i></i> {spec}</li>' for spec in specs
    )
    return (
        f'<div class="d3-ad-tile">{inside}'
        f'<a class="d3-ad-tile__description" href="/avisos/un-auto/{ad}"></a>'
        f'<div class="d3-ad-tile__price">{price}</div><ul>{items}</ul></div>'
    )


def make_search_page(fetch_id: int, html: str, **columns) -> dict:
    return {
        "fetch_id": fetch_id,
        "run_id": 1,
        "region": "north",
        "page_no": 1,
        "fetched_at": START_TIME + timedelta(minutes=fetch_id),
        "http_status": 200,
        "body": json.dumps({"listing": html}),
    } | columns


def make_attribute_html(label: str | None, value: str | None) -> str:
    css_class = "d3-property-insight__attribute"
    parts = {"title": label, "value": value}
    inner_html = "".join(
        f'<p class="{css_class}-{part}">{text}</p>'
        for part, text in parts.items()
        if text is not None
    )
    return f'<dl class="{css_class}">{inner_html}</dl>'


def make_seller_html(inner_html: str) -> str:
    return f'<div class="d3-property-contact__address-details">{inner_html}</div>'


def make_ad_page(
    fetch_id: int,
    ad: int,
    html: str | None = make_attribute_html("Marca", "Kyvo"),
    **columns,
) -> dict:
    return {
        "fetch_id": fetch_id,
        "id": ad,
        "url": f"https://avisos.example/avisos/un-auto/{ad}",
        "fetched_at": START_TIME + timedelta(minutes=fetch_id),
        "http_status": 200,
        "html": html,
    } | columns


def listing(line_no: int, ad: int, **columns) -> dict:
    return {
        "line_no": line_no,
        "id": ad,
        "titulo": f"Auto {ad}",
        "precio_clp": "$5.000.000",
        "anio": "2018",
        "kilometraje": "40.000 km",
        "region": "north",
        "url": f"https://avisos.example/avisos/linea-{line_no}/{ad}",
        "fecha_scraping": "2026-02-01",
    } | columns


def detail(line_no: int, ad: int, **columns) -> dict:
    return {"line_no": line_no, "id": ad, "marca": "kyvo", "modelo": "rimo"} | columns


def stored_ad(ad: int, **columns) -> dict:
    return {
        "id": ad,
        "titulo": "Guardado",
        "precio_clp": 9_000_000,
        "anio": 2018,
        "kilometraje": 10_000,
        "region": "Norte",
        "url": f"https://avisos.example/avisos/guardado/{ad}",
        "fecha_scraping": date(2025, 11, 1),
        "marca": "Kyvo",
        "modelo": "Rimo",
        "empresa": "Particular",
        "edad_auto": 8,
    } | columns


EDGE_CASE_TILES = [
    tile(1, inside="<IMG ALT='A &amp; B > C ' CLASS=d3-ad-tile__photo>"),
    tile(
        2,
        inside='<img class="d3-ad-tile__photo" alt="">'
        '<h2 class="d3-ad-tile__title"> <b>Ñ</b> &#x41;</h2>',
    ),
    tile(
        3,
        inside='<h2 class="d3-ad-tile__title"></h2><div class="d3-ad-tile__seller">no span</div>',
    ),
    tile(
        4,
        "&nbsp;$1<span>-9%</span> 1 < 2",
        '<div class="d3-ad-tile__seller"><p><span>A<span>B</span></span></div>',
    ),
    tile(5, inside=tile(6, "$6")),
    tile("007"),
    tile("7?ref=1"),
    tile("8/"),
    tile("9" * 19),
    '<div class="d3-ad-tile"><a class="d3-ad-tile__description">no address</a></div>',
    '<div class="x d3-ad-tile--feat-plat\td3-ad-tile">'
    "<a href=10 class=d3-ad-tile__description></b></a></div>",
    '<span class="d3-ad-tile"></span><div class="D3-AD-TILE d3-ad-tile-x"></div>',
    f"<!-- {tile(11)} -->",
    f"<script>let a = '{tile(12)}';</script>",
    tile(13).removesuffix("</li></ul></div>"),
]
EDGE_CASE_BODIES = [
    None,
    "",
    "<html>wait</html>",
    '{"listing": null}',
    '{"listing": 5}',
    '{"listing": ["x"]}',
    '{"listing": ""}',
    json.dumps([{"listing": tile(14)}]),
    json.dumps({"listing": tile(15)})[:-1],
    json.dumps({"listing": tile(16)}) + " trailing",
    json.dumps({"listing": tile(17)}) + ", {}",
    json.dumps({"inner": {"listing": tile(18)}}),
    json.dumps({"listing": tile(171)}) + "] junk",
    json.dumps({"listing": tile(172), "n": float("nan")}),
    json.dumps({"listing": tile(173)})[:-1] + ', "m": {"a": 1, "a": 2}}',
]
EDGE_CASE_AD_PAGES = [
    None,
    "",
    '<p class="note exp">Aviso expirado</p>' + make_attribute_html("Marca", "Zumeda"),
    '<div class="exp-banner">hace 2 días</div>'
    '<!-- <p class="exp"> --><script>"<p class=exp>"</script>',
    '<div class="d3-property-info__header-data"> <i>Ñiral |\t1/2/2026 </i><i>x</i></div>',
    '<div class="d3-property-info__header-data"></div><br class="Precio  Precio PROP"/>',
    make_attribute_html("MARCA y modelo", "kyvo")
    + make_attribute_html("Año modelo", "2018")
    + make_attribute_html("Modelo", " z-trek 4x4"),
    make_attribute_html("Marca", "Kyvo")
    + make_attribute_html("Marca", None)
    + make_attribute_html(None, "x")
    + make_attribute_html("Modelo", ""),
    make_attribute_html("Marca", "N/A")
    + '<div class="d3-property-about__text">a<br>b<div>\r\n c &lt;d&gt;</div>e</div>f',
    f'<div class="d3-property-about__text">{"🚗 largo " * 4000} publicado el 3-4-26',
    make_seller_html(
        '<b class="contact_name"> Ana | Paz </b><p class="contact_address">- -&nbsp;Sur-</p>'
    ),
    make_seller_html(
        '<p class="contact_address">Autos SpA</p><p class="contact_address">- Calle 1</p>'
    )
    + make_seller_html(""),
    make_seller_html(
        '<img title="profesional"><img title=Profesional><img title="Particular"><img>'
    ),
    make_seller_html("") + '<img title="Profesional">',
]
EDGE_CASE_CSV_FILES = [
    (
        "listing",
        '\ufeff"titulo",id,año,,line_no,destacado\r\n",""b""\r\n\r\n\\",007, 18 ,x,9,TRUE',
    ),
    (
        "listing",
        'id,destacado,marca\n\n1,yes,Kyvo\n1,false,\n""\n2,true,x,\n3\nid\n4.0\n 5\n',
    ),
    ("listing", f"id,url\n{'9' * 18},a\rb\n{'9' * 19},c\n6,\"N/A\"\n"),
    ("listing", "<html>\n<p>Access denied</p>"),
    ("Listing", "id\n7"),
    ("detail", None),
    ("detail", ""),
    ("detail", "\n\r\nid,marca\r\n"),
    ("detail", '\ndescripcion,id,año\n"' + '🚗 "" ,' * 20_000 + '",8,2018\n NA,8\n'),
    (
        "catalog",
        "Año,Puertas,Tasación,marca\n2018.0,16000E-1, +9007199254740993\xa0,x\n1,2,3,4,5",
    ),
    (
        "catalog",
        'Año,Puertas,Tasación\n3e9,"115,5",1e19\n20.5,4d,1e-30\n-0,inf,.5e1\ns/i,1e999\n',
    ),
]


def generate_random_crawl(
    rng: random.Random, num_runs: int, ad_ids: range, first_fetch_id: int = 1
) -> list[dict]:
    """Generate short pages from a small ad pool, so streaks span pages and regions share ads."""
    pages = []
    for run in range(num_runs):
        pool = rng.sample(ad_ids, min(len(ad_ids), rng.choice([12, 30, 60])))
        for _ in range(rng.randrange(8, 30)):
            html = "".join(
                tile(ad, f"${rng.randrange(1, 9)}.000.000")
                for ad in rng.choices(pool, k=rng.randrange(20))
            )
            pages.append(
                make_search_page(
                    first_fetch_id + len(pages),
                    tile("rejected") + html,
                    run_id=10 + run,
                    region=rng.choice(["north", "centre", "south", "south", "island"]),
                    page_no=rng.choice([1, 1, 2, 3, 4, 9, 60, 61]),
                    fetched_at=START_TIME
                    + timedelta(days=run % 3, hours=rng.choice([0, 1, 17])),
                    http_status=rng.choice([200] * 9 + [503, None]),
                )
            )
    return pages + rng.sample(pages, len(pages) // 10)


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Build all input tables at small scale with nulls, duplicates, key skew and boundary values."""
    rng = random.Random(seed)

    def sample_values(**options: list) -> dict:
        return {name: rng.choice(values) for name, values in options.items()}

    prices = [
        "$1.000.000",
        "$250.000.000",
        "$7.450.000 -7,5% oferta",
        "$7,450,000-9%",
        " $\xa03.300.000.- ",
    ]
    invalid_prices = [
        None,
        "",
        "N/A",
        "Consultar",
        "UF 740,50",
        "$999.999",
        "$" + "1" * 20,
        "$1 - $2\n",
        "-5%",
    ]
    years = ["2018", "2018", "2018.0", "\t2019", "1990", "2026", "2004.5", "2.005e3"]
    mileages = [
        "81'000 KM",
        "0 km",
        "500.000",
        "3\xa0km",
        "4",
        "10",
        None,
        "81.000Kms",
        "nan",
    ]
    seller_types = [
        "particular",
        "\xa0Particular",
        "profesional",
        "PROFESIONAL ",
        "sin_info",
        "expirado",
        None,
    ]
    descriptions = [
        None,
        "",
        " NA",
        "Único dueño, papeles AL DÍA; sin_descripcion",
        'Garantía "total"\r\ncrédito crédito, pie 20\\30\n',
        "primer dueno\xa0impecable 🚗 de la casa, al  dia",
        "vendo auto " * 3000 + "sin choques",
    ]
    listings = [
        listing(line_no, 20 if line_no % 3 == 0 else rng.randrange(20, 130))
        | sample_values(
            precio_clp=prices * 6 + invalid_prices,
            anio=years * 4 + [None, "18", "2027", "2018d", "inf"],
            kilometraje=mileages * 3 + ["-1 km", "500.001"],
            transmision=["5+", "5+ ", "Manual", "None", None],
            region=["north", "south", "island"],
            destacado=[True, False, None],
            fecha_scraping=[
                "2026-02-01",
                "2026-02-30",
                "2026-2-1",
                "2026-03-01 ",
                "NA",
            ],
        )
        for line_no in range(240)
    ]
    details = [
        detail(line_no, rng.choice([20, *range(30, 140)]))
        | sample_values(
            marca=[" kyvo", "KYVO\t", "kyvo"] * 3
            + ["o'hara-ß", "CIRËON", "Cirëon", " ", "null", None],
            modelo=["vx6abc gt", "Z–TREK ½", None],
            comuna=["\xa0ÑIRAL", "", "río alto"],
            fecha_publicacion=[
                "1/2/2026",
                "31/02/2026",
                "01/02/26",
                "01/02/2026 10:30",
                None,
            ],
            empresa=[None, "NaN", " Autos SpA "],
            tipo_vendedor=seller_types,
            descripcion=descriptions,
            error=[None, None, None, "NA", "HTTP 503", "anuncio_expirado"],
        )
        for line_no in range(110)
    ] + [detail(110, 20)]
    brands = (
        ["Kyvo"] * 5
        + ["Norvani"] * 3
        + ["Zumeda", "Cirëon", "Weißkorn", "Peltran", "Otra", "東"]
    )
    models = ["Rimo"] * 5 + [
        "Rimo Cross",
        "Solvio 1.4",
        "Ximo",
        "4",
        "Z–Trek",
        "Z-Trek 7P 4X4",
        "Tavara Dc Gl",
    ]
    models += ["Tavara 2 3 Mt", "2008", "2018", "½ Ton", "", None, "Gran " * 40]
    ads = [
        stored_ad(ad)
        | sample_values(
            precio_clp=[
                1_000_000,
                4_100_000,
                4_100_001,
                5_300_000,
                6_700_000,
                50_000_000,
                250_000_000,
            ],
            anio=[2018] * 5 + [1990, 1999, 2004, 2005, 2008, 2019, 2026],
            kilometraje=[0, 1, 499, 500, 70_000, 300_000, 400_001],
            marca=brands,
            modelo=models,
            region=["Norte", "Sur"],
            combustible=["Bencina", "bencina", "Diésel", None],
            tipo_vendedor=seller_types,
            descripcion=descriptions,
            empresa=["Particular", "particular", "Autos SpA"],
        )
        for ad in range(100, 400)
    ]
    catalog = [
        sample_values(
            codigo=[None, *map(str, range(150))],
            anio=[2008, 2017, 2018, 2018, 2019, None],
            marca=[
                "KYVO MOTORS",
                "Kyvo Motors ",
                "NORVANI",
                "ZUMEDA",
                "CIRËON S.A.",
                "PELTRAN",
                "CO",
                None,
            ],
            modelo=[
                "RIMO",
                "RIMO CROSS",
                "Z-TREK",
                "TAVARA",
                "ZUMEDA4",
                "2008",
                "2018",
                None,
            ],
            tipo=["Suv", "Sedan", "sedan", None, None],
            puertas=[3.0, 4.0, None, None],
            cilindrada_cc=[1400.0, 1600.0, 16000.0, float("nan"), None],
            potencia_hp=[90.0, 101.0, 150.0, 900.0, float("nan"), None, None],
            traccion=["4x4 (4WD)", "4x2 (2WD)", None, None],
            combustible=["Bencina", None],
        )
        for _ in range(400)
    ]
    rules = [
        ("exact", "zumeda", "4", "zumeda4"),
        ("prefix", "norvani", "z trek", "z trek"),
        ("prefix", "norvani", "z", "zeta"),
        ("version", "norvani", "dc", ""),
        ("alias", "kyvo", "rimo", "rimo"),
        ("alias", "kyvo", "rimo cross", "never reached"),
        ("alias", "kyvo", "solvio1", "rimo"),
    ]
    edge_case_pages = [
        make_search_page(1, "".join(EDGE_CASE_TILES)),
        make_search_page(2, tile(19), http_status=404),
    ]
    edge_case_pages += [
        make_search_page(3 + i, "", body=body)
        for i, body in enumerate(EDGE_CASE_BODIES)
    ]
    ad_pages = [
        make_ad_page(i, 1 + i, html) for i, html in enumerate(EDGE_CASE_AD_PAGES)
    ]
    ad_pages += [
        make_ad_page(
            fetch_id,
            ad,
            rng.choice(EDGE_CASE_AD_PAGES[:9]),
            fetched_at=START_TIME + timedelta(minutes=rng.choice([0, 59, 60])),
        )
        | sample_values(
            http_status=[200] * 5 + [404, None],
            failure=[None, "Read timed out"],
            url=[
                f"/a/{ad}",
                f"/a/{ad}/",
                f"/a/{ad}?x=1",
                f"/a/0{ad}",
                f"/a/+{ad}",
                str(ad),
            ],
        )
        for fetch_id, ad in enumerate(rng.choices(range(1, 170), k=260), 100)
    ]
    return {
        "listing_raw": listings,
        "detail_raw": details,
        "warehouse_ads": ads,
        "spec_catalog": catalog + catalog[:20],
        "model_rules": [
            dict(
                zip(
                    ("rule_no", "kind", "marca_norm", "patron", "destino"),
                    (rule_no, *rule),
                )
            )
            for rule_no, rule in reversed(list(enumerate(rules)))
        ],
        "crawl_regions": REGIONS,
        "stop_words": [
            {"word": word, "kind": kind}
            for kind, words in {
                "base": "de la al al",
                "commercial": "crédito vendo la",
                "other": "auto",
            }.items()
            for word in words.split()
        ],
        "search_pages": edge_case_pages
        + edge_case_pages[:1]
        + generate_random_crawl(rng, 9, range(20, 170), 100),
        "ad_pages": ad_pages + ad_pages[::7],
        # New fetches for three existing runs, a run that arrives days late, and a redelivered fetch.
        "search_pages_next": [
            *generate_random_crawl(rng, 3, range(120, 220), 1000),
            make_search_page(
                2000, tile(300), run_id=2, fetched_at=START_TIME - timedelta(days=9)
            ),
            make_search_page(1, tile(301)),
        ],
        "ad_pages_next": [
            make_ad_page(0, 300, None),
            *(make_ad_page(n + 900, n) for n in range(130, 302)),
        ],
        "csv_files": [
            {"file_id": -index, "kind": kind, "content": content}
            for index, (kind, content) in enumerate(EDGE_CASE_CSV_FILES * 2)
        ],
    }
