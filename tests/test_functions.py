"""Test column expressions on literal values."""

import random
import re
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from forecourt.functions import parsing, text, vehicle_keys
from forecourt.functions.markup import TAG_NAME, Select, select_elements
from forecourt.functions.sellers import DealerRule, dealer_flag, description_signals
from forecourt.functions.similarity import token_sort_ratio
from tests import brute_force


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to strings and maps each to its result."""

    def evaluate(function, texts) -> dict:
        df = spark.createDataFrame([(value,) for value in texts], "text string")
        return dict(df.select("text", function(F.col("text"))).collect())

    return evaluate


EXAMPLES = {
    parsing.parse_price: {
        "$6.500.000": 6_500_000,
        "$18.480.000-7%": 18_480_000,
        "$18.480.000 -7,5% oferta\n2 días": 18_480_000,
        "$20,990,000": 20_990_000,
        "$10.000.000.000": 10_000_000_000,
        "$1 - $2": 12,
        "UF 350,50": 35_050,
        "Consultar": None,
        None: None,
    },
    parsing.parse_mileage: {
        "45.000 km": 45_000,
        "120'000\xa0KM": 120_000,
        "-1 km": -1,
        "45000Kms": None,
        None: None,
    },
    parsing.to_number: {
        **dict.fromkeys(["", "nan", "inf", "10d", "0x10", "1_000", ".", "1e", "1 2"]),
        **{"5.": 5, ".5": 0.5, "1e5": 100_000, "\t7\xa0": 7, "-5": -5, "+5": 5},
    },
    parsing.parse_day_first_date: {
        **dict.fromkeys(
            ["32/01/2024", "29/02/2026", "1/2/24", "1/2/2024\n", "1/1/0000", None]
        ),
        **dict.fromkeys(["1/2/2024", "01/02/2024"], date(2024, 2, 1)),
    },
    parsing.parse_iso_date: {
        **dict.fromkeys(["2026-02-30", "2026-2-1", "2026", "2026-02-01T10", None]),
        "2024-02-29": date(2024, 2, 29),
    },
    parsing.null_if_missing: {
        "NA": None,
        "": None,
        "#N/A N/A": None,
        " NA": " NA",
        "na": "na",
    },
    text.title_case: {
        "marvend-holk": "Marvend-Holk",
        "o'hara  DEL sur ": "O'Hara  Del Sur ",
        "vx6abc gt": "Vx6Abc Gt",
        "ÑIRAL": "Ñiral",
        "": "",
        None: None,
    },
    text.normalize_text: {
        "Cirëon VX-6": "cireon vx 6",
        "a–b": "ab",
        "weiß": "wei",
        "½ ton": "12 ton",
        "東": "",
        None: "nan",
    },
    text.url_tail: {"/a/12": "12", "/a/12/": "", "12?x=1": "12?x=1"},
    vehicle_keys.bare_brand: {
        "KYVO MOTORS": "kyvo",
        "Tavrel S.A.": "tavrel",
        "Quendal de Chile": "quendal de",
        "Corpo Motor Co Ltda": "corpo",
        "s co a": "s a",
        "Inc.": "",
    },
    vehicle_keys.glue_numbers: {
        "l 200": "l200",
        "z trek 7p 4x4": "z trek7p4x4",
        "a 2 0": "a2 0",
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(apply, function):
    assert apply(function, EXAMPLES[function]) == EXAMPLES[function]


def test_to_whole_number_rounds_half_to_even(apply):
    cases = {"0.5": 0, "1.5": 2, "2.5": 2, "2.51": 3, "1e30": None}
    assert (
        apply(lambda col: parsing.to_whole_number(parsing.to_number(col)), cases)
        == cases
    )


@pytest.mark.parametrize(
    "rule, flags",
    [
        (DealerRule.NOT_PRIVATE, [1, 0, 1, 1]),
        (DealerRule.KNOWN_NOT_PRIVATE, [0, 0, 1, 1]),
        (DealerRule.PROFESSIONAL, [0, 0, 1, 0]),
    ],
)
def test_dealer_rules(apply, rule, flags):
    seller_types = [None, "\xa0Particular", "profesional ", "sin_info"]
    assert apply(lambda col: dealer_flag(rule, col), seller_types) == dict(
        zip(seller_types, flags)
    )


@pytest.mark.parametrize("fold_accents", [False, True])
def test_accented_signal_matches_only_with_accent_folding(apply, fold_accents):
    actual = apply(
        lambda col: description_signals(col, fold_accents)["unico_dueno"],
        ["Único dueño", None],
    )
    assert actual == {"Único dueño": int(fold_accents), None: 0}


def test_normalize_text_matches_nfkd_for_all_decomposable_characters(apply):
    def reference_normalize(value: str) -> str:
        ascii_text = (
            unicodedata.normalize("NFKD", value.lower())
            .encode("ascii", "ignore")
            .decode()
        )
        return re.sub("[^a-z0-9]+", " ", ascii_text).strip()

    characters = [
        c for c in map(chr, range(0x80, 0x30000)) if unicodedata.decomposition(c)
    ]
    texts = ["x".join(characters[i : i + 20]) for i in range(0, len(characters), 20)]
    assert apply(text.normalize_text, texts) == {
        value: reference_normalize(value) for value in texts
    }


def test_token_sort_ratio_matches_brute_force(spark):
    rng = random.Random(1)

    def make_random_text() -> str:
        return "".join(
            rng.choices("abcñ🚗 ", k=rng.choice([0, 1, 7, 31, 32, 33, 64, 65, 150]))
        )

    pairs = [(make_random_text(), make_random_text()) for _ in range(300)] + [
        ("kyvo rimo 2018", "rimo  2018 kyvo"),
        ("a", None),
    ]
    scores_df = spark.createDataFrame(pairs, "a string, b string").select(
        "*", token_sort_ratio("a", "b")
    )
    for a, b, score in scores_df.collect():
        assert score == (None if b is None else brute_force.similarity(a, b))


def test_select_elements_matches_reference_parser(spark):
    """Compare with the reference parser on random HTML, both well-formed and malformed."""
    rng = random.Random(2)
    opening_tags = [
        '<div class="a b">',
        "<P CLASS=a>",
        "<i title='x > \"y\"' class='b&#32;a'>",
        "<b>",
    ]
    other_tags = [
        "</div>",
        "</p >",
        "</I>",
        "</b>",
        "<br>",
        "<img class=a/>",
        "<b/>",
        "<!-- <p> -->",
        "<!DOCTYPE x>",
    ]
    texts = [
        "x",
        " y&amp;z ",
        "&nbsp;",
        "1 < 2",
        "\n",
        "<script>'<p>'</script>",
        "<style>b{}</style>",
    ]

    def make_nested_html(depth: int) -> str:
        tag_index = rng.randrange(len(opening_tags))
        inner_html = "".join(
            (
                make_nested_html(depth - 1)
                if depth and rng.random() < 0.6
                else rng.choice(texts)
            )
            for _ in range(3)
        )
        return opening_tags[tag_index] + inner_html + other_tags[tag_index]

    pages = {make_nested_html(3) for _ in range(300)} | {
        "".join(rng.choices(opening_tags + other_tags + texts, k=25))
        for _ in range(500)
    }
    selector = Select(
        attributes=(TAG_NAME, "title"),
        text=True,
        inside={"a": Select(css_class="a", text=True)},
    )
    df = spark.createDataFrame([(page,) for page in pages], "html string").coalesce(1)
    for html, actual in df.select(
        "html", select_elements(F.col("html"), all=selector)["all"]
    ).collect():
        expected = [
            (
                e.tag,
                e.attributes.get("title"),
                e.nodes,
                [(a.nodes,) for a in e.all("a")],
            )
            for e in brute_force.parse_html(html).all()
        ]
        assert actual == expected, html
