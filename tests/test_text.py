"""Tests for text cleaning, tokenization and stemming. All text and malformed HTML is synthetic."""

import random
import re
import sys
import time
import unicodedata
from html.entities import html5

import pytest

from fitloom.functions import text
from tests.support import evaluate_expression


def assert_expression_results(spark, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, "string")))
        == cases
    )


def test_strip_html_removes_markup_without_adding_whitespace(spark):
    cases = {
        "good<br />film &amp; cast": "goodfilm & cast",
        "a<!-- <b> \n -->b": "ab",
        "a<SCRIPT type='x'>if (1 < 2) '<b>'</Script >b": "ab",
        "a<style>p > b {}</style>b<style>c</style>": "ab",
        "a<script>never closed": "anever closed",
        "a<!-- never closed > b": "a b",
        "a<scripted>b</script>c": "abc",
        "<!-- <script> -->kept</script>": "kept",
        "1 < 2, <3 and 4 > 3": "1 < 2, <3 and 4 > 3",
        "open <b": "open <b",
        "": "",
        None: None,
    }
    assert_expression_results(spark, text.strip_html("x"), cases)
    assert_expression_results(
        spark, text.strip_html("x", separator="$"), {"good<br>film": "good$film"}
    )


def test_strip_html_matches_reference_regex(spark):
    fragments = [
        "<!--",
        "-->",
        "<!-->",
        "<script>",
        "</script >",
        "<STYLE",
        "</style>",
        *"<>a-é\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    reference_regex = re.compile(text.MARKUP.replace("*+", "*"))
    assert_expression_results(
        spark,
        text.strip_html("x"),
        {item: reference_regex.sub("", item) for item in texts},
    )


def test_strip_html_handles_large_unclosed_markup_within_time_limit(spark):
    fragment_cases = {
        "<!-- >a": "a",
        "<script>b": "b",
        "<style>c": "c",
        "<a ": "<a ",
        "<!--": "<!--",
    }
    start_time = time.monotonic()
    cases = {
        fragment * 200_000: expected * 200_000
        for fragment, expected in fragment_cases.items()
    }
    assert_expression_results(spark, text.strip_html("x"), cases)
    assert time.monotonic() - start_time < 60


def test_strip_html_decodes_entities_once(spark):
    cases = {
        "&amp;lt;": "&lt;",
        "&lt;b&gt;bold": "<b>bold",
        "&#39;&#xEF;&#X41;&#127916;&#150;": "'ïA🎬–",
        "&zzq; &amp &notit; &; Q&A": "&zzq; &amp &notit; &; Q&A",
        "&am<b>p;": "&",
        "a&#1;b&#127;c&#xFFFF;d": "a\x01b\x7fc\uffffd",
        "&#0;&#xD800;&#" + "9" * 5000 + ";": "\N{REPLACEMENT CHARACTER}" * 3,
    }
    named_entities = {
        f"&{name}": decoded for name, decoded in html5.items() if name.endswith(";")
    }
    assert_expression_results(spark, text.strip_html("x"), cases | named_entities)


def test_sentences_do_not_end_at_abbreviations_or_initials(spark):
    cases = {
        "Mr. J. Doe left.  Why?\nNo idea!": ["Mr. J. Doe left.", "Why?", "No idea!"],
        "Cats vs. dogs, e.g. Rex. mr. Lower": [
            "Cats vs. dogs, e.g. Rex.",
            "mr.",
            "Lower",
        ],
        "On TV. In 3D. (Dr. No) exg. End": ["On TV.", "In 3D.", "(Dr. No) exg.", "End"],
        "Plan B! Wait... 7.5 stars.": ["Plan B!", "Wait...", "7.5 stars."],
        '"Done." she said. Next': ['"Done." she said. Next'],
        " \t\r\n": [],
        None: [],
    }
    assert_expression_results(spark, text.split_sentences("x"), cases)


def test_clean_text_preserves_token_order_and_duplicates(spark):
    cases = {
        "<b>The café</b> is GOOD, good!": ["caf", "good", "good"],
        "don't 80s \N{KELVIN SIGN}ing": ["don", "t", "80s", "ing"],
        "the is": [],
        "": [],
        None: [],
    }
    assert_expression_results(spark, text.clean_text("x", ["the", "is"]), cases)


def test_clean_text_by_sentence_preserves_empty_sentences(spark):
    cases = {"Good film. The! Bad<br>end": [["good", "film"], [], ["badend"]], None: []}
    assert_expression_results(
        spark, text.clean_text("x", ["the"], by_sentence=True), cases
    )


def test_clean_text_does_not_truncate_long_input(spark):
    long_text = "Some <i>words</i> here. " * 50_000 + "Finale"
    (tokens,) = evaluate_expression(
        spark, text.clean_text("x", by_sentence=True), [long_text], "string"
    )
    assert len(tokens) == 50_001 and tokens[-1] == ["finale"]


def test_basic_cleaning_and_tokenization_helpers(spark):
    assert_expression_results(
        spark, text.keep_alphanumeric("x"), {" a-b, é9! ": "a b   9", None: None}
    )
    assert_expression_results(
        spark,
        text.tokenize("x"),
        {"One two\tTHREE,": ["one", "two", "three,"], " ": []},
    )
    assert_expression_results(
        spark, text.strip_quotes("x"), {'"r1_"9"': "r1_9", None: None}
    )
    assert_expression_results(
        spark, text.join_tokens(text.tokenize("x")), {"a  b": "a b", None: ""}
    )


def test_extract_terms_matches_two_or_more_word_characters(spark):
    cases = {
        "Café a né ab_1 <br> 影灯 éte": ["café", "né", "ab_1", "br", "影灯", "te"],
        None: [],
    }
    assert_expression_results(spark, text.extract_terms("x"), cases)
    unaccented_terms = text.extract_terms("x", ["the"], without_accents=True)
    assert_expression_results(
        spark, unaccented_terms, {"Thé Café éte": ["cafe", "ete"]}
    )


def test_strip_accents_matches_unicodedata_for_all_characters(spark):
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "a".join(chars[start : start + 4096]) for start in range(0, len(chars), 4096)
    ]
    expected = [
        "".join(
            c
            for c in unicodedata.normalize("NFKD", item)
            if not unicodedata.combining(c)
        )
        for item in texts
    ]
    assert (
        evaluate_expression(spark, text.strip_accents("x"), texts, "string") == expected
    )
    assert_expression_results(
        spark,
        text.strip_accents("x"),
        {"ﬁancé ｚ ßø🎬 <B>": "fiance z ßø🎬 <B>", "": "", None: None},
    )


def test_words_are_normalized_before_stemming(spark):
    cases = {
        "Good<br />FILM_noir r2d2x the &amp; éé ééé": [
            "good",
            "film",
            "noir",
            "rdx",
            "amp",
            "ééé",
        ],
        "one <3 two > three<>four": ["one", "three", "four"],
        "🎬🎬 🎬🎬🎬": ["🎬🎬🎬"],
        None: [],
    }
    assert_expression_results(spark, text.normalized_words("x", ["the"]), cases)


# Words from Porter's paper, mapped to their final stems after all steps of the algorithm.
EXPECTED_STEMS = dict(pair.split(":") for pair in """
    caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster bled:bled
    motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan
    falling:fall hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky
    relational:relat conditional:condit rational:ration digitizer:digit conformabli:conform
    vietnamization:vietnam operator:oper feudalism:feudal decisiveness:decis hopefulness:hope
    sensibiliti:sensibl triplicate:triplic formative:form electrical:electr goodness:good
    revival:reviv allowance:allow replacement:replac adoption:adopt opinion:opinion
    probate:probat rate:rate cease:ceas controlling:control roll:roll generalizations:gener
    oscillators:oscil possibly:possibli analogy:analogi syzygy:syzygi toying:toi
    """.split())
