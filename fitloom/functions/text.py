"""Text cleaning, sentence splitting and tokenization.

All functions use built-in Spark expressions except HTML entity decoding and accent stripping,
which need character tables that Spark lacks and run as Arrow UDFs.
"""

import html
import re
import unicodedata
from collections.abc import Callable, Collection
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fitloom.functions.columns import ColumnOrName, column

# Matches a comment, a script or style element with its content, or any other tag.
MARKUP = (
    r"(?is)<(?:!--.*?-->|(script|style)(?=[\s/>])[^>]*+>.*?</\1\s*>|[a-z/!][^>]*+>)"
)
# Maps comment, script and style openers (the text after `<`) to their closing patterns.
CLOSING_TAG_PATTERNS = {
    "!--": "-->",
    "script": r"</script\s*+>",
    "style": r"</style\s*+>",
}
# Matches a decimal, hexadecimal or named HTML entity.
ENTITY = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"
# A period after one of these words, or after a single capital letter, does not end a sentence.
ABBREVIATIONS = ("Mr", "Mrs", "Ms", "Dr", "St", "vs", "e.g", "i.e")

WHITESPACE_CHARS = " \t\r\n"
NON_ASCII = r"[^\x00-\x7f]+"
TERM = r"[\p{L}\p{N}_]{2,}"


def _substitute(
    text: Column,
    pattern: str,
    replacement: Callable[[re.Match], str],
    may_match: Column,
) -> Column:
    """Replace regex matches using a callback. Only texts that `may_match` are sent to Python."""
    regex = re.compile(pattern)

    @F.arrow_udf(StringType())
    def substitute(texts: pa.Array) -> pa.Array:
        replaced = [item and regex.sub(replacement, item) for item in texts.to_pylist()]
        return pa.array(replaced, texts.type)

    return F.coalesce(substitute(F.when(may_match, text)), text)


def _decode_entity(match: re.Match) -> str:
    entity = match.group()
    if not entity.startswith("&#"):
        return html5.get(entity[1:], entity)
    digits, base = (entity[3:-1], 16) if entity[2] in "xX" else (entity[2:-1], 10)
    try:
        # html.unescape drops control characters and noncharacters, which HTML preserves.
        return html.unescape(entity) or chr(int(digits, base))
    except ValueError:
        # Python refuses to parse integers with thousands of digits; treat them as invalid code points.
        return "\N{REPLACEMENT CHARACTER}"


def _strip_combining_marks(match: re.Match) -> str:
    decomposed = unicodedata.normalize("NFKD", match.group())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def strip_quotes(text: ColumnOrName) -> Column:
    """Remove all double quotes from the text."""
    return F.replace(column(text), F.lit('"'))


def _rewrite_unclosed_tags(text: Column) -> Column:
    """Rewrite comment, script and style openers after their last closing tag as plain tags.

    Finding the last closing tag once avoids rescanning the remaining text for every opener.
    """
    for opener, closing_pattern in CLOSING_TAG_PATTERNS.items():
        text = F.regexp_replace(
            text, rf"(?is)\G(?:\A.*{closing_pattern})?+.*?<(?={opener})", "$0x"
        )
    return text


def strip_html(text: ColumnOrName, separator: str = "") -> Column:
    """Replace tags, comments, scripts and styles with `separator`, then decode entities once.

    Unknown entities, entities without a semicolon and any `<` that opens no tag are preserved.
    An unclosed comment, script or style is treated as a tag. Runtime is linear in text length.
    """
    raw_text = column(text)
    escaped_separator = re.sub(r"[\\$]", r"\\\g<0>", separator)
    trailing_text = F.substring_index(raw_text, ">", -1)
    markup = F.left(raw_text, F.length(raw_text) - F.length(trailing_text))
    has_content_tags = raw_text.rlike(f"<(?i:{'|'.join(CLOSING_TAG_PATTERNS)})")
    normalized_markup = F.when(
        has_content_tags, _rewrite_unclosed_tags(markup)
    ).otherwise(markup)
    plain_text = F.concat(
        F.regexp_replace(normalized_markup, MARKUP, escaped_separator), trailing_text
    )
    return _substitute(plain_text, ENTITY, _decode_entity, raw_text.contains("&"))


def strip_accents(text: ColumnOrName) -> Column:
    """Apply Unicode NFKD normalization and remove combining marks."""
    raw_text = column(text)
    return _substitute(
        raw_text,
        NON_ASCII,
        _strip_combining_marks,
        F.octet_length(raw_text) > F.length(raw_text),
    )


def split_sentences(
    text: ColumnOrName, abbreviations: Collection[str] = ABBREVIATIONS
) -> Column:
    """Split text into trimmed sentences at whitespace following `.`, `!` or `?`.

    Abbreviations and initials do not end a sentence. Null or blank text yields an empty array.
    """
    abbrev_pattern = "|".join([*map(re.escape, abbreviations), "[A-Z]"])
    boundary_pattern = (
        rf"[{WHITESPACE_CHARS}](?<=[.!?].)(?<!(?<![A-Za-z0-9])(?:{abbrev_pattern})\..)"
    )
    sentences = F.split(F.coalesce(column(text), F.lit("")), f"(?s){boundary_pattern}")
    return F.array_remove(
        F.transform(sentences, lambda s: F.btrim(s, F.lit(WHITESPACE_CHARS))), ""
    )


def keep_alphanumeric(text: ColumnOrName) -> Column:
    """Replace every character except ASCII letters and digits with a space, then trim."""
    # Java matches this named class several times faster than the equivalent three ranges.
    return F.trim(F.regexp_replace(column(text), r"[^\p{Alnum} ]", " "))


def tokenize(text: ColumnOrName) -> Column:
    """Lowercase the text and split on whitespace. Null or blank text yields an empty array."""
    return _extract_matches(F.lower(column(text)), r"(?U)\S+")


def remove_stop_words(tokens: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving token order and duplicates."""
    if not stop_words:
        return column(tokens)
    return F.filter(column(tokens), lambda token: ~token.isin(sorted(stop_words)))


def join_tokens(tokens: ColumnOrName) -> Column:
    """Join tokens into a space-separated string."""
    return F.array_join(column(tokens), " ")


def clean_text(
    text: ColumnOrName, stop_words: Collection[str] = (), by_sentence: bool = False
) -> Column:
    """Extract lowercase ASCII tokens without markup or stop words, optionally per sentence."""

    def extract_tokens(plain_text: Column) -> Column:
        return remove_stop_words(tokenize(keep_alphanumeric(plain_text)), stop_words)

    plain_text = strip_html(text)
    return (
        F.transform(split_sentences(plain_text), extract_tokens)
        if by_sentence
        else extract_tokens(plain_text)
    )


def normalized_words(text: ColumnOrName, stop_words: Collection[str] = ()) -> Column:
    """Extract lowercase words of at least three characters for stemming, excluding stop words.

    Tags and ASCII punctuation act as delimiters; digits are removed without splitting words.
    """
    stripped_text = F.regexp_replace(F.lower(column(text)), r"<[^>]++>|\p{Punct}", " ")
    words = _extract_matches(
        F.regexp_replace(stripped_text, "[0-9]+", ""), r"(?U)\S{3,}"
    )
    return remove_stop_words(words, stop_words)


def extract_terms(
    text: ColumnOrName, stop_words: Collection[str] = (), without_accents: bool = False
) -> Column:
    """Extract bag-of-words terms: lowercase runs of two or more letters, numbers or underscores."""
    normalized_text = F.lower(column(text))
    if without_accents:
        normalized_text = strip_accents(normalized_text)
    return remove_stop_words(_extract_matches(normalized_text, TERM), stop_words)
