"""Main text extraction from web pages using per-host wrapper induction.

Each page is aligned with a pivot page from its host, which assigns its text blocks to slots.
Slots are then classified using per-host statistics: constant text is template boilerplate, a slot
with high link density is a menu, and the slot with the most variable text marks the article.
Pages are never grouped by host: they are aligned map-side, and only counts are shuffled.
"""

import json
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.execution import materialize
from fitloom.functions.columns import column
from fitloom.llm.dom import parse_page
from fitloom.llm.texts import (
    make_batch_udf,
    make_text_udf,
    whole_text,
    with_struct_fields,
)
from fitloom.llm.tree_matching import (
    Shape,
    align_page,
    get_page_shape,
    make_tree_matcher,
)
from fitloom.operators.joins import lookup_join
from fitloom.sources.sinks import stage_table

# Minimum page count, and fraction of the pages with that slot, for a text to count as constant.
MIN_CONSTANT_PAGES = 3
MIN_CONSTANT_SHARE = 0.8
# Minimum fraction of a host's pages a slot must appear on to be in the wrapper. This caps wrapper
# size at 100 times an average page. Rarer slots are scored from each page's own content.
MIN_SLOT_SHARE = 0.01
MAX_LINK_SHARE = 0.5
# Main text score multiplier for text that is marked up as an article.
ARTICLE_WEIGHT = 20

HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#\s]*)"
ALIGNED_SCHEMA = (
    "blocks array<struct<slot: long, text: string>>, uses array<struct<slot: long, "
    "first_block: int, end_block: int, in_article: boolean, chars: long, link_chars: long>>"
)


def _deserialize_shape(plain: list) -> Shape:
    return Shape(plain[0], tuple(map(_deserialize_shape, plain[1])))


def _align(pages: pa.Array, pivots: pa.Array) -> list[tuple]:
    matcher = make_tree_matcher()
    load_shape = cache(lambda pivot: pivot and _deserialize_shape(json.loads(pivot)))
    alignments = (
        align_page(parse_page(page), load_shape(pivot), matcher)
        for page, pivot in zip(pages.to_pylist(), pivots.to_pylist())
    )
    return [(blocks, list(map(vars, slot_uses))) for blocks, slot_uses in alignments]


def _select_pivots(pages: DataFrame) -> DataFrame:
    """Return the shape of the non-empty page with the lowest hash for each host."""
    shape_udf = make_text_udf(
        pages.sparkSession,
        lambda page: json.dumps(get_page_shape(parse_page(page))),
        "string",
    )
    hashed_df = pages.filter((F.col("host") != "") & (F.col("html") != ""))
    hashed_df = hashed_df.select("host", "html", F.xxhash64("html").alias("hash"))
    min_hash_df = materialize(
        hashed_df.groupBy("host").agg(F.min("hash").alias("hash"))
    )
    pivots_df = lookup_join(
        hashed_df, min_hash_df, ["host", "hash"], "inner"
    ).dropDuplicates(["host"])
    return materialize(pivots_df.select("host", shape_udf("html").alias("pivot")))


def _text_key(block: Column) -> Column:
    return F.xxhash64(block["slot"], block["text"])


def induce_wrappers(aligned_df: DataFrame) -> DataFrame:
    """Build each host's `wrapper`, mapping slots to mean `varying` length, `is_menu`, `constants`.

    Pages with identical text are deduplicated so that copied articles are not treated as template.
    """
    text_stats = F.transform(
        "blocks",
        lambda block: F.struct(
            block["slot"].alias("slot"),
            _text_key(block).alias("text_key"),
            F.length(block["text"]).alias("length"),
        ),
    )
    pages = materialize(
        aligned_df.filter(F.col("host") != "")
        .select("host", "uses", F.array_distinct(text_stats).alias("texts"))
        .distinct()
    )
    host_counts_df = materialize(
        pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    slot_stats_df = (
        pages.select("host", F.inline("uses"))
        .groupBy("host", "slot")
        .agg(
            F.count("*").alias("pages"),
            F.sum("chars").alias("chars"),
            F.sum("link_chars").alias("link_chars"),
        )
    )
    slot_stats_df = lookup_join(
        materialize(slot_stats_df), host_counts_df, ["host"], "inner"
    ).filter(F.col("pages") >= MIN_SLOT_SHARE * F.col("host_pages"))
    constants_df = (
        pages.select("host", F.inline("texts"))
        .groupBy("host", "slot", "text_key", "length")
        .count()
        .filter(F.col("count") >= MIN_CONSTANT_PAGES)
        .join(slot_stats_df, ["host", "slot"])
        .filter(F.col("count") >= MIN_CONSTANT_SHARE * F.col("pages"))
        .groupBy("host", "slot")
        .agg(
            F.collect_list("text_key").alias("constants"),
            F.sum(F.col("count") * F.col("length")).alias("constant_chars"),
        )
    )
    boilerplate_chars = F.greatest("link_chars", "constant_chars")
    constant_share = F.coalesce("constant_chars", F.lit(0)) / F.col("chars")
    slot_rule = F.struct(
        ((F.col("chars") - boilerplate_chars) / F.col("pages")).alias("varying"),
        (F.col("link_chars") > MAX_LINK_SHARE * F.col("chars")).alias("is_menu"),
        # A mostly, but not entirely, constant slot holds near-duplicates of one article.
        ((constant_share >= 0.5) & (constant_share < 1)).alias("is_copied"),
        "constants",
    )
    return materialize(
        slot_stats_df.join(constants_df, ["host", "slot"], "left")
        .groupBy("host")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", slot_rule))).alias(
                "wrapper"
            )
        )
    )


def apply_wrappers(pages: DataFrame) -> DataFrame:
    """Add a `text` column extracted from each page's `blocks`, `uses` and nullable `wrapper`."""

    def get_rule(item: Column) -> Column:
        return F.try_element_at("wrapper", item["slot"])

    def score_slot_use(slot_use: Column) -> Column:
        varying = F.coalesce(
            get_rule(slot_use)["varying"], slot_use["chars"] - slot_use["link_chars"]
        )
        score = varying * F.when(slot_use["in_article"], ARTICLE_WEIGHT).otherwise(1)
        return F.struct(score, -slot_use["first_block"], slot_use.alias("use"))

    main = F.col("main")

    def is_content(block: Column) -> Column:
        is_constant = F.array_contains(get_rule(block)["constants"], _text_key(block))
        is_template = get_rule(block)["is_menu"] | (
            is_constant & ~get_rule(main)["is_copied"]
        )
        return ~is_template.eqNullSafe(True)

    article = F.slice(
        "blocks", main["first_block"] + 1, main["end_block"] - main["first_block"]
    )
    main_slot_df = pages.withColumn(
        "main", F.array_max(F.transform("uses", score_slot_use))["use"]
    )
    return main_slot_df.withColumn(
        "text", F.concat_ws(" ", F.filter(article, is_content)["text"])
    )


def extract_main_text(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Replace each page's `html` with a `text` column holding the article without boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space in page order. Pages are never truncated, and null or empty pages produce
    an empty string. A page with no host, or the only page on its host, is scored from its own
    markup. Ties go to the first article. Duplicate rows are preserved but count once towards the
    wrapper. Other columns are preserved, except for an existing `text` column.
    """
    other_cols = [
        column(name)
        for name in pages.columns
        if name.lower() not in (html.lower(), "text")
    ]
    with_host_df = pages.select(
        F.struct(*other_cols).alias("page"),
        F.lower(F.regexp_extract(whole_text(url), HOST, 1)).alias("host"),
        column(html).cast("string").alias("html"),
    )
    align_udf = make_batch_udf(pages.sparkSession, _align, ALIGNED_SCHEMA)
    with_pivot_df = lookup_join(with_host_df, _select_pivots(with_host_df), ["host"])
    aligned_df = with_struct_fields(
        with_pivot_df, align_udf("html", F.col("pivot"))
    ).drop("html", "pivot")
    aligned_df = stage_table(aligned_df, "aligned-pages")
    with_wrapper_df = lookup_join(aligned_df, induce_wrappers(aligned_df), ["host"])
    return apply_wrappers(with_wrapper_df).select("page.*", "text")
