"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Questions and answers are normalised to lower-case words separated by single spaces, then split into
anchors of half a window, so that every window contains a complete anchor. All anchors go into one
automaton, which therefore needs one state per benchmark character rather than one per window
covering that character. Each document is normalised the same way and scanned once. Each anchor
match is extended along its item to check whether it spans a full window, and is then mapped back to
offsets in the original text.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, repeat

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import column
from fitloom.llm.texts import (
    slice_by_size,
    make_text_udf,
    whole_text,
    with_struct_fields,
)
from fitloom.operators.ordering import range_partition_and_sort, with_running_totals
from fitloom.sources.sinks import stage_table

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many of its words is a hit.
WORDS_PER_HIT = 20
# An automaton uses about 40 bytes per byte of benchmark text, and twice that while loading.
AUTOMATON_TEXT_BYTES = 4 << 20
MATCH_BATCH_SIZE = 1 << 16
# Sentinel word ids that end a match: the item separator and out-of-vocabulary words.
ITEM_END, FOREIGN = -1, -2

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

PASSAGES_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, passages {PASSAGES_SCHEMA}"
)


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_BYTE_NORMALIZATION_TABLE).split()


def _join_with_padding(words: Sequence[bytes]) -> str:
    """Join words with a space on both sides of each, so that only whole words can match."""
    return b" ".join([b"", *words, b""]).decode()


def _get_anchor_ranges(num_words: int, window: int) -> list[tuple[int, int]]:
    """Return word ranges such that every window of an item contains at least one of them."""
    if num_words < window:
        return [(0, num_words)]
    length = (window + 1) // 2
    return [
        (end - length, end) for end in range(length, num_words + 1, window - length + 1)
    ]


class BenchmarkAutomaton:
    """Finds word sequences of at least one window that a text shares with `(id, text)` items."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int) -> None:
        self._window = window
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._numbers: dict[bytes, int] = {}
        self._item_ids: list[str] = []
        word_ids, postings = [ITEM_END], []
        for item_id, text in sorted(set(map(tuple, items))):
            if not (words := _words(text)):
                continue
            min_length = min(window, len(words))
            for start, end in _get_anchor_ranges(len(words), window):
                pattern = _join_with_padding(words[start:end])
                if (anchor_id := self._automaton.get(pattern, len(postings))) == len(
                    postings
                ):
                    self._automaton.add_word(pattern, anchor_id)
                    postings.append([])
                postings[anchor_id].append(
                    (len(self._item_ids), len(word_ids) + end, min_length)
                )
            word_ids += [
                self._numbers.setdefault(word, len(self._numbers)) for word in words
            ]
            word_ids.append(ITEM_END)
            self._item_ids.append(item_id)
        self._automaton.make_automaton()
        self._numbered = np.array(word_ids, np.int32)
        # One posting per anchor occurrence: item index, end offset in `_numbered`, item's window.
        self._sources = np.array(list(chain.from_iterable(postings)), np.int32)
        self._first_source = np.cumsum([0, *map(len, postings)])

    def __len__(self) -> int:
        """Return the number of automaton states."""
        return self._automaton.get_stats()["nodes_count"]

    def _scan(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the exclusive end word index and the anchor id of each anchor match."""
        padded_text = _join_with_padding(words)
        end_word = 0
        offset = 1
        for last_index, anchor_id in (
            self._automaton.iter(padded_text) if self._item_ids else ()
        ):
            end_word += padded_text.count(" ", offset, last_index + 1)
            offset = last_index + 1
            yield end_word, anchor_id

    def _agreeing(
        self,
        word_ids: np.ndarray,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Count consecutive equal words at `offsets` from each pair of text and item positions."""
        text_word_ids = word_ids.take(text_pos[:, None] + offsets, mode="clip")
        is_match = text_word_ids == self._numbered.take(
            item_pos[:, None] + offsets, mode="clip"
        )
        return np.logical_and.accumulate(is_match, axis=1).sum(axis=1)

    def find(self, words: Sequence[bytes]) -> tuple[set[tuple[int, int]], set[str]]:
        """Return word ranges that exactly cover the matched windows, and the matched item ids."""
        ranges, item_ids = set(), set()
        if not (matches := list(self._scan(words))):
            return ranges, item_ids
        ends, anchor_ids = np.transpose(matches)
        word_ids = np.array(
            [FOREIGN, *map(self._numbers.get, words, repeat(FOREIGN)), FOREIGN]
        )
        posting_starts = self._first_source[anchor_ids]
        offsets = np.arange(self._window)
        counts = self._first_source[anchor_ids + 1] - posting_starts
        for batch in slice_by_size(counts, MATCH_BATCH_SIZE):
            anchor_ends = np.repeat(ends[batch], counts[batch])
            shifts = np.repeat(
                posting_starts[batch] + counts[batch] - counts[batch].cumsum(),
                counts[batch],
            )
            item_indices, item_pos, min_lengths = self._sources[
                np.arange(len(anchor_ends)) + shifts
            ].T
            match_starts = anchor_ends - self._agreeing(
                word_ids, anchor_ends + 1, item_pos, -1 - offsets
            )
            match_ends = anchor_ends + self._agreeing(
                word_ids, anchor_ends + 1, item_pos, offsets
            )
            spans_window = match_ends - match_starts >= min_lengths
            ranges.update(
                zip(
                    match_starts[spans_window].tolist(),
                    match_ends[spans_window].tolist(),
                )
            )
            item_ids.update(
                self._item_ids[index] for index in np.unique(item_indices[spans_window])
            )
        return ranges, item_ids


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _compute_overlap(
    automaton: BenchmarkAutomaton,
    text: str,
    known_items: list[str],
    known_passages: list[dict],
) -> tuple:
    """Compute the `OVERLAP_SCHEMA` fields for one text, including matches from earlier automata."""
    words = _words(text)
    hits, item_ids = automaton.find(words)
    hits.update(
        (passage["first_word"], passage["end_word"]) for passage in known_passages
    )
    spans = [word.span() for word in WORD.finditer(text)] if hits else []
    passages = [
        (start, end, spans[start][0], spans[end - 1][1])
        for start, end in _merge_ranges(hits)
    ]
    n_hit = sum(end - start for start, end, *_ in passages)
    return len(words), n_hit, sorted(item_ids.union(known_items)), passages


def _split_by_size(items_df: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the items into shards that exceed `shard_bytes` by less than one item."""
    sized_df = items_df.withColumn(
        "bytes", F.octet_length("item_id") + F.octet_length("text")
    )
    num_shards = math.ceil((sized_df.agg(F.sum("bytes")).first()[0] or 0) / shard_bytes)
    if num_shards <= 1:
        return [items_df]
    totals_df = with_running_totals(
        range_partition_and_sort(sized_df, "text"), {"bytes_so_far": "bytes"}
    )
    shard_id = F.floor((F.col("bytes_so_far") - 1) / shard_bytes)
    return [
        totals_df.filter(shard_id == i).select(items_df.columns)
        for i in range(num_shards)
    ]


def mark_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    text: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the `item_text_cols` of a benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A
    window is `window` consecutive words of an item text, or all of them if there are fewer. A
    word is a hit if it lies inside any occurrence of a window. The added columns are:

        n_words, n_hit    the document's total word count and hit count
        item_ids          the sorted, distinct ids of the matched items, as strings
        passages          the maximal runs of hits, as word ranges and code point ranges
        contaminated      whether at least one word in `words_per_hit` is a hit

    Null and empty texts have no words, so such documents are clean and such items match nothing.
    A null item id is reported as the empty string. Duplicate items count once, duplicate documents
    are each marked, and existing columns with the output names are overwritten. An empty benchmark
    leaves all documents clean. Texts are scanned in full, regardless of length.

    Documents are never shuffled. The benchmark's size is checked before it is broadcast: above
    `automaton_text_bytes` it is sharded across several automata, each of which costs one more scan.
    """
    spark = documents_df.sparkSession
    items_df = benchmark_df.select(
        whole_text(item_id_col).alias("item_id"),
        F.explode(F.array(*map(whole_text, item_text_cols))).alias("text"),
    ).filter(F.col("text") != "")

    marked_df = documents_df
    known_matches = (F.array().cast("array<string>"), F.array().cast(PASSAGES_SCHEMA))
    for shard_id, shard_df in enumerate(_split_by_size(items_df, automaton_text_bytes)):
        if shard_id:
            marked_df = stage_table(marked_df, "contamination")
        automaton = BenchmarkAutomaton(shard_df.collect(), window)
        overlap_udf = make_text_udf(
            spark, partial(_compute_overlap, automaton), OVERLAP_SCHEMA
        )
        marked_df = with_struct_fields(marked_df, overlap_udf(text, *known_matches))
        known_matches = column("item_ids"), column("passages")
    n_hit = F.col("n_hit")
    return marked_df.withColumn(
        "contaminated", (n_hit > 0) & (words_per_hit * n_hit >= F.col("n_words"))
    )
