"""Detect benchmark contamination with an Aho-Corasick automaton, in a single scan per text.

Documents and benchmark items are normalised the same way: A-Z is lowercased, and each run of
non-alphanumeric ASCII characters becomes one space. The patterns are the word n-grams of each
question and answer. A field with at least one word but fewer than n is used as a single pattern.

If the automaton would not fit in worker memory, the benchmark is split into chunks, with one scan
per chunk and identical results. Only the matches from those scans are materialised and merged.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm import batches
from starcast.llm.words import NON_ALNUM_TRANSLATION, SPACE, Words
from starcast.operators.joins import lookup_join
from starcast.session import checkpoint, scratch_table

WINDOW_WORDS = 10

# Every Python worker holds the automaton, which takes up to about 500 times the size of its items.
MAX_BENCHMARK_BYTES = 2 * 2**20

FINDINGS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "spans": "array<struct<start: bigint, end: bigint>>",
}

# Scans also return each span's first and last word index, which are used to merge multiple scans.
SCAN_FIELDS = FINDINGS | {"word_ranges": "array<struct<first: bigint, last: bigint>>"}
SCAN = ", ".join(f"{name} {dtype}" for name, dtype in SCAN_FIELDS.items())

Item = tuple[str | None, str]


def _to_char_offsets(
    words: Words, positions: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Convert byte positions in the buffer to code point offsets in the original texts."""
    continuations = np.flatnonzero(words.data >> 6 == 2)
    doc_starts = words.text_offsets[doc_indices] + 1
    skipped = np.searchsorted(continuations, positions) - np.searchsorted(
        continuations, doc_starts
    )
    return positions - doc_starts - skipped


def _build_scan_results(
    words: Words,
    doc_indices: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    item_ids: list[set[str]],
) -> pa.Array:
    """Build each text's SCAN_FIELDS from its item ids and matches, merging overlapping matches."""
    order = np.argsort(first)
    first = first[order]
    max_last = np.maximum.accumulate(last[order])
    span_starts = np.flatnonzero(first > np.r_[-1, max_last][:-1])
    doc_indices = doc_indices[order][span_starts]
    first = first[span_starts]
    last = np.maximum.reduceat(max_last, span_starts)
    spans = batches.struct_array(
        start=_to_char_offsets(words, words.starts[first], doc_indices),
        end=_to_char_offsets(words, words.ends[last], doc_indices),
    )
    doc_starts = words.word_offsets[doc_indices]
    word_ranges = batches.struct_array(first=first - doc_starts, last=last - doc_starts)
    offsets = np.searchsorted(doc_indices, np.arange(len(item_ids) + 1))
    return batches.struct_array(
        n_words=words.counts,
        n_hit=np.bincount(doc_indices, last - first + 1, len(item_ids)).astype(
            np.int64
        ),
        item_ids=pa.array(list(map(sorted, item_ids)), pa.list_(pa.string())),
        spans=batches.list_array(offsets, spans),
        word_ranges=batches.list_array(offsets, word_ranges),
    )


@dataclass
class BenchmarkScanner:
    """Matches texts against benchmark (id, text) pairs. Each worker builds the automaton once."""

    items: list[Item]
    window: int

    @cached_property
    def _patterns(self) -> tuple[ahocorasick.Automaton, np.ndarray, list[set[str]]]:
        """The automaton, along with each pattern's word count and item ids."""
        ids_by_pattern = defaultdict(set)
        for item_id, text in self.items:
            words = text.encode().translate(NON_ALNUM_TRANSLATION).split()
            for start in range(max(len(words) - self.window + 1, bool(words))):
                ids_by_pattern[
                    b" %s " % b" ".join(words[start : start + self.window])
                ].add(item_id)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(ids_by_pattern):
            automaton.add_word(pattern.decode("latin-1"), pattern_id)
        automaton.make_automaton()
        word_counts = np.array(
            [pattern.count(b" ") - 1 for pattern in ids_by_pattern], np.int64
        )
        return (
            automaton,
            word_counts,
            [item_ids - {None} for item_ids in ids_by_pattern.values()],
        )

    def _matches(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return the pattern id, document index, and first and last word index of every match."""
        automaton, word_counts, _ = self._patterns
        in_word = words.data != SPACE
        normalised = (
            words.data[in_word | np.r_[True, in_word[:-1]]].tobytes().decode("latin-1")
        )
        matches = chain.from_iterable(
            automaton.iter(normalised) if len(word_counts) else ()
        )
        ends, pattern_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
        last = np.searchsorted(np.cumsum(words.ends - words.starts + 1), ends)
        first = last - word_counts[pattern_ids] + 1
        doc_indices = np.searchsorted(words.word_offsets, last, "right") - 1
        within_doc = first >= words.word_offsets[doc_indices]
        return (
            pattern_ids[within_doc],
            doc_indices[within_doc],
            first[within_doc],
            last[within_doc],
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Scan each text for benchmark matches and return its SCAN_FIELDS."""
        words = Words.split(texts, NON_ALNUM_TRANSLATION)
        pattern_ids, doc_indices, first, last = self._matches(words)
        item_ids = [set() for _ in range(len(texts))]
        for doc_index, pattern_id in set(
            zip(doc_indices.tolist(), pattern_ids.tolist())
        ):
            item_ids[doc_index] |= self._patterns[2][pattern_id]
        return _build_scan_results(words, doc_indices, first, last, item_ids)


def _merge_scans(
    texts: pa.Array, word_ranges: pa.Array, item_ids: pa.Array
) -> pa.Array:
    """Merge matches from multiple scans into each text's SCAN_FIELDS. Null means no matches."""
    words = Words.split(texts, NON_ALNUM_TRANSLATION)
    doc_indices = batches.lengths_to_parent_indices(
        word_ranges.value_lengths().fill_null(0).to_numpy()
    )
    doc_starts = words.word_offsets[doc_indices]
    first, last = (
        doc_starts + indices.to_numpy() for indices in word_ranges.flatten().flatten()
    )
    return _build_scan_results(
        words,
        doc_indices,
        first,
        last,
        [set(ids or ()) for ids in item_ids.to_pylist()],
    )


def _parts(items: DataFrame, size: int, max_bytes: int) -> Iterator[list[Item]]:
    """Lazily fetch items in chunks of at most `max_bytes`. An oversized item gets its own chunk."""
    chunk, chunk_bytes = [], 0
    for item in checkpoint(
        items.repartition(math.ceil(size / max_bytes))
    ).toLocalIterator():
        if chunk and chunk_bytes + item.size > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item.id, item.text))
        chunk_bytes += item.size
    yield chunk


def _scan(docs: DataFrame, text: str, items: list[Item], window: int) -> Column:
    scanner = BenchmarkScanner(items, window)
    return batches.make_text_udf(docs.sparkSession, scanner.scan, SCAN)(text)


def _scan_by_parts(
    docs: DataFrame, text: str, chunks: Iterable[list[Item]], window: int
) -> tuple[DataFrame, Column]:
    """Return the documents with two helper columns, and a column expression for the merged scans.

    Matches are keyed by text digest, so duplicate texts store at most one result per chunk.
    """
    prefix = "_" * max(map(len, docs.columns))
    digest_col = f"{prefix}digest"
    hits_col = f"{prefix}hits"
    keyed = docs.withColumn(digest_col, F.unhex(F.sha2(text, 256)))

    def materialise_hits(chunk: list[Item]) -> DataFrame:
        scanned = keyed.select(
            digest_col, _scan(docs, text, chunk, window).alias("scan")
        )
        # A row filter on the scan would be pushed below this projection and run the UDF twice.
        hits = F.filter(F.array("scan"), lambda scan: scan["n_hit"] > 0)
        matched = scanned.select(digest_col, F.inline_outer(hits)).filter(
            F.isnotnull("n_hit")
        )
        return scratch_table(
            matched.select(digest_col, "word_ranges", "item_ids").distinct()
        )

    aggs = (
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("word_ranges", "item_ids")
    )
    by_digest = reduce(DataFrame.union, map(materialise_hits, chunks)).groupBy(
        digest_col
    )
    merged = scratch_table(by_digest.agg(F.struct(*aggs).alias(hits_col)))
    joined = lookup_join(keyed, merged, digest_col, "left")
    merge_udf = batches.make_text_udf(docs.sparkSession, _merge_scans, SCAN)
    return joined, merge_udf(
        text, joined[hits_col]["word_ranges"], joined[hits_col]["item_ids"]
    )


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str,
    item_key: str = "item_id",
    item_fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> tuple[DataFrame, Column]:
    """Return the documents, possibly with helper columns, and a struct column of SCAN_FIELDS."""
    fields = F.explode(F.array(*(F.col(field).cast("string") for field in item_fields)))
    items = benchmark.select(
        F.col(item_key).cast("string").alias("id"), fields.alias("text")
    )
    items = items.filter(F.col("text") != "").distinct()
    sized_items = items.withColumn(
        "size", F.octet_length(F.concat_ws(" ", "id", "text"))
    )
    total_bytes = sized_items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= max_benchmark_bytes:
        return docs, _scan(docs, text, list(map(tuple, items.collect())), window)
    return _scan_by_parts(
        docs, text, _parts(sized_items, total_bytes, max_benchmark_bytes), window
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Add benchmark contamination columns, replacing any existing columns with the same names.

    `n_words` is the text's word count and `n_hit` is the number of words in any matching n-gram.
    `item_ids` lists the matched items, sorted as strings, and `spans` gives the matched ranges as
    end-exclusive code point offsets into the original text.

    The options are the benchmark's `item_key` and `item_fields` (such as question and answer), the
    n-gram length `window`, and `max_benchmark_bytes`. The benchmark's size is computed first. Up to
    that limit it is broadcast whole with no shuffle; otherwise it is split into chunks of that size.

    Null or empty texts have no words, long texts are scanned in full, and duplicate rows are kept.
    An n-gram shared by several items matches all of them, and duplicate items count once. Items
    with a null id still match but are omitted from `item_ids`, and null fields produce no n-grams.
    An empty benchmark matches nothing.
    """
    df, scan_result = _scan_documents(docs, benchmark, text, **options)
    helper_cols = set(df.columns) - set(docs.columns)
    return df.withColumns({name: scan_result[name] for name in FINDINGS}).drop(
        *helper_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving the input columns."""
    df, scan_result = _scan_documents(docs, benchmark, text, **options)
    helper_cols = set(df.columns) - set(docs.columns)
    return df.filter(scan_result["n_hit"] == 0).drop(*helper_cols)
