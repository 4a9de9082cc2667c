"""Exact substring deduplication: remove repeated passages from a corpus using difference-cover anchors.

A difference cover is a set of remainders modulo a period, such that any two positions can be advanced
by the same step, shorter than the period, until both have a remainder in the set (Burkhardt and
Kärkkäinen, CPM 2003). Two equal windows therefore contain equal anchors at cover positions, if an anchor
is `period - 1` words shorter than a window. The algorithm has three steps:

1. Hash and shuffle only the anchors at cover positions (5 in 21 for 35-word windows).
2. Extend each duplicate anchor in both directions to the full windows that contain it.
3. Remove the words of the candidate windows that occur more than once; these are exactly the repeated windows.

Occurrences are counted rather than compared pairwise, so a passage found in a third of all documents
costs no more than the same number of distinct passages.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, zip_with

from queixario.llm.batches.arrays import (
    span_coverage_mask,
    ragged_indices,
    from_list_array,
    mix64,
    find_run_offsets,
    to_list_array,
    hash_windows,
)
from queixario.llm.batches.parcels import (
    RecordCodec,
    Records,
    bucket_count,
    concatenate,
    take,
)
from queixario.llm.batches.tasks import chunked_udf, map_chunks, struct_array
from queixario.llm.batches.texts import Spans, Texts
from queixario.llm.corpus import (
    DOC_KEY,
    estimate_word_count,
    join_doc_results,
    select_keyed_texts,
    unique_column_name,
    with_derived_columns,
)
from queixario.storage.scratch import Scratch, materialised, shuffles_released

# Perfect difference sets (the sparsest possible covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# A longer period makes anchors so short that common phrases would match and have to be extended.
_MAX_PERIOD_RATIO = 0.65

_OCCURRENCE_CODEC = RecordCodec(
    hash="u8", repeats="?", doc_id="i8", tag="i4", place="i4"
)
_POSITION_CODEC = RecordCodec(doc_id="i8", tag="i4", place="i4")
_RANGES_SCHEMA = "doc_id long, tag int, firsts array<int>, lasts array<int>"


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of `window` consecutive words that also occurs elsewhere.

    All occurrences are removed, both across and within documents, and windows are matched against the
    original input. Returns `docs` with the updated `text`, plus `n_words` (before removal), `n_removed`
    and `removed`: the removed spans as zero-based word positions, `end` exclusive. Input columns with
    those names are replaced.

    Each word is removed with its trailing whitespace; everything else is preserved. Null texts stay null,
    and texts shorter than the window are unchanged. Duplicate rows count as repeats of each other. Rows
    with a null or non-unique id are evaluated on their own text. There is no limit on text length.

    Windows are compared by two 64-bit hashes, one of which selects the bucket. Bucket size does not grow
    with the corpus, so neither does the collision probability per window: about 1 in 10^13.
    """
    spark = docs.sparkSession
    repeats_col = unique_column_name(docs, "_repeats")
    remove_ranges_udf = chunked_udf(
        spark,
        partial(_remove_ranges, window),
        "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>",
    )
    return with_derived_columns(
        join_doc_results(docs, find_repeated_windows(docs, window), repeats_col),
        remove_ranges_udf(
            col("text").cast("string"),
            col(repeats_col)["firsts"],
            col(repeats_col)["lasts"],
        ),
        lambda result: {
            name: result[name] for name in ("text", "n_words", "n_removed", "removed")
        },
    ).drop(repeats_col)


def find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the word ranges (`firsts` to `lasts`) where repeated windows start, for each DOC_KEY that has any."""
    if window < 1:
        raise ValueError("A window has at least one word")
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if period <= max(1, _MAX_PERIOD_RATIO * window)
    )
    texts = select_keyed_texts(docs)
    with shuffles_released(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        buckets = bucket_count(
            estimate_word_count(docs) * len(DIFFERENCE_COVERS[period]) / period
        )
        anchors = map_chunks(
            texts,
            partial(_hash_anchors, window, period, buckets),
            _OCCURRENCE_CODEC.schema,
        )
        anchor_ranges = scratch.store(_find_repeated_ranges(anchors, buckets))

        window_counts = zip_with(
            "firsts", "lasts", lambda first, last: last - first + period
        )
        buckets = bucket_count(
            anchor_ranges.select(explode(window_counts).alias("reach"))
            .agg(F.sum("reach"))
            .first()[0]
            or 0
        )
        candidates = texts.join(anchor_ranges.hint("merge"), list(DOC_KEY))
        windows = map_chunks(
            candidates,
            partial(_hash_candidate_windows, window, period, buckets),
            _OCCURRENCE_CODEC.schema,
        )
        return materialised(_find_repeated_ranges(windows, buckets))


def _hash_anchors(
    window: int, period: int, buckets: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    words = Texts.of(chunk["text"]).words()
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    return _pack_occurrences(
        chunk, words, in_cover[words.places % period], window - period + 1, buckets
    )


def _hash_candidate_windows(
    window: int, period: int, buckets: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    words = Texts.of(chunk["text"]).words()
    row_ids, firsts, lasts = _flatten_ranges(chunk["firsts"], chunk["lasts"])
    offsets = words.bounds[row_ids]
    contains_anchor = span_coverage_mask(
        len(words), offsets + np.maximum(firsts - period + 1, 0), offsets + lasts + 1
    )
    return _pack_occurrences(chunk, words, contains_anchor, window, buckets)


def _pack_occurrences(
    chunk: pa.RecordBatch,
    words: Spans,
    start_mask: np.ndarray,
    length: int,
    buckets: int,
) -> pa.RecordBatch:
    """Hash `length` words from each selected start, where the text is long enough, and bucket the occurrences."""
    starts = np.flatnonzero(start_mask)
    starts = starts[starts + length <= words.bounds[words.owners[starts] + 1]]
    hashes, bucket_keys = hash_windows(words.hashes(), starts, length, variants=2)

    # Only one occurrence per hash needs comparing with other chunks; its local duplicates can go to any bucket.
    order = np.argsort(hashes)
    run_offsets = find_run_offsets(hashes[order])
    run_ids, rank_in_run = ragged_indices(np.diff(run_offsets))
    is_repeated = np.zeros(len(starts), bool)
    is_repeated[order] = np.diff(run_offsets)[run_ids] > 1
    duplicates = order[rank_in_run > 0]

    row_ids = words.owners[starts]
    doc_keys = {name: chunk[name].to_numpy()[row_ids] for name in DOC_KEY}
    bucket_keys[duplicates] = mix64(
        mix64(doc_keys["doc_id"][duplicates]) ^ mix64(row_ids[duplicates])
    )
    hashes[duplicates] = 0
    return _OCCURRENCE_CODEC.pack(
        doc_keys
        | {"hash": hashes, "repeats": is_repeated, "place": words.places[starts]},
        bucket_keys % buckets,
    )


def _find_repeated_ranges(occurrences: DataFrame, buckets: int) -> DataFrame:
    """Keep the occurrences with a duplicate hash and merge their positions into ranges per document."""
    positions = _OCCURRENCE_CODEC.reduce(
        occurrences,
        buckets,
        lambda _, batches: _iter_repeated_positions(batches, buckets),
        _POSITION_CODEC.schema,
    )
    return _POSITION_CODEC.reduce(
        positions,
        buckets,
        lambda _, batches: [_positions_to_ranges(batches)],
        _RANGES_SCHEMA,
    )


def _iter_repeated_positions(
    batches: Iterator[Records], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the positions of repeated hashes, buffering one occurrence per hash and streaming the rest."""

    def pack_by_document(occurrences: Records) -> pa.RecordBatch:
        occurrences = take(
            occurrences,
            np.argsort((occurrences["doc_id"] << 24) + occurrences["place"]),
        )  # Sort for better compression.
        return _POSITION_CODEC.pack(
            occurrences,
            mix64(mix64(occurrences["doc_id"]) ^ occurrences["tag"].astype(np.uint64))
            % buckets,
        )

    buffered = _OCCURRENCE_CODEC.empty()
    for batch in batches:
        occurrences = concatenate(buffered, batch)
        order = np.argsort(occurrences["hash"])
        run_offsets = find_run_offsets(occurrences["hash"][order])
        yield pack_by_document(take(occurrences, np.delete(order, run_offsets[:-1])))
        buffered = take(occurrences, order[run_offsets[:-1]])
        buffered["repeats"] |= np.diff(run_offsets) > 1
    yield pack_by_document(take(buffered, buffered["repeats"]))


def _positions_to_ranges(batches: Iterator[Records]) -> pa.RecordBatch:
    buffered = _POSITION_CODEC.empty()
    for batch in batches:
        buffered = concatenate(buffered, batch)
        buffered = take(
            buffered,
            np.lexsort(
                (
                    (buffered["tag"].astype(np.int64) << 32) + buffered["place"],
                    buffered["doc_id"],
                )
            ),
        )
        buffered = take(buffered, find_run_offsets(*buffered.values())[:-1])
    doc_ids, tags, positions = buffered.values()
    range_offsets = find_run_offsets(
        doc_ids, tags, positions - np.arange(len(positions))
    )
    doc_offsets = find_run_offsets(doc_ids, tags)
    list_offsets = np.searchsorted(range_offsets, doc_offsets)
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_offsets[:-1]],
            "tag": tags[doc_offsets[:-1]],
            "firsts": to_list_array(positions[range_offsets[:-1]], list_offsets),
            "lasts": to_list_array(positions[range_offsets[1:] - 1], list_offsets),
        }
    )


def _flatten_ranges(
    firsts: pa.Array, lasts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, first position and last position of every range."""
    values, offsets = from_list_array(firsts)
    return ragged_indices(np.diff(offsets))[0], values, from_list_array(lasts)[0]


def _remove_ranges(
    window: int, column: pa.Array, first_places: pa.Array, last_places: pa.Array
) -> pa.StructArray:
    texts = Texts.of(column)
    words = texts.words()
    row_ids, firsts, lasts = _flatten_ranges(first_places, last_places)
    offsets = words.bounds[row_ids]
    removed_indices = np.flatnonzero(
        span_coverage_mask(len(words), offsets + firsts, offsets + lasts + window)
    )

    span_offsets = find_run_offsets(
        words.owners[removed_indices], removed_indices - np.arange(len(removed_indices))
    )
    first = removed_indices[span_offsets[:-1]]
    last = removed_indices[span_offsets[1:] - 1]
    next_word_starts = np.append(words.starts, len(texts.data))[last + 1]
    ends = np.minimum(next_word_starts, texts.bounds[words.owners[last] + 1])
    cleaned_texts = texts.without(
        span_coverage_mask(len(texts.data), words.starts[first], ends)
    )
    return struct_array(
        text=pc.if_else(column.is_valid(), cleaned_texts, None),
        n_words=words.counts,
        n_removed=np.diff(np.searchsorted(removed_indices, words.bounds)),
        removed=to_list_array(
            struct_array(start=words.places[first], end=words.places[last] + 1),
            np.searchsorted(first, words.bounds),
        ),
    )
