import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from queixario.llm.batches.arrays import span_coverage_mask, iter_rows
from queixario.llm.batches.tasks import split_batch
from queixario.llm.batches.texts import Kind, Texts
from tests.llm.samples import tokenize

TEXTS = st.lists(
    st.none() | st.text("ab\0 \t\n\v\f\r\x1cé\xa0😀", max_size=40),
    min_size=1,
    max_size=6,
)
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    expected = [word for text in texts for word in tokenize(text)]
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@hypothesis_settings
@given(TEXTS)
def test_texts_round_trip(texts):
    batch = Texts.of(pa.array(texts, pa.string()))
    assert batch.without(np.zeros(len(batch.data), bool)).to_pylist() == [
        text or "" for text in texts
    ]


def test_long_word_hashes_depend_on_block_order():
    words = Texts.of(
        pa.array(
            [
                "aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb bbbbbbbbaaaaaaaacccccccc"
            ]
        )
    ).words()
    assert len(set(words.hashes())) == 3


def test_assigns_character_class_to_every_byte():
    batch = Texts.of(
        pa.array(["É".encode(), "中".encode(), "😀".encode(), b"7!,", b"\xff"])
    )
    assert [
        kinds[:-1].tolist() for kinds in iter_rows(batch.kinds(), batch.bounds)
    ] == [
        [Kind.UPPER] * 2,
        [Kind.LOWER] * 3,
        [Kind.SYMBOL] * 4,
        [Kind.DIGIT, Kind.STOP, Kind.PUNCTUATION],
        [Kind.SYMBOL],
    ]


def test_coverage_mask_is_union_of_overlapping_spans():
    assert np.flatnonzero(
        span_coverage_mask(9, np.array([0, 1, 3, 7]), np.array([2, 3, 4, 9]))
    ).tolist() == [0, 1, 2, 3, 7, 8]


def test_split_batch_limits_chunk_size_and_preserves_row_count():
    batch = pa.record_batch({"text": ["x" * 100_000] * 100 + [None]})
    assert sum(chunk.num_rows for chunk in split_batch(batch)) == 101
    assert max(chunk.num_rows for chunk in split_batch(batch)) < 25
