import random
import re

import pytest

from queixario.sources import folder
from queixario.sources.delimited import HEADER_PATTERN, RECORDS_PATTERN


def collect_splits(spark, file_sizes, split_bytes):
    files_df = spark.createDataFrame(
        [(f"file:{path}", size) for path, size in file_sizes.items()],
        "path string, tamanho long",
    )
    return (
        folder.split_files(files_df, HEADER_PATTERN, RECORDS_PATTERN, split_bytes)
        .orderBy("start")
        .collect()
    )


def test_boundary_search_is_parallelized_within_a_file(spark, tmp_path, monkeypatch):
    row_counts = []

    def spy_spread(df, original_spread=folder._spread):
        row_counts.append(df.count())
        return original_spread(df)

    monkeypatch.setattr(folder, "_spread", spy_spread)
    path = tmp_path / "large.csv"
    splits = collect_splits(spark, {path: path.write_bytes(b'1;"a\nb";2\n' * 100)}, 100)
    assert row_counts == [10]
    assert [(split.start, split.end) for split in splits] == [
        (start, start + 100) for start in range(0, 1000, 100)
    ]


@pytest.mark.parametrize("piece_bytes", [1, 7, 30])
def test_splits_cover_every_byte_and_align_with_record_boundaries(
    spark, tmp_path, piece_bytes
):
    # Synthetic, deliberately malformed CSV text.
    rng = random.Random(piece_bytes)
    tokens = ['"', '"', '""', ";", ";", "\n", "\n", "\r\n", "\r", "x"]
    texts = {
        tmp_path / f"{num_tokens}.csv": "".join(rng.choices(tokens, k=num_tokens))
        for num_tokens in range(120)
    }
    splits = collect_splits(
        spark,
        {path: path.write_bytes(text.encode()) for path, text in texts.items()},
        piece_bytes,
    )
    assert len(splits) > 2 * len(texts) and not any(split.problem for split in splits)
    for path, text in texts.items():
        first_split, *remaining_splits = file_splits = [
            split for split in splits if split.path == f"file:{path}"
        ]
        assert [0, *(split.end for split in file_splits)] == [
            *(split.start for split in file_splits),
            len(text),
        ]
        assert first_split.head == 0
        for split in remaining_splits:
            assert (
                re.match(HEADER_PATTERN, text).end()
                == split.head
                <= split.start
                < split.end
            )
            assert re.fullmatch(RECORDS_PATTERN, text[: split.start])


def test_unreadable_file_yields_single_split_with_error(spark, tmp_path):
    (split,) = collect_splits(spark, {tmp_path / "gone.csv": 1000}, 100)
    assert (split.head, split.start) == (0, 0) and split.problem
