import pytest

from queixario.llm.dedup import decontamination
from queixario.llm.dedup.decontamination import drop_contaminated, flag_contaminated
from tests.llm.samples import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    make_documents_df,
    prose,
)

# Synthetic benchmark questions.
WORD_PROBLEM_TEMPLATE = (
    "{} walks {} {} to the market with {}. On the way back {} takes a shortcut, while {} stays on the road. "
    "How much longer does {} walk than {}?"
)
WORD_PROBLEM = WORD_PROBLEM_TEMPLATE.format(
    "Tom", 5, "miles", "Mary", "Tom", "Mary", "Mary", "Tom"
)
SUM_QUESTION = "What is 12 + 35 + 7 + 19 + 3 + 8 + 41?"
SALE_TEMPLATE = "{} sold {} apples to {} and kept the rest."
SALE_TEXT = SALE_TEMPLATE.format("Ana Lima", "two hundred", "Jean-Luc Roy")
BENCHMARK_ITEMS = [
    (1, WORD_PROBLEM),
    *enumerate(
        [
            WORD_PROBLEM,
            SUM_QUESTION,
            "Name the largest purple gemstone.",
            "Why not?",
            None,
            "",
            SALE_TEXT,
        ],
        1,
    ),
]
RACE_TEMPLATE = "{} ran {} in {} and {} ran {} in {}. Who ran faster?"
LOADS_TEMPLATE = (
    "{} carries {}, {} {}, {} only {}, {} {}, {} about {}, {} {} and {} {}."
)
MEDIAN_TEMPLATE = "What is the median of {}?"
BENCHMARK_ITEMS += [
    (
        8,
        RACE_TEMPLATE.format(
            "Tom", "5 miles", "40 minutes", "Ana", "3 miles", "30 minutes"
        ),
    ),
    (
        9,
        LOADS_TEMPLATE.format(
            *"Al,1 kg,Bo,2 kg,Cy,3 kg,Di,4 kg,Ed,5 kg,Flo,6 kg,Gus,7 kg".split(",")
        ),
    ),
    (10, MEDIAN_TEMPLATE.format(list(range(100, 130)))),
    (11, "Convert 5 miles 300 yards to km."),
]
RACE_VARIANT = RACE_TEMPLATE.format(
    "Bob", "7 km", "45 minutes", "Eva", "4 km", "25 minutes"
)
LOADS_VARIANT = LOADS_TEMPLATE.format(
    *"Hal,9 lb,Ida,8 lb,Jo,7 lb,Kim,6 lb,Lu,4 lb,Mo,3 lb,Ned,2 lb".split(",")
)
MEDIAN_VARIANT = MEDIAN_TEMPLATE.format(list(range(200, 230)))

CASES = {
    "verbatim": (WORD_PROBLEM, [1], False),
    "between other names": (f"says Dora {WORD_PROBLEM[:-1]} Silva asks", [1], False),
    "lower case": (WORD_PROBLEM.lower(), [1], False),
    "upper case without punctuation": (
        WORD_PROBLEM.upper().replace(".", "\n"),
        [1],
        False,
    ),
    "title case": (WORD_PROBLEM.title(), [1], False),
    "a long part": (" ".join(WORD_PROBLEM.split()[5:21]), [1], False),
    "far into a long text": (f"{prose('long', 50_000)} {WORD_PROBLEM}", [1], False),
    "other values": (
        WORD_PROBLEM_TEMPLATE.format(
            "Zoë", "1,200.5", "km", "Li", "Zoë", "Li", "Li", "Zoë"
        ),
        [1],
        True,
    ),
    "longer values": (
        WORD_PROBLEM_TEMPLATE.format(
            "Al", "twenty-five", "km", "Li Na", "Al", "Li Na", "Li Na", "Al"
        ),
        [1],
        True,
    ),
    "shorter values": (SALE_TEMPLATE.format("Bo", "3/4", "Cy"), [7], True),
    "long values, wrapped": (SALE_TEXT.replace(" ", "\r\n"), [7], False),
    "long values in lower case": (SALE_TEXT.lower(), [7], False),
    "long values in title case": (
        f"so said {SALE_TEXT.title()[:-1]} and more",
        [7],
        False,
    ),
    "endless values": (
        "ten Al " * 3 + "ten " * 30_000 + "Al " * 30_000 + "1." * 30_000,
        [],
        False,
    ),
    "inconsistent names": (
        WORD_PROBLEM_TEMPLATE.format("Al", 5, "miles", "Bo", "Cy", "Di", "Ed", "Flo"),
        [],
        False,
    ),
    "a short part": (" ".join(WORD_PROBLEM.split()[5:15]), [], False),
    "mostly numbers": (SUM_QUESTION, [2], False),
    "just other numbers": ("What is 1 + 2 + 3 + 4 + 5 + 6 + 9?", [], False),
    "two items": (f"{WORD_PROBLEM} name the LARGEST purple gemstone", [1, 3], False),
    "too short to tell": ("Why not?", [], False),
    "dense in values": (RACE_VARIANT, [8], True),
    "dense in every window": (LOADS_VARIANT, [9], True),
    "dense and inconsistent": (LOADS_TEMPLATE.format(*["Hal", "9 lb"] * 7), [], False),
    "dense with other words": (RACE_VARIANT.replace("ran", "swam"), [], False),
    "a long list of other values": (MEDIAN_VARIANT, [10], True),
    "other values without the question": (
        f"tables of {list(range(200, 230))}",
        [],
        False,
    ),
    "quoted values among others": (str([*range(100, 115), *[0] * 15]), [10], False),
    "other quantities in a short item": ("Convert 2 feet 9 inches to km.", [11], True),
}


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.fixture(scope="module")
def flagged(strained):
    texts = [
        f"{prose(case)} {text} {prose(case * 2)}"
        for case, (text, _, _) in CASES.items()
    ]
    flagged_df = flag_contaminated(
        make_documents_df(strained, enumerate(texts + BLANK_TEXTS)),
        make_benchmark_df(strained, BENCHMARK_ITEMS),
    )
    return flagged_df.orderBy("doc_id").collect()


@pytest.mark.parametrize("case", CASES)
def test_detects_contamination(flagged, case):
    _, item_ids, reparameterised = CASES[case]
    row = flagged[list(CASES).index(case)]
    assert (row.contaminated, row.item_ids, row.reparameterised) == (
        bool(item_ids),
        item_ids,
        reparameterised,
    )


def test_flagging_preserves_rows_and_columns(flagged):
    assert [row.coverage for row in (flagged[0], *flagged[len(CASES) :])] == [
        1.0,
        0.0,
        0.0,
        0.0,
    ]
    assert_conflicting_columns_preserved(flagged)


def test_alignment_covers_matching_template_span(spark):
    texts = [
        RACE_VARIANT,
        LOADS_VARIANT,
        MEDIAN_VARIANT,
        RACE_VARIANT.removeprefix("Bob ran").removesuffix("faster?"),
    ]
    rows = (
        flag_contaminated(
            make_documents_df(spark, enumerate(texts)),
            make_benchmark_df(spark, BENCHMARK_ITEMS),
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.coverage for row in rows] == [1.0, 1.0, 1.0, 15 / 18]


def test_filters_rows_by_text_without_python_udfs(spark, monkeypatch, capsys):
    def check_and_materialise(df, materialise=decontamination.materialised):
        assert_no_python_udfs(df, capsys)
        return materialise(df)

    monkeypatch.setattr(decontamination, "materialised", check_and_materialise)
    docs_df = make_documents_df(
        spark,
        [
            (1, WORD_PROBLEM),
            (1, WORD_PROBLEM),
            (1, "clean"),
            (None, WORD_PROBLEM),
            (None, "clean"),
        ],
    )
    clean_rows = (
        drop_contaminated(docs_df, make_benchmark_df(spark, [(None, WORD_PROBLEM)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.text) for row in clean_rows] == [
        (None, "clean"),
        (1, "clean"),
    ]
    assert_conflicting_columns_preserved(clean_rows)


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, WORD_PROBLEM)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
