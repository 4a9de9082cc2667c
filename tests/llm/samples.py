"""Synthetic texts and DataFrames for testing the corpus operators."""

import random
import re

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "tag hash words size row _row _value _found _repeats _place _right_source _toxicity kept".split()
BLANK_TEXTS = [None, "", " \t\r\n"]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vá xö zé".split()


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return tokenize(re.sub("[A-Z]", lambda match: match.group().lower(), text or ""))


def make_random_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def prose(seed, count=60):
    """Generate a text of `count` synthetic words, with ten words per sentence and three sentences per line."""
    words = make_random_words(seed, count)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text) pairs, adding `CONFLICTING_COLUMNS` to test name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows, replaced=()):
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )


def assert_no_python_udfs(df, capsys):
    df.explain("formatted")
    assert not re.search("EvalPython|InPandas|InArrow", capsys.readouterr().out)
