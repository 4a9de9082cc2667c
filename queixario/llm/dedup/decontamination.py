"""Detect benchmark items in a corpus, even with changed numbers, names or units, using only Spark expressions.

Both sides are normalised to templates: "Tom ran 5 miles" and "Ana Lima ran twenty-two km" both become
"NAME ran NUMBER UNIT". Sliding windows of template tokens are joined on their hash. A match only provides a candidate
offset of the item in the document. The runs of matching tokens at that offset form an alignment, which is accepted
only if its slot substitutions are consistent: where the item has "Tom" twice, the document must use one name twice.

To avoid shuffling every corpus window, windows are pre-filtered with a Bloom filter built from the benchmark's
windows. The filter's size is bounded regardless of the size of the benchmark.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_prepend,
    array_remove,
    array_repeat,
    arrays_zip,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnull,
    least,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from queixario.llm.corpus import (
    DOC_KEY,
    join_doc_results,
    select_keyed_texts,
    unique_column_name,
)
from queixario.storage.scratch import Scratch, materialised

# English words for numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """mm cm m km meter meters metre metres kilometer kilometers inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros % percent ° degree degrees""".split()
# Common English sentence openers, which are not treated as names even when capitalised.
SENTENCE_OPENERS = """a after all an and as at before but by calculate each every find for from given he her his how
    i if in is it its let of on she so suppose that the their then there these they this to we what when where which
    while who why with you""".split()

_LETTER = r"[\p{L}\p{M}]"
_DIGITS = r"[0-9]++(?:[.,/:][0-9]++)*+"
_NUMBER_WORD = rf"(?i:{'|'.join(NUMBER_WORDS)})(?!{_LETTER})"
_NON_NAME_WORD = (
    rf"(?i:{'|'.join([*SENTENCE_OPENERS, *NUMBER_WORDS, *UNITS])})(?!{_LETTER})"
)
_NAME_WORD = rf"(?!{_NON_NAME_WORD})\p{{Lu}}\p{{Ll}}{_LETTER}*+"
_NAME_WORDS = rf"{_NAME_WORD}(?: {_NAME_WORD}){{1,2}}+(?! \p{{Lu}})"
# Require an adjacent lowercase word, or title-case text would be parsed as a sequence of names.
_AFTER_LOWER = r"(?<= \p{Ll}{1,20} )"
_BEFORE_LOWER = r"(?=[,'’]? ?\p{Ll})"
_FULL_NAME = rf"(?=\p{{Lu}}{_LETTER}++ \p{{Lu}})(?:{_AFTER_LOWER}{_NAME_WORDS}|{_NAME_WORDS}{_BEFORE_LOWER})"
_FULL_NUMBER = rf"(?:{_DIGITS}|{_NUMBER_WORD})(?: {_NUMBER_WORD}){{0,8}}+"
# Fast path: a prefix check rules out most words as slot values without matching against the word lists.
_NUMBER_START = "".join(
    f"[{''.join(sorted(set(letters)))}]" for letters in zip(*NUMBER_WORDS)
)
_PLAIN_WORD = rf"(?!{_NUMBER_START})[a-z]++{_LETTER}*+"
_TOKEN = rf"[.,]?+ ?+({_PLAIN_WORD}|{_FULL_NUMBER}|{_FULL_NAME}|{_LETTER}++|[$€£¥%°])"
_IRREGULAR_SEPARATOR = r"[ \t\n\f\r-](?:[ \t\n\f\r-]++|(?<! ))"
_LITERAL, _NUMBER, _NAME, _UNIT = range(4)
_MAX_BLOOM_BLOCKS = 2**20


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.8,
    shortest_item: int = 4,
) -> DataFrame:
    """Return one row per `DOC_KEY` and benchmark item found in that document.

    `benchmark` has `item_id` and `text`. Tokens are runs of letters, numbers and unit symbols; case and
    punctuation are ignored. A multi-word number or name, such as "two hundred" or "Ana Lima", is one
    token. A document matches an item if consistent alignments cover at least `min_tokens` of the item's tokens,
    or all of them. Returns `item_id`, `matched_tokens`, `coverage` (the fraction of the item matched) and
    `changed_slots` (0 for a verbatim copy).

    An alignment's consistency is the fraction of its slots that agree with a one-to-one substitution of values.
    It must also preserve at least `window / 2` words, not necessarily adjacent, or one word per changed value,
    where a number and its unit count as one value. This stops a bare sequence of different numbers from matching.
    If an alignment fails either check, only its exactly matching runs are counted.
    Items shorter than `window` must match in full, and items under `shortest_item` tokens never match.
    """
    if not 1 <= shortest_item <= window:
        raise ValueError("Expected 1 <= shortest_item <= window")
    with Scratch(docs.sparkSession) as scratch:
        items = scratch.store(_build_item_variants(benchmark, window, shortest_item))
        index = scratch.store(_build_item_windows(items))
        window_lengths = [
            length for (length,) in items.select("length").distinct().collect()
        ]
        texts = select_keyed_texts(docs)
        matches = _apply_bloom_filter(
            _build_document_windows(texts, window_lengths), index
        ).join(index, "hash")
        offset = (col("doc_start") - col("start")).alias("offset")
        seeds = scratch.store(
            matches.select(*DOC_KEY, "reading", "size", offset).distinct()
        )
        alignments = _filter_matched_tokens(
            _align_tokens(seeds, texts, items), window, min_consistency
        )

        def count_distinct_positions(tokens: Column) -> Column:
            return size(
                array_distinct(flatten(collect_set(sort_array(tokens["place"]))))
            )

        pairs = alignments.groupBy(*DOC_KEY, "item").agg(
            count_distinct_positions(col("tokens")).alias("matched_tokens"),
            count_distinct_positions(F.filter("tokens", _is_mismatch)).alias(
                "changed_slots"
            ),
        )
        pairs = pairs.filter(
            col("matched_tokens") >= least("item.size", lit(min_tokens))
        )
        pairs = pairs.withColumn("coverage", col("matched_tokens") / col("item.size"))
        # Variants of an item can differ in token count, so keep the best-matching one.
        score = struct("coverage", -col("changed_slots"), "matched_tokens")
        best_match = max_by(
            struct("matched_tokens", "coverage", "changed_slots"), score
        ).alias("best")
        pairs = pairs.groupBy(
            *DOC_KEY, col("item").dropFields("size").alias("item")
        ).agg(best_match)
        return materialised(pairs.select(*DOC_KEY, "item.item_id", "best.*"))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Annotate each row with its benchmark overlaps. `match_options` are passed to `find_benchmark_overlaps`.

    Adds or replaces the columns `contaminated`, `item_ids` (sorted), `coverage` (the maximum over matched
    items) and `reparameterised` (whether any slot value was changed).

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Null and empty items never
    match. An item with a null id flags the row but is omitted from `item_ids`. Rows with null or duplicate
    ids are each evaluated on their own text. There is no limit on text length.
    """
    overlaps = find_benchmark_overlaps(docs, benchmark, **match_options).groupBy(
        *DOC_KEY
    )
    overlaps = overlaps.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or(col("changed_slots") > 0).alias("reparameterised"),
    )
    result_col = unique_column_name(docs, "_found")
    result = col(result_col)
    defaults = {
        "item_ids": array(),
        "coverage": lit(0.0),
        "reparameterised": lit(False),
    }
    new_columns = {
        field: coalesce(result[field], default) for field, default in defaults.items()
    }
    return (
        join_doc_results(docs, overlaps, result_col)
        .withColumns({"contaminated": result.isNotNull(), **new_columns})
        .drop(result_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, and return the rest unchanged."""
    result_col = unique_column_name(docs, "_found")
    contaminated_keys = (
        find_benchmark_overlaps(docs, benchmark, **match_options)
        .select(*DOC_KEY)
        .distinct()
    )
    return (
        join_doc_results(docs, contaminated_keys, result_col)
        .filter(isnull(result_col))
        .drop(result_col)
    )


def _tokenise(texts: DataFrame) -> DataFrame:
    """Replace `text` with parallel token arrays: lowercase `words`, their `kinds`, and the hashed `template`."""

    def classify_token(token: Column, word: Column) -> Column:
        return (
            when(
                ((word >= "0") & (word < ":"))
                | substring_index(word, " ", 1).isin(NUMBER_WORDS),
                _NUMBER,
            )
            .when(word.isin(UNITS), _UNIT)
            .when(
                (token != word)
                & (token != upper(token))
                & ~word.isin(SENTENCE_OPENERS),
                _NAME,
            )
            .otherwise(_LITERAL)
        )

    def to_template_token(word: Column, kind: Column) -> Column:
        return when(kind == _LITERAL, xxhash64(word)).otherwise(kind)

    return (
        texts.withColumn(
            "tokens",
            regexp_extract_all(
                regexp_replace("text", _IRREGULAR_SEPARATOR, " "), lit(_TOKEN), 1
            ),
        )
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("kinds", zip_with("tokens", "words", classify_token))
        .withColumn("template", zip_with("words", "kinds", to_template_token))
        .drop("text", "tokens")
    )


def _explode_windows(tokenised: DataFrame) -> DataFrame:
    """Explode into sliding windows of `length` tokens, with one row per 1-based `start` and window `hash`.

    Windows are hashed by template, unless they contain only slots and would match any table of numbers. Windows
    that are mostly slots are also hashed by their words, since they may be ordinary text in title case.
    """
    last_start = size("words") - col("length") + 1
    windows = tokenised.withColumn(
        "start", explode(when(last_start >= 1, sequence(lit(1), last_start)))
    )
    n_slots = size(array_remove(_slice_window("kinds"), _LITERAL))
    words_hash = xxhash64(_slice_window("words"))
    template_hash = xxhash64(_slice_window("template"))
    hashes = (
        when(2 * n_slots <= col("length"), array(template_hash))
        .when(n_slots < col("length"), array(template_hash, words_hash))
        .otherwise(array(words_hash))
    )
    return windows.withColumn("hash", explode(hashes))


def _slice_window(tokens: str) -> Column:
    return F.slice(tokens, "start", "length")


def _build_document_windows(
    texts: DataFrame, window_lengths: Sequence[int]
) -> DataFrame:
    tokenised = _tokenise(texts).withColumn(
        "length", explode(lit(list(window_lengths)).cast("array<int>"))
    )
    return _explode_windows(tokenised).select(
        *DOC_KEY, "hash", col("start").alias("doc_start")
    )


def _build_item_variants(
    benchmark: DataFrame, window: int, shortest_item: int
) -> DataFrame:
    """Tokenise each item in both original case and lowercase, since name detection depends on capitalisation.

    Identical variants have the same `reading` hash.
    """
    text = col("text").cast("string")
    variants = explode(array(text, lower(text))).alias("text")
    items = benchmark.select("item_id", F.hash(text).alias("tag"), variants)
    items = (
        _tokenise(items)
        .withColumn("size", size("words"))
        .filter(col("size") >= shortest_item)
    )
    item = struct("item_id", "tag", "size")
    length = least("size", lit(window))
    items = items.withColumns(
        {"item": item, "reading": xxhash64("words", "kinds"), "length": length}
    )
    return items.drop("item_id", "tag").distinct()


def _build_item_windows(items: DataFrame) -> DataFrame:
    """Build the index of benchmark windows, adding an exact-match hash of the words in every window."""
    hashes = explode(array("hash", xxhash64(_slice_window("words"))))
    return (
        _explode_windows(items)
        .select(hashes.alias("hash"), "reading", "size", "start")
        .distinct()
    )


def _apply_bloom_filter(df: DataFrame, index: DataFrame) -> DataFrame:
    """Pre-filter `df` with a blocked Bloom filter built from the hashes in `index`.

    The filter is a broadcast table: each hash selects one of at most 2^20 rows, and two bits of that row's mask.
    """
    block_index = col("hash").bitwiseAND(_MAX_BLOOM_BLOCKS - 1)
    bits = expr(
        "shiftleft(1L, int(shiftright(hash, 32) & 63)) | shiftleft(1L, int(shiftright(hash, 40) & 63))"
    )
    bloom_filter = index.groupBy(block_index.alias("word")).agg(
        bit_or(bits).alias("mask")
    )
    might_contain = (block_index == col("word")) & (
        bits.bitwiseAND(col("mask")) == bits
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _align_tokens(seeds: DataFrame, texts: DataFrame, items: DataFrame) -> DataFrame:
    """For each seed match, pair every item token with the document token `found` there, or '' if out of bounds."""
    key_hash = xxhash64(*DOC_KEY).alias("hash")
    candidate_docs = _tokenise(
        _apply_bloom_filter(texts.select("*", key_hash), seeds.select(key_hash))
    )

    def slice_and_pad(tokens: str, padding: str | int) -> Column:
        left_pad = greatest(-col("offset"), lit(0))
        overlap = F.slice(tokens, col("offset") + left_pad + 1, col("size") - left_pad)
        right_pad = col("size") - left_pad - size(overlap)
        return concat(
            array_repeat(lit(padding), left_pad),
            overlap,
            array_repeat(lit(padding), right_pad),
        )

    doc_columns = slice_and_pad("words", "").alias("found"), slice_and_pad(
        "kinds", _LITERAL
    ).alias("found_kinds")
    alignments = candidate_docs.join(seeds.hint("merge"), list(DOC_KEY)).select(
        *DOC_KEY, "reading", *doc_columns
    )
    alignments = alignments.join(
        items.withColumnRenamed("words", "expected"), "reading"
    )

    def annotate_token(pair: Column, index: Column) -> Column:
        is_unit_after_number = (pair["kinds"] == _UNIT) & (
            get("kinds", index - 1) == _NUMBER
        )
        value_index = when(is_unit_after_number, index - 1).otherwise(index)
        return _with_token_position(pair, index + 1, col("size")).withField(
            "value", value_index
        )

    tokens = transform(
        arrays_zip("kinds", "found_kinds", "expected", "found"), annotate_token
    )
    return alignments.select(*DOC_KEY, "item", "length", tokens.alias("tokens"))


def _filter_matched_tokens(
    df: DataFrame, window: int, min_consistency: float
) -> DataFrame:
    """Filter each alignment's `tokens` to its template matches, or to its exact matches if it fails validation."""

    def is_template_mismatch(token: Column) -> Column:
        return _is_mismatch(token) & (
            (token["kinds"] == _LITERAL) | (token["kinds"] != token["found_kinds"])
        )

    def is_unchanged_word(token: Column) -> Column:
        return token["kinds"].isin(_LITERAL, _NAME) & ~_is_mismatch(token)

    df = df.withColumn("fitting", _tokens_in_long_runs(is_template_mismatch))
    df = df.withColumn(
        "slots", F.filter("fitting", lambda token: token["kinds"] != _LITERAL)
    )
    n_changed_values = size(array_distinct(F.filter("slots", _is_mismatch)["value"]))
    has_enough_words = size(F.filter("fitting", is_unchanged_word)) >= least(
        n_changed_values, lit(window / 2)
    )
    is_valid = has_enough_words & (_slot_consistency(col("slots")) >= min_consistency)
    return df.withColumn(
        "tokens",
        when(is_valid, col("fitting")).otherwise(_tokens_in_long_runs(_is_mismatch)),
    )


def _tokens_in_long_runs(is_break: Callable[[Column], Column]) -> Column:
    """Return the `tokens` in runs of at least `length` consecutive tokens for which `is_break` is false."""
    breaks = F.filter("tokens", is_break)["place"]

    def slice_run(prev_break: Column, next_break: Column) -> Column:
        run_length = next_break - prev_break - 1
        return F.slice(
            "tokens",
            prev_break + 1,
            when(run_length >= col("length"), run_length).otherwise(0),
        )

    return flatten(
        zip_with(
            array_prepend(breaks, 0),
            array_append(breaks, size("tokens") + 1),
            slice_run,
        )
    )


def _is_mismatch(token: Column) -> Column:
    return token["expected"] != token["found"]


def _with_token_position(token: Column, place: Column, item_size: Column) -> Column:
    """Add the token's 1-based position in its item as `place`.

    At the item's boundaries, trim any surrounding document words that were absorbed into a multi-word value.
    """
    expected = token["expected"]
    found = token["found"]
    space = lit(" ")
    has_prefix = (place == 1) & found.endswith(concat(space, expected))
    has_suffix = (place == item_size) & found.startswith(concat(expected, space))
    return token.withField("place", place).withField(
        "found", when(has_prefix | has_suffix, expected).otherwise(found)
    )


def _slot_consistency(slots: Column) -> Column:
    def count_distinct(values: Column) -> Column:
        return size(array_distinct(values))

    n_substitutions = count_distinct(arrays_zip(slots["expected"], slots["found"]))
    n_conflicts = n_substitutions - least(
        count_distinct(slots["expected"]), count_distinct(slots["found"])
    )
    return 1 - n_conflicts / greatest(size(slots), lit(1))
