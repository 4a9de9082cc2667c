"""String helpers for names, headers and paths. Trimming removes only U+0020; other whitespace is preserved."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    translate,
    trim,
    try_element_at,
    upper,
)

# Suffix of financial group names in the complaint tables; usually absent from ombudsman reports.
GROUP_SUFFIX = " (conglomerado)"

# Portuguese articles, prepositions and conjunctions, normalised to match the output of `words`.
STOP_WORDS = """a ao aos as com como da das de do dos e em entre na nao nas no nos o os ou para pela pelas pelo pelos
    por que se sem sob sobre um uma""".split()

# Maps each non-ASCII ISO-8859-1 character to the ASCII part of its NFKD decomposition.
_ASCII_FOLDING_MAP = {
    character: "".join(filter(str.isascii, unicodedata.normalize("NFKD", character)))
    for character in map(chr, range(0x80, 0x100))
}


def blank_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def is_not_blank(text: Column | str) -> Column:
    """Return a filter predicate for text that is not null, empty or all spaces."""
    return trim(text) != ""


def file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the parent directory name, or null for a bare file name."""
    return try_element_at(split(path, "/"), lit(-2))


def strip_accents(text: Column) -> Column:
    """Fold non-ASCII ISO-8859-1 characters to ASCII, dropping those with no ASCII decomposition."""
    single_char_map = {
        char: folded for char, folded in _ASCII_FOLDING_MAP.items() if len(folded) == 1
    }
    chars_to_drop = [char for char, folded in _ASCII_FOLDING_MAP.items() if not folded]
    text = translate(
        text,
        "".join([*single_char_map, *chars_to_drop]),
        "".join(single_char_map.values()),
    )
    for char, folded in _ASCII_FOLDING_MAP.items():
        if len(folded) > 1:
            text = replace(text, lit(char), lit(folded))
    return text


def sanitised_name(cell: Column) -> Column:
    """Convert an ISO-8859-1 header cell to a column name: 'Índice - Mês' becomes 'indice_mes'."""
    return lower(
        array_join(regexp_extract_all(strip_accents(cell), lit("[A-Za-z0-9]+"), 0), "_")
    )


def strip_group_suffix(name: Column | str) -> Column:
    return replace(name, lit(GROUP_SUFFIX), lit(""))


def folded_name(name: Column | str) -> Column:
    """Normalise a firm name: lowercase it and strip the group suffix, accents, spaces and punctuation."""

    # Spark has no built-in Unicode normalisation.
    @arrow_udf("string")
    def normalise_nfkd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFKD")

    return lower(
        regexp_replace(normalise_nfkd(strip_group_suffix(name)), "[^A-Za-z0-9]+", "")
    )


def words(text: Column | str) -> Column:
    """Tokenise text into an ordered array of letter sequences, lowercased and with accents stripped."""
    return regexp_extract_all(lower(strip_accents(upper(text))), lit(r"\p{L}+"), 0)
