"""Match license files and headers to templates, and propagate licenses down the directory tree.

Passages and templates are compared by the cosine similarity of their TF-IDF vectors over unigrams and bigrams.
The vectors are sparse: rows of (term, weight), multiplied by joining on the term. IDF is computed over the
template licenses, so a file's result does not depend on which other files are scanned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
)

from queixario.llm.corpus import unique_column_name
from queixario.llm.licensing.templates import TEMPLATES, LicenseTemplate
from queixario.storage.scratch import Scratch, materialised

UNRECOGNISED = "NOASSERTION"

# Substrings that identify a line as license text.
LICENSE_KEYWORDS = """licen copyright copies rights permi distribut warrant liab disclaim damages merchantab software gpl
    commons cc0 domain""".split()

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*)?([.-][0-9]+)*(\.(txt|md|rst|lesser|lib|apache|bsd|gpl|mit))*$"
_COPYRIGHT_PATTERN = (
    r"copyright\s*(\(c\)|©|[0-9]{4})(?:(?!all rights|licensed|released)[^.\n])*+"
)
_TERM_PATTERN = r"\p{L}+|[0-9]+(\.[0-9]+)?"
# Expects lowercased text whose lines are prefixed with C if they contain a keyword, or else W if they contain letters.
_HEADER_PATTERN = r"C[^\n]*+(?:[^CW]*+(?:W[^CW]*+)?+C[^\n]*+)*+"
_NEAREST_LINE_PATTERN = r"\A[^\p{L}0-9]*+[^\n]*+"
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}0-9\n]*+\n|\z"
_SENTENCE_TAIL_PATTERN = rf"(?s)\A.*?(?:[.!?]\s|{_PARAGRAPH_END_PATTERN})"
_REVERSED_SENTENCE_TAIL_PATTERN = rf"(?s)\A.*?(?:\s[.!?]|{_PARAGRAPH_END_PATTERN})"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Detect the license of each (`repo`, `path`, `text`) row, adding or replacing these columns:

    - `license`: the license of the template most similar to one of the file's headers. License files such as
      LICENSE or COPYING are also matched on their full text and each paragraph. Falls back to the license of the
      nearest ancestor directory with a license file, then to null. A file that quotes several licenses gets
      only the best match. An unmatched license file yields NOASSERTION, for itself and for the files
      that inherit from it.
    - `license_origin`: "own", "inherited" or null.
    - `license_path`: the file in which the license was found.
    - `similarity`: the cosine similarity of that match.

    A header is any block of lines with license keywords, anywhere in a text of any length. Ties are broken
    by license name, then path. A null or empty text has no header but can inherit a license. A null path
    inherits nothing, and a null `repo` is treated as an ordinary repository. Rows with the same path are each
    evaluated on their own text. Empty input returns no rows.
    """
    file_key = struct("repo", "path", F.hash("text").alias("tag"))
    directory_key = _directory_key(col("repo"), col("path"))
    with Scratch(files.sparkSession) as scratch:
        passages = scratch.store(
            _extract_passages(
                files.select(file_key.alias("file"), col("text").cast("string"))
            )
        )
        # Most headers are duplicates, so score each distinct passage once. Materialise aggregates before joining
        # on such hot keys, here and for directories: Spark cannot split a skewed join directly on an aggregate.
        unique_passages = passages.select("digest", "passage").dropDuplicates(
            ["digest"]
        )
        matches = scratch.store(
            _match_templates(unique_passages, templates, min_similarity)
        )
        file_matches = passages.select("file", "digest").join(matches, "digest", "left")
        file_matches = file_matches.groupBy("file").agg(F.min("match").alias("match"))
        file_matches = materialised(
            file_matches.filter(
                col("match").isNotNull() | _is_license_file(col("file.path"))
            )
        )
        directories = (
            files.filter(col("path").isNotNull())
            .select(directory_key.alias("directory"))
            .distinct()
        )
        inherited_licenses = materialised(
            _resolve_inherited_licenses(
                directories, scratch.store(_find_licensed_directories(file_matches))
            )
        )

    own_col, inherited_col, key_col = (
        unique_column_name(files, name) for name in ("_own", "_inherited", "_key")
    )
    file_licenses = file_matches.select(
        struct("file", _license_match_struct().alias("verdict")).alias(own_col)
    )
    directory_licenses = inherited_licenses.select(struct("*").alias(inherited_col))
    joined = files.withColumn(key_col, file_key).join(
        file_licenses.hint("merge"), col(key_col) == col(own_col)["file"], "left"
    )
    joined = joined.join(
        directory_licenses, directory_key == col(inherited_col)["directory"], "left"
    )

    resolved_match = coalesce(col(own_col)["verdict"], col(inherited_col)["verdict"])
    output_columns = {
        "license": resolved_match["license"],
        "license_origin": when(col(own_col).isNotNull(), "own").when(
            resolved_match.isNotNull(), "inherited"
        ),
        "license_path": resolved_match["path"],
        "similarity": resolved_match["similarity"],
    }
    return joined.withColumns(output_columns).drop(key_col, own_col, inherited_col)


def _is_license_file(path: Column) -> Column:
    return coalesce(path.rlike(_LICENSE_FILE_PATTERN), lit(False))


def _extract_passages(files: DataFrame) -> DataFrame:
    """Extract each file's header variants, plus the full text and each paragraph of license files.

    Keywords only locate a header. It runs from a keyword line to the last keyword line before a gap of two
    lines that contain letters but no keyword.
    """

    def mark_line(line: Column) -> Column:
        marker = (
            when(line.rlike("|".join(LICENSE_KEYWORDS)), "C")
            .when(line.rlike(r"\p{L}"), "W")
            .otherwise("")
        )
        return concat(marker, line)

    def expand_header(header: Column, index: Column) -> Column:
        return _header_variants(
            get("between", index), header, get("between", index + 1)
        )

    text = col("text")
    headers = flatten(transform("headers", expand_header))
    paragraphs = split(text, r"\n[ \t\r]*+\n")
    license_passages = when(
        _is_license_file(col("file.path")), array_append(paragraphs, text)
    ).otherwise(array())
    df = files.withColumn("text", lower(coalesce(text, lit(""))))
    df = df.withColumn(
        "marked", array_join(transform(split(text, r"\r\n?|[\n\f]"), mark_line), "\n")
    )
    df = df.withColumn("headers", regexp_extract_all("marked", lit(_HEADER_PATTERN), 0))
    # Use a generator (explode), or Spark would inline the split into `expand_header` and repeat it for each header.
    df = df.withColumn("between", explode(array(split("marked", _HEADER_PATTERN))))
    df = df.select("file", explode(concat(headers, license_passages)).alias("passage"))
    df = df.withColumn("passage", regexp_replace("passage", _COPYRIGHT_PATTERN, ""))
    return df.withColumn("digest", unhex(md5("passage")))


def _header_variants(before: Column, header: Column, after: Column) -> Column:
    """Return variants of a marked header: keyword lines only, and all lines with and without surrounding context.

    A license name or version can wrap onto lines without a keyword, but those lines may also be code or prose.
    Each side is tried with no context, the nearest line, and the rest of the sentence, however many lines it spans.
    """

    def extract_contexts(text: Column, sentence_pattern: str) -> list[Column]:
        return [
            lit(""),
            regexp_extract(text, _NEAREST_LINE_PATTERN, 0),
            regexp_extract(text, sentence_pattern, 0),
        ]

    prefixes = array(
        *map(
            reverse, extract_contexts(reverse(before), _REVERSED_SENTENCE_TAIL_PATTERN)
        )
    )
    suffixes = array(*extract_contexts(after, _SENTENCE_TAIL_PATTERN))
    expanded = flatten(
        transform(
            prefixes,
            lambda prefix: transform(
                suffixes, lambda suffix: concat(prefix, header, suffix)
            ),
        )
    )
    keyword_lines = array_join(regexp_extract_all(header, lit(r"C[^\n]*+"), 0), "\n")
    variants = array_distinct(array_append(expanded, keyword_lines))
    return transform(variants, lambda variant: regexp_replace(variant, "[CW]", ""))


def _term_frequencies(passages: DataFrame, *key_cols: str) -> DataFrame:
    words = regexp_extract_all(
        replace("passage", lit("licence"), lit("license")), lit(_TERM_PATTERN), 0
    )
    bigrams = transform(
        "words", lambda word, index: concat(word, lit(" "), get("words", index + 1))
    )
    terms = passages.select(*key_cols, words.alias("words"))
    terms = terms.select(
        *key_cols, explode(concat("words", array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*key_cols, "term").agg(
        (1 + log(count("*"))).alias("frequency")
    )


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[LicenseTemplate], num_licenses: int
) -> DataFrame:
    """Return each term's IDF (`rarity`) and its `weight` in the L2-normalised vector of each template containing it."""
    rows = (
        struct(*(lit(value).alias(name) for name, value in template._asdict().items()))
        for template in templates
    )
    templates_df = spark.range(1, numPartitions=1).select(posexplode(array(*rows)))
    template_key = struct("col.fallback", "col.license", "pos").alias("template")
    terms = _term_frequencies(
        templates_df.select(template_key, lower("col.text").alias("passage")),
        "template",
    )
    doc_freq = size(collect_set("template.license").over(Window.partitionBy("term")))
    terms = terms.withColumn("rarity", _idf(doc_freq, num_licenses)).withColumn(
        "weight", expr("frequency * rarity")
    )
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
    terms = terms.withColumn("weight", col("weight") / norm)
    return terms.groupBy("term", "rarity").agg(
        collect_list(struct("template", "weight")).alias("uses")
    )


def _idf(doc_freq: Column, num_licenses: int) -> Column:
    return 1 + log((1 + num_licenses) / (1 + doc_freq))


def _match_templates(
    passages: DataFrame, templates: Sequence[LicenseTemplate], min_similarity: float
) -> DataFrame:
    """Return the best `match` for each digest that reaches `min_similarity`. Better matches sort first."""
    num_licenses = len({template.license for template in templates})
    vectors = _build_template_vectors(passages.sparkSession, templates, num_licenses)
    terms = _term_frequencies(passages, "digest").join(
        broadcast(vectors), "term", "left"
    )
    terms = terms.withColumn(
        "own", col("frequency") * coalesce("rarity", _idf(lit(1), num_licenses))
    )
    terms = terms.withColumn(
        "own",
        col("own") / sqrt(F.sum(col("own") ** 2).over(Window.partitionBy("digest"))),
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    cosine = F.round(F.sum(col("own") * col("weight")), 9)
    similarities = (
        terms.select("digest", "own", inline("uses"))
        .groupBy("digest", "template")
        .agg(cosine.alias("cosine"))
    )
    match = struct(
        "template.fallback", (-col("cosine")).alias("remoteness"), "template.license"
    )
    return (
        similarities.filter(col("cosine") >= min_similarity)
        .groupBy("digest")
        .agg(F.min(match).alias("match"))
    )


def _license_match_struct() -> Column:
    license = coalesce("match.license", lit(UNRECOGNISED))
    return struct(
        license.alias("license"),
        "file.path",
        (-col("match.remoteness")).alias("similarity"),
    )


def _directory_key(repo: Column, path: Column) -> Column:
    segments = F.filter(split(path, "/"), lambda segment: ~segment.isin("", "."))
    return struct(
        repo.alias("repo"),
        F.slice(segments, 1, greatest(size(segments) - 1, lit(0))).alias("steps"),
    )


def _find_licensed_directories(file_matches: DataFrame) -> DataFrame:
    """Return each directory containing license files as `ancestor`, with the best match among them as `verdict`."""
    license_files = file_matches.filter(_is_license_file(col("file.path")))
    license_files = license_files.groupBy(
        _directory_key(col("file.repo"), col("file.path")).alias("ancestor")
    )
    return license_files.agg(
        min_by(
            _license_match_struct(), struct(isnull("match"), "match", "file.path")
        ).alias("verdict")
    )


def _resolve_inherited_licenses(
    directories: DataFrame, licensed_dirs: DataFrame
) -> DataFrame:
    """Resolve each distinct directory to the license of its deepest licensed ancestor, including itself."""
    segments = col("directory.steps")
    ancestors = directories.withColumn(
        "depth", explode(sequence(lit(0), size(segments)))
    )
    ancestors = ancestors.withColumn(
        "ancestor",
        struct("directory.repo", F.slice(segments, 1, "depth").alias("steps")),
    )
    return (
        ancestors.join(licensed_dirs, "ancestor")
        .groupBy("directory")
        .agg(max_by("verdict", "depth").alias("verdict"))
    )
