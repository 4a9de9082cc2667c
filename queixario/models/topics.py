"""Unsupervised topic clustering of irregularity wordings, without labels or keywords."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import NGram
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    getbit,
    lit,
    log1p,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from queixario import settings
from queixario.functions.text import STOP_WORDS, words
from queixario.models.themes import count_wordings
from queixario.operators.columns import union_by_name, with_computed_column
from queixario.operators.ranking import Ranking, top_n_per_group
from queixario.plans.silver.tables import (
    BANK_IRREGULARITIES,
    CONSORTIUM_IRREGULARITIES,
    IRREGULARITY_CATALOG,
)
from queixario.storage.scratch import checkpoint_rows
from queixario.storage.warehouse import Warehouse
from queixario.workspace import Workspace

_DIMENSIONS = 64
_SMOOTHING_STEPS = 3
_KMEANS_RUNS = 3
_MIN_BOILERPLATE_FREQUENCY = 5
_TERMS_PER_TOPIC_NAME = 3


def count_wordings_by_sector(
    banks: DataFrame, consortia: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each wording in the three raw tables, with its row count per sector and whether it is catalogued."""
    sources = {
        "linhas_bancos": banks,
        "linhas_consorcios": consortia,
        "linhas_catalogo": catalog,
    }
    counts = union_by_name(
        count_wordings(raw_df).withColumnRenamed("linhas", name)
        for name, raw_df in sources.items()
    )
    return counts.groupBy("irregularidade").agg(
        zeroifnull(F.sum("linhas_bancos")).alias("linhas_bancos"),
        zeroifnull(F.sum("linhas_consorcios")).alias("linhas_consorcios"),
        (count("linhas_catalogo") > 0).alias("catalogada"),
    )


def with_topics(wordings: DataFrame, topics: int = 8) -> DataFrame:
    """Add a 1-based topic id (`tema`) and the topic's most frequent terms (`termos`) to distinct wordings.

    Wordings are clustered by k-means on their subject terms. Wordings with no letters get a null topic.
    """
    tokenised_df = checkpoint_rows(
        wordings.withColumn("_words", words("irregularidade"))
    )
    valid_df = tokenised_df.filter(array_size("_words") > 0)
    num_wordings = valid_df.count()
    unassigned_df = tokenised_df.filter(array_size("_words") == 0).select(
        *wordings.columns,
        lit(None).cast("int").alias("tema"),
        lit(None).cast("string").alias("termos")
    )
    if num_wordings == 0:
        return unassigned_df

    terms = checkpoint_rows(
        _with_idf(
            _extract_subject_terms(valid_df, num_wordings / (2 * topics)), num_wordings
        )
    )
    # Even with a seed, k-means initialisation depends on row order, so make that order deterministic.
    vectors = embed_wordings(terms).repartition(
        settings.SHUFFLE_PARTITIONS.get(terms.sparkSession), "irregularidade"
    )
    features = array_to_vector("vector").alias("features")
    vectors = checkpoint_rows(
        vectors.sortWithinPartitions("irregularidade").select(
            "irregularidade", features
        )
    )
    models = (
        KMeans(k=topics, distanceMeasure="cosine", seed=seed).fit(vectors)
        for seed in range(_KMEANS_RUNS)
    )
    model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    assignments = model.transform(vectors).select(
        "irregularidade", (col("prediction") + 1).alias("tema")
    )
    topic_names = _build_topic_names(terms.join(assignments, "irregularidade"))
    assigned_df = valid_df.join(assignments, "irregularidade").join(
        broadcast(topic_names), "tema"
    )
    return assigned_df.select(*unassigned_df.columns).unionByName(unassigned_df)


def embed_wordings(terms: DataFrame) -> DataFrame:
    """Compute a unit `vector` for each wording from sparse rows of (irregularidade, term, weight).

    Term vectors are initialised from hashes, so the vocabulary needs no cap. Wording and term vectors are then
    alternately set to each other's normalised weighted mean, which captures second-order co-occurrence.
    """
    signs = (getbit(xxhash64("term"), lit(bit)) - 0.5 for bit in range(_DIMENSIONS))
    wording_vectors = _compute_unit_centroids(
        terms.withColumn("vector", array(*signs)), "irregularidade"
    )
    for _ in range(_SMOOTHING_STEPS):
        term_vectors = _compute_unit_centroids(
            terms.join(wording_vectors, "irregularidade"), "term"
        )
        wording_vectors = _compute_unit_centroids(
            terms.join(term_vectors, "term"), "irregularidade"
        )
    return wording_vectors


def irregularity_topic_grouping(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    topics: int = 8,
) -> DataFrame:
    """Cluster all bank, consortium and catalogue wordings into draft topics for analyst review."""
    workspace = Workspace(spark, data_dir, warehouse)
    raw_tables = map(
        workspace.raw,
        (BANK_IRREGULARITIES, CONSORTIUM_IRREGULARITIES, IRREGULARITY_CATALOG),
    )
    return with_topics(count_wordings_by_sector(*raw_tables), topics)


def _extract_subject_terms(
    tokenised_df: DataFrame, boilerplate_threshold: float
) -> DataFrame:
    """Extract terms, removing stop words and official boilerplate such as 'falta de comprovante'.

    A bigram must occur in at least `boilerplate_threshold` wordings to count as boilerplate. Subject words may
    be just as frequent, but their neighbours vary. A wording that would be left empty keeps all its words.
    """
    ngram_df = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(tokenised_df)
    bigrams = ngram_df.select(
        "irregularidade", posexplode("_pairs").alias("place", "pair")
    )
    doc_counts = bigrams.groupBy("pair").agg(
        count_distinct("irregularidade").alias("uses")
    )
    boilerplate = bigrams.join(
        doc_counts.filter(
            col("uses") >= max(boilerplate_threshold, _MIN_BOILERPLATE_FREQUENCY)
        ),
        "pair",
    )
    positions_df = boilerplate.groupBy("irregularidade").agg(
        collect_set("place").alias("frames")
    )

    def is_subject_word(word: Column, position: Column) -> Column:
        is_boilerplate = arrays_overlap(
            coalesce("frames", array()), array(position - 1, position)
        )
        return ~is_boilerplate & ~word.isin(STOP_WORDS)

    subject_words = F.filter("_words", is_subject_word)
    terms = array_distinct(
        when(array_size(subject_words) > 0, subject_words).otherwise(col("_words"))
    )
    return tokenised_df.join(positions_df, "irregularidade", "left").select(
        "irregularidade", explode(terms).alias("term")
    )


def _with_idf(terms: DataFrame, num_wordings: int) -> DataFrame:
    """Add each term's inverse document frequency."""
    return terms.join(
        terms.groupBy("term").agg(log1p(num_wordings / count("*")).alias("weight")),
        "term",
    )


def _compute_unit_centroids(df: DataFrame, key: str) -> DataFrame:
    components = df.select(key, "weight", posexplode("vector"))
    # Round so that floating-point summation order cannot change the clusters.
    sums = components.groupBy(key, "pos").agg(
        F.round(F.sum(col("weight") * col("col")), 9).alias("sum")
    )
    vectors = sums.groupBy(key).agg(
        sort_array(collect_list(struct("pos", "sum")))["sum"].alias("sums")
    )
    norm = sqrt(aggregate("sums", lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = transform("sums", lambda x: x / col("length"))
    return with_computed_column(vectors, "length", norm).select(
        key, unit_vector.alias("vector")
    )


def _build_topic_names(topic_terms: DataFrame) -> DataFrame:
    """Return one row per topic, named after its most frequent terms."""
    term_counts = topic_terms.groupBy("tema", "term").count()
    top_terms = top_n_per_group(
        term_counts, Ranking("place", ["tema"], "count", "term"), _TERMS_PER_TOPIC_NAME
    )
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return top_terms.groupBy("tema").agg(array_join(sorted_terms, ", ").alias("termos"))
