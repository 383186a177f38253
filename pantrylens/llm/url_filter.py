"""Allow or block pages by URL, using rules first and gradient-boosted trees as a fallback.

The model uses the lexical features from :mod:`pantrylens.llm.url_features` and a target encoding of
each URL suffix, based on how many labelled URLs share it and how many of those were blocked. During
training, these statistics are computed out of fold to prevent label leakage.

Pages are scored without a shuffle when the statistics are small enough to broadcast. Otherwise only
distinct URLs are joined to the statistics, using salted joins, and a page is shuffled at most once.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    length,
    lit,
    log10,
    map_from_arrays,
    pmod,
    sha2,
    struct,
    substring,
    substring_index,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from pantrylens.llm.frames import join_with_size_hint, columns_except
from pantrylens.llm.url_features import (
    lexical_features,
    url_suffixes,
    url_host,
    url_path,
)
from pantrylens.session import shuffle_partitions
from pantrylens.sources.scratch import Workspace, materialize

ALLOW, BLOCK = "allow", "block"

FOLDS = 5

# Pseudo-count that smooths each suffix's block rate towards the global block rate.
PRIOR_URL_COUNT = 5

# Maximum number of suffixes of one kind for which statistics are broadcast (about 15 MB).
BROADCAST_SUFFIXES = 80_000

# A URL with more than CROWDED_PAGES pages is a hot key. Up to HOT_SUFFIX_URLS hot keys use a
# broadcast join, so their pages are not shuffled.
CROWDED_PAGES = 10_000
HOT_SUFFIX_URLS = 100_000

# Target number of training examples per task.
_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class UrlModel:
    """A GBT model (``trees``), suffix ``statistics`` and the global block rate (``blocked``).

    ``trees`` is None unless both classes occur, in which case every URL scores the global rate.
    ``large_kinds`` holds the suffix kinds whose statistics are too large to broadcast.
    """

    trees: GBTClassificationModel | None
    statistics: DataFrame
    blocked: float
    large_kinds: frozenset[str]


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    ``rules`` maps a lowercase host and path prefix, such as ``example.net/en/``, to ``allow`` or
    ``block``. A rule matches its host and all subdomains. The longest match wins, with ties broken
    by the longer host. ``rule`` and ``verdict`` are null if no rule matches.

    Rules are grouped into one hash set per (host label count, path length), so the cost grows little
    with the number of rules. Other columns are passed through, unless they share a name with an
    output column.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule must say {ALLOW} or {BLOCK}")
    rule_groups = defaultdict(list)
    for rule in rules:
        host = rule.partition("/")[0]
        if not host:
            raise ValueError(f"The rule {rule!r} names no host")
        rule_groups[host.count(".") + 1, len(rule) - len(host)].append(rule)

    matches = [lit(None).cast("struct<length: int, labels: int, rule: string>")]
    for (num_labels, path_length), group_rules in rule_groups.items():
        path_prefix = substring("path", 1, path_length)
        lookup_key = concat(
            substring_index("host", ".", -num_labels), path_prefix
        ).alias("rule")
        candidate = struct(
            length(lookup_key).alias("length"),
            lit(num_labels).alias("labels"),
            lookup_key,
        )
        matches.append(when(lookup_key.isin(group_rules), candidate))
    is_blocked = col("rule").isin([rule for rule in rules if rules[rule] == BLOCK])

    url = col("url").cast("string")
    passthrough_cols = columns_except(pages, ["host", "path", "rule", "verdict"])
    return (
        pages.select(
            *passthrough_cols, url_host(url).alias("host"), url_path(url).alias("path")
        )
        .withColumn("rule", array_max(array(*matches))["rule"])
        .withColumn(
            "verdict", when(is_blocked, BLOCK).when(col("rule").isNotNull(), ALLOW)
        )
    )


def train_url_model(
    examples: DataFrame,
    max_rows: int = 200_000,
    trees: int = 20,
    depth: int = 4,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> UrlModel:
    """Train a classifier that predicts ``blocked`` from ``url``.

    Suffix statistics use all examples. If there are more than ``max_rows``, the trees are fitted on
    a deterministic random sample with that expected size. Rows with a null in either column are
    dropped and the rest are deduplicated. Other columns are ignored. With no examples, every URL
    scores 0.
    """
    labelled_df = examples.select(
        col("url").cast("string"), col("blocked").cast("boolean")
    )
    url_hash = xxhash64("url", lit(seed))
    labelled_df = (
        labelled_df.dropna()
        .distinct()
        .select(
            "url",
            url_host(col("url")).alias("host"),
            url_path(col("url")).alias("path"),
            col("blocked").cast("int").alias("label"),
            url_hash.alias("draw"),
            pmod(url_hash, lit(FOLDS)).alias("fold"),
        )
    )
    with Workspace() as workspace:
        labelled_df = workspace.save(labelled_df, "urls")
        num_rows, block_rate = labelled_df.agg(
            count("*"), zeroifnull(avg("label"))
        ).first()
        stats_df = materialize(_compute_suffix_statistics(labelled_df), "suffixes")
        large_kinds_df = (
            stats_df.groupBy("kind").count().filter(col("count") > BROADCAST_SUFFIXES)
        )
        model = UrlModel(
            None,
            stats_df,
            block_rate,
            frozenset(row.kind for row in large_kinds_df.collect()),
        )
        if block_rate in (0, 1):
            return model

        sample_bucket = pmod(xxhash64("draw"), lit(num_rows))
        num_partitions = math.ceil(min(num_rows, max_rows) / _ROWS_PER_TASK)
        # Repartition and sort deterministically so the fit does not depend on input partitioning.
        train_df = (
            _with_features(labelled_df.filter(sample_bucket < max_rows), model)
            .repartitionById(num_partitions, sample_bucket.cast("int"))
            .sortWithinPartitions("draw", "label")
        )
        classifier = GBTClassifier(
            maxIter=trees,
            maxDepth=depth,
            stepSize=learning_rate,
            minInstancesPerNode=3,
            seed=seed,
        )
        return replace(
            model, trees=classifier.fit(train_df.select("label", "features"))
        )


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (the block probability).

    The verdict comes from :func:`apply_rules` if a rule matches. Otherwise it is ``block`` when the
    score is at least ``threshold``, and ``allow`` when it is lower.

    A URL that is null, empty or has no ``://`` gets an empty host and path and is classified by the
    model. Long URLs are not truncated. Every row, including duplicates, is returned and classified
    by its URL alone. Other columns are passed through, unless they share a name with an output
    column. Empty input produces empty output.
    """
    with_rules_df = apply_rules(pages, rules)
    passthrough = struct(*columns_except(with_rules_df, ["verdict", "score"])).alias(
        "rest"
    )
    url = coalesce(col("url").cast("string"), lit("")).alias("url")
    rows = with_rules_df.select(passthrough, url, "host", "path", "verdict")
    if model.trees is None:
        rows = rows.withColumn("score", lit(float(model.blocked)))
    elif model.large_kinds:
        rows = _score_distinct_urls(rows, model)
    else:
        rows = _score_rows(rows, model)
    model_verdict = when(col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return rows.select(
        "rest.*", coalesce("verdict", model_verdict).alias("verdict"), "score"
    )


def _score_rows(rows: DataFrame, model: UrlModel) -> DataFrame:
    """Add the model's ``score`` to rows with ``url``, ``host`` and ``path`` columns."""
    features_df = _with_features(rows.withColumn("fold", lit(FOLDS)), model)
    score = vector_to_array("probability")[1].alias("score")
    return model.trees.transform(features_df).select(*rows.columns, score)


def _score_distinct_urls(rows: DataFrame, model: UrlModel) -> DataFrame:
    """Like :func:`_score_rows`, but score each distinct URL once and join back to the wide rows."""
    digest = unhex(sha2("url", 256)).alias("digest")
    with Workspace() as workspace:
        urls_df = workspace.save(rows.groupBy("url", "host", "path").count(), "urls")
        scores_df = materialize(
            _score_rows(urls_df, model).select(digest, "score", "count"), "scores"
        )
    hot_urls_df = scores_df.filter(col("count") > CROWDED_PAGES).orderBy(
        desc("count"), "digest"
    )
    hot_urls_df = broadcast(hot_urls_df.limit(HOT_SUFFIX_URLS).drop("count"))
    rows = rows.select("*", digest)
    non_hot_df = join_with_size_hint(
        rows.join(hot_urls_df, "digest", "anti"), scores_df.drop("count"), numbers=4
    )
    return non_hot_df.unionByName(rows.join(hot_urls_df, "digest")).drop("digest")


def _compute_suffix_statistics(labelled_df: DataFrame) -> DataFrame:
    """Compute out-of-fold ``urls`` and ``blocks`` counts per ``kind`` and hashed ``suffix``.

    Element ``i`` of each array excludes fold ``i``. The last element includes all folds.
    """
    suffixes = url_suffixes(col("host"), col("path"))
    suffix_hashes = map_from_arrays(
        lit(list(suffixes)), array(*map(xxhash64, suffixes.values()))
    )
    fold_filters = [col("fold") != fold for fold in range(FOLDS + 1)]
    return (
        labelled_df.select(
            explode(suffix_hashes).alias("kind", "suffix"), "fold", "label"
        )
        .groupBy("kind", "suffix")
        .agg(
            array(*map(count_if, fold_filters)).alias("urls"),
            array(
                *[count_if(cond & (col("label") == 1)) for cond in fold_filters]
            ).alias("blocks"),
        )
    )


def _with_features(rows: DataFrame, model: UrlModel) -> DataFrame:
    """Add a ``features`` vector to rows with ``url``, ``host``, ``path`` and ``fold`` columns."""
    host = col("host")
    path = col("path")
    features_df = rows
    features = list(lexical_features(col("url"), host, path).values())

    def get_out_of_fold_count(counts_col: str) -> Column:
        return zeroifnull(get(counts_col, col("fold").cast("int")))

    for kind, suffix in url_suffixes(host, path).items():
        smoothed_blocks = (
            get_out_of_fold_count("blocks") + PRIOR_URL_COUNT * model.blocked
        )
        rate = smoothed_blocks / (get_out_of_fold_count("urls") + PRIOR_URL_COUNT)
        # Keep only the order of magnitude, so the model cannot identify a suffix by its count.
        support = ceil(log10(get_out_of_fold_count("urls") + 1))
        suffix_features = {f"{kind}_rate": rate, f"{kind}_support": support}
        join_keys, stats_df = _prepare_suffix_join(rows, model, kind, suffix)
        features_df = features_df.withColumns(join_keys).join(
            stats_df, list(join_keys), "left"
        )
        features_df = features_df.withColumns(suffix_features).drop(*stats_df.columns)
        features += map(col, suffix_features)
    vector = array_to_vector(array(*[feature.cast("double") for feature in features]))
    return features_df.select(*rows.columns, vector.alias("features"))


def _prepare_suffix_join(
    rows: DataFrame, model: UrlModel, kind: str, suffix: Column
) -> tuple[dict[str, Column], DataFrame]:
    """Return the join keys for ``rows`` and the statistics table for one suffix kind.

    Large kinds use a salted join, with ``lane`` as the salt. A suffix's statistics are replicated
    only to the salt values that occur with it. This spreads a large site's URLs across all tasks
    without replicating rare suffixes.
    """
    stats_df = model.statistics.filter(col("kind") == kind).select(
        "suffix", "urls", "blocks"
    )
    join_keys = {"suffix": xxhash64(suffix)}
    if kind not in model.large_kinds:
        return join_keys, broadcast(stats_df)
    join_keys["lane"] = pmod(
        xxhash64("url"), lit(4 * shuffle_partitions(rows.sparkSession))
    )
    salted_keys_df = rows.withColumns(join_keys).select(*join_keys).distinct()
    return join_keys, salted_keys_df.join(stats_df.hint("merge"), "suffix").hint(
        "merge"
    )
