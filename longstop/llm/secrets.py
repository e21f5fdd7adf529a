"""Secret detection: high-recall regexes extract candidates, and a random forest filters out false positives.

Features include a candidate's length, character class transitions, dictionary coverage, document path and
surrounding words. The forest is trained with MLlib on a bounded sample of reviewed findings and then compiled to a
single SQL expression, so scanning uses only built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longstop.llm.corpus import document_key
from longstop.llm.expressions import let, text_or_empty, split_on_whitespace
from longstop.sources import storage

DICTIONARY_WORDS = 5000
MAX_TRAINING_FINDINGS = 50_000
NUM_TREES = 24
TREE_DEPTH = 8
CONTEXT_CHARACTERS = 48
SECRET_SCORE_THRESHOLD = 0.5

# Keywords that indicate a credential, a harmless identifier or a placeholder value.
_SECRET_WORDS = "key|token|secret|passw|pwd|credential|auth|bearer"
_HARMLESS_WORDS = "commit|revision|sha[0-9]*|md5|checksum|digest|hash|etag|uuid|request|trace|order|card|example"
_PLACEHOLDER_WORDS = (
    r"example|sample|dummy|change|your|here|redacted|xxxx|\*\*\*\*|[<{$]"
)
# Path patterns for tests, examples and documentation, and for real configuration files.
_SAMPLE_PATHS = "test|spec|fixture|example|sample|mock|docs?/|readme|lock"
_SETTINGS_PATHS = (
    r"\.env|config|setting|credential|secret|deploy|\.(ini|ya?ml|toml|properties)$"
)
# API key prefixes of well-known services.
_KEY_PREFIXES = (
    "^(AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|sk-|eyJ)"
)

_TOKEN_CHAR_CLASS = "[A-Za-z0-9+/_-]"
_ASSIGNED_VALUE_PATTERN = r"""(?<=[=:]|[=:][ "']|[=:] ["'])(?![/=])[^\s"',;]{8,}+"""
_LONG_TOKEN_PATTERN = rf"(?={_TOKEN_CHAR_CLASS}{{16}})(?![A-Z]?[a-z]++(?!{_TOKEN_CHAR_CLASS})){_TOKEN_CHAR_CLASS}++(?:==?(?![^\s\"',;]))?"
# Matches a value of 8+ characters after = or :, or a token of 16+ characters that is not a plain word.
CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z0-9])(?=\S{{8}})(?:{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN})"
)

_NGRAM_SIZE = 4


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``path``, ``start``, ``candidate`` and ``before``/``after`` context.

    ``start`` is a zero-based code point offset. Context stops at adjacent candidates. Texts without candidates
    produce no rows, null ids and paths pass through, and duplicate rows are reported once.
    """
    text = text_or_empty()
    exploded_df = docs.select(
        document_key(path_column).alias("key"),
        F.col(path_column).alias("path"),
        F.posexplode_outer(
            let(
                F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0),
                lambda matches: _attach_context(text, matches),
            )
        ),
    )
    candidates_df = (
        exploded_df.filter("pos IS NOT NULL")
        .select("key", "path", "pos", "col.*")
        .distinct()
    )
    window = (
        Window.partitionBy("key")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = F.sum(F.col("gap") + F.length("candidate")).over(window) - F.length(
        "candidate"
    )
    return candidates_df.select(
        "key.doc_id", "path", start.alias("start"), "candidate", "before", "after"
    )


def build_dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """Return the ``size`` most frequent lowercase words of 4 to 20 letters in the corpus."""
    words_df = docs.select(
        F.explode_outer(split_on_whitespace(text_or_empty())).alias("word")
    )
    counts_df = (
        words_df.filter(F.octet_length("word").between(_NGRAM_SIZE, 20))
        .groupBy("word")
        .count()
    )
    lowercase_df = counts_df.filter(F.col("word").rlike(r"^[a-z]+\z"))
    return [
        row.word for row in lowercase_df.orderBy(F.desc("count"), "word").take(size)
    ]


def build_finding_features(dictionary: Collection[str]) -> dict[str, Column]:
    """Build the feature columns for a finding. A null path, candidate or context is treated as an empty string."""
    candidate, path, before, after = (
        F.coalesce(name, F.lit("")) for name in ("candidate", "path", "before", "after")
    )
    length = F.greatest(F.length(candidate), F.lit(1))
    line_prefix = F.lower(F.substring_index(before, "\n", -1))
    line_context = F.concat_ws(
        " ", line_prefix, F.lower(F.substring_index(after, "\n", 1))
    )

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    features = {
        "length": length,
        "kind_changes": match_ratio(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^a-zA-Z0-9](?=[a-zA-Z0-9])"
        ),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "hex_digits": match_ratio("[0-9a-fA-F]"),
        "separators": match_ratio("[-_./]"),
        "dictionary_coverage": _dictionary_coverage(dictionary),
        "key_prefix": candidate.rlike(_KEY_PREFIXES),
        "placeholder": F.lower(candidate).rlike(_PLACEHOLDER_WORDS),
        "sample_path": F.lower(path).rlike(_SAMPLE_PATHS),
        "settings_path": F.lower(path).rlike(_SETTINGS_PATHS),
        "assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "secret_word": line_prefix.rlike(rf"({_SECRET_WORDS})\w*\W*(\w+\W+)?\z"),
        "harmless_word": line_context.rlike(rf"(?<![a-z])({_HARMLESS_WORDS})(?![a-z])"),
    }
    return {name: value.cast("double") for name, value in features.items()}


@dataclass(frozen=True)
class SecretFilter:
    """A dictionary and one SQL expression per tree over ``build_finding_features``. Both can be stored as plain text."""

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]

    def score(self, findings_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the finding is a secret, averaged over all trees."""
        features = (
            value.alias(name)
            for name, value in build_finding_features(self.dictionary).items()
        )
        # The inline_outer generator stops the optimiser from duplicating the features in every branch that uses them.
        features_df = findings_df.select(
            F.struct("*").alias("finding"), F.inline_outer(F.array(F.struct(*features)))
        )
        score_sum = F.aggregate(
            F.array(*map(F.expr, self.trees)), F.lit(0.0), lambda acc, x: acc + x
        )
        input_columns = (
            F.col("finding")[name].alias(name)
            for name in findings_df.columns
            if name.lower() != "score"
        )
        return features_df.select(
            *input_columns, (score_sum / len(self.trees)).alias("score")
        )


def fit_secret_filter(
    reviewed_df: DataFrame,
    dictionary: Collection[str],
    max_findings: int = MAX_TRAINING_FINDINGS,
    seed: int = 0,
) -> SecretFilter:
    """Train a filter on ``find_candidates`` rows labelled with ``is_secret``, ignoring unlabelled rows.

    Up to ``max_findings`` rows are sampled by hash, so the same findings produce the same forest. With no labelled
    rows, the filter keeps every candidate.
    """
    labelled_df = reviewed_df.select(
        "path", "candidate", "before", "after", "is_secret"
    ).dropna(subset="is_secret")
    sample_df = labelled_df.orderBy(F.xxhash64(*labelled_df.columns)).limit(
        max_findings
    )
    features = build_finding_features(dictionary)
    label = F.col("is_secret").cast("double").alias("label")
    train_df = storage.materialize(
        sample_df.select(label, *(v.alias(name) for name, v in features.items())),
        "findings",
    )
    classes = [row.label for row in train_df.select("label").distinct().collect()]
    if len(classes) < 2:
        return SecretFilter(tuple(dictionary), (f"{min(classes, default=1.0)}D",))
    estimator = RandomForestClassifier(
        numTrees=NUM_TREES, maxDepth=TREE_DEPTH, minInstancesPerNode=2, seed=seed
    )
    forest = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            train_df
        )
    )
    return SecretFilter(
        tuple(dictionary),
        forest_as_sql(reviewed_df.sparkSession, forest, list(features)),
    )


def scan_secrets(
    docs: DataFrame, model: SecretFilter, path_column: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``start``, ``length``, ``score`` and ``is_secret`` for each candidate.

    Values are redacted so the report can be shared: ``hint`` shows only the first quarter, up to four characters.
    """
    length = F.length("candidate").cast("long")
    return model.score(find_candidates(docs, path_column)).select(
        "doc_id",
        "path",
        "start",
        length.alias("length"),
        F.left("candidate", F.least(F.lit(4), (length / 4).cast("int"))).alias("hint"),
        "score",
        (F.col("score") >= SECRET_SCORE_THRESHOLD).alias("is_secret"),
    )


def forest_as_sql(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    feature_names: list[str],
) -> tuple[str, ...]:
    """Compile each tree of a binary classifier to nested SQL conditionals that return the probability of class 1."""
    model_dir = storage.new_temp_path(spark, "forest")
    forest.save(model_dir)
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(
            storage.join(model_dir, "data")
        ).collect()
    }

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.impurityStats[1] / (sum(node.impurityStats) or 1)!r}D"
        condition = f"`{feature_names[node.split.featureIndex]}` <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"if({condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

    return tuple(
        node_to_sql(tree_id, node_id)
        for tree_id, node_id in sorted(nodes)
        if node_id == 0
    )


def _attach_context(text: Column, candidates: Column) -> Column:
    """Pair each candidate with its surrounding context. Only texts that contain candidates are split."""

    def build_context_structs(gaps: Column) -> Column:
        return F.transform(
            candidates,
            lambda candidate, i: F.struct(
                candidate.alias("candidate"),
                F.length(gaps[i]).alias("gap"),
                F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    return F.when(
        F.size(candidates) > 0,
        let(F.split(text, CANDIDATE_PATTERN), build_context_structs),
    )


def _dictionary_coverage(dictionary: Collection[str]) -> Column:
    """Return the fraction of a candidate's character 4-grams that occur in a dictionary word."""
    ngrams = {
        word[start : start + _NGRAM_SIZE].lower()
        for word in dictionary
        for start in range(len(word) - _NGRAM_SIZE + 1)
    }
    # Build a SQL string to send thousands of literals to the JVM in one call.
    literals_sql = (
        ", ".join(f"'{ngram}'" for ngram in sorted(ngrams) if ngram.isalpha()) or "''"
    )
    candidate_ngrams_sql = f"regexp_extract_all(lower(coalesce(candidate, '')), '(?=(.{{{_NGRAM_SIZE}}}))', 1)"
    match_count = F.expr(
        f"size(filter({candidate_ngrams_sql}, piece -> piece IN ({literals_sql})))"
    )
    return match_count / F.greatest(F.length("candidate") - (_NGRAM_SIZE - 1), F.lit(1))
