"""Rejecting documents that are unlike their peers, with built-in functions only.

Two fixed rules remove what is too short or too repetitive. Each other document is described by six
statistics, transformed to be roughly normal, and rejected if it lies too far, by Mahalanobis
distance, from a robust estimate for its language and source. Length is none of the six: a very long
text is not a bad one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermill.functions.sql import named_columns
from ordermill.llm.frames import (
    wrap_rows,
    materialize_compacted,
    let,
    unwrap_rows,
    working_tables,
)
from ordermill.llm.robust_covariance import RobustCovariance, chi_square_quantile
from ordermill.llm.words import words_sql
from ordermill.operators.keys import join_null_safe, prevent_broadcast
from ordermill.operators.skew import join_lookup, with_group_aggregates
from ordermill.storage import materialize

# Each transformed statistic, and the spread below which differences in it don't matter.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.035),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.06),
    "variety": ("ln(n_distinct_words + 1) / ln(n_words + 1)", 0.025),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.2),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.2),
}

_WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualitySettings:
    """A group with fewer than `min_peers` is judged by a wider one, without the last of `peers`.

    `false_alarms` is the share of normally distributed documents that would be rejected.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    peers: tuple[str, ...] = ("lang", "source")
    min_peers: int = 50
    false_alarms: float = 1e-6


DEFAULT_SETTINGS = QualitySettings()


def score_quality(
    docs: DataFrame, settings: QualitySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per row the `text_statistics`, `base_failed`, the squared `distance` and `kept`.

    A null or empty text fails the fixed rules. A null language or source is a group like any other,
    and repeated rows each count. `distance` is null where the fixed rules fail, or where even the
    whole corpus has fewer than `min_peers` documents; those rules then decide alone.
    """
    estimator = RobustCovariance(
        {name: spread for name, (_, spread) in FEATURES.items()}
    )
    limit = chi_square_quantile(1 - settings.false_alarms, len(FEATURES))
    failed = f"""n_words < {max(settings.min_words, 1)}
        OR 100 * n_repeat_words > {settings.max_repeat_percent} * n_words AS base_failed"""
    features = named_columns(
        {name: f"IF(base_failed, NULL, {sql})" for name, (sql, _) in FEATURES.items()}
    )
    with working_tables(docs.sparkSession) as keep:
        measured = materialize(
            compute_text_statistics(docs, settings).selectExpr("*", failed)
        )
        described = measured.select("*", *features)
        models = _fit_cohort_models(
            described.where("NOT base_failed"), estimator, settings
        )
        scored = join_lookup(described, models, ["peers"], ["doc_id", "version"])
        scored = scored.selectExpr(
            *measured.columns, f"{estimator.squared_distance()} AS distance"
        )
        kept = f"NOT base_failed AND coalesce(distance <= {limit}D, true) AS kept"
        return keep(scored.selectExpr("*", kept))


def drop_low_quality(
    docs: DataFrame, settings: QualitySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns. Ids needn't be unique."""
    identity = _document_key_exprs(settings)
    rejected = (
        score_quality(docs, settings).where("NOT kept").select(*identity).distinct()
    )
    rows = wrap_rows(docs, **identity)
    rejected = prevent_broadcast(materialize(rejected))
    return unwrap_rows(join_null_safe(rows, rejected, list(identity), "left_anti"))


def compute_text_statistics(
    docs: DataFrame, settings: QualitySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per row `doc_id`, `version` (a hash of the text), `peers` and the counts below."""
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "length(body) - length(regexp_replace(body, '[#*$%&|<>]+', ''))",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _words_in_repeated_windows("hashes"),
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(body, r'\p{Lu}')",
        "n_distinct_words": "size(array_distinct(hashes))",
    }
    sql = f"struct({', '.join(f'bigint({count}) AS {name}' for name, count in counts.items())})"
    sql = let("lines", r"filter(split(body, '\n'), line -> line RLIKE r'\S')", sql)
    sql = let(
        "words",
        words_sql("body"),
        let("hashes", "transform(words, w -> xxhash64(w))", sql),
    )
    identity = _document_key_exprs(settings)
    rows = docs.select(*named_columns(identity, body="coalesce(text, '')"))
    return rows.selectExpr(*identity, f"inline(array({sql}))")


def _document_key_exprs(settings: QualitySettings) -> dict[str, str]:
    peers = f"CAST(array({', '.join(f'string({p})' for p in settings.peers)}) AS ARRAY<STRING>)"
    return {"doc_id": "bigint(doc_id)", "version": "xxhash64(text)", "peers": peers}


def _words_in_repeated_windows(word_hashes: str) -> str:
    """Windows are hashed by doubling, and sorted only if two are equal: n log n at worst."""
    windows, span = word_hashes, 1
    while span < _WINDOW_WORDS:
        doubled = "(later, at) -> xxhash64(grams[at], later)"
        second_halves = f"slice(grams, {span + 1}, size(grams))"
        windows = let("grams", windows, f"transform({second_halves}, {doubled})")
        span *= 2
    in_order = (
        "sort_array(transform(windows, (hash, at) -> struct(hash AS hash, at AS at)))"
    )
    has_twin = (
        "(one, at) -> one.hash IN (get(sorted, at - 1).hash, get(sorted, at + 1).hash)"
    )
    starts = let("sorted", in_order, f"sort_array(filter(sorted, {has_twin}).at)")
    new_words = f"(start, at) -> least({_WINDOW_WORDS}, get(starts, at + 1) - start)"
    covered = (
        f"aggregate(transform(starts, {new_words}), 0, (total, more) -> total + more)"
    )
    any_twins = "size(array_distinct(windows)) < size(windows)"
    return let(
        "windows", windows, f"IF({any_twins}, {let('starts', starts, covered)}, 0)"
    )


def _fit_cohort_models(
    described: DataFrame, estimator: RobustCovariance, settings: QualitySettings
) -> DataFrame:
    """For each value of `peers`, the estimate of its narrowest cohort that is large enough."""
    cohorts = "explode(transform(sequence(0, size(peers)), n -> slice(peers, 1, n))) AS cohort"
    groups = described.groupBy("peers").count().selectExpr("*", cohorts)
    enough = f"sum(count) >= {settings.min_peers}"
    large = with_group_aggregates(groups, ["cohort"], {}, ["peers"], enough)
    narrowest = named_columns(cohort="slice(peers, 1, max(size(cohort)))")
    chosen = materialize(large.groupBy("peers").agg(*narrowest))
    points = described.selectExpr(*FEATURES, cohorts)
    needed = materialize_compacted(
        chosen.select("cohort").distinct(), n_groups := chosen.count()
    )
    points = materialize(
        join_lookup(points, needed, ["cohort"], list(FEATURES), "left_semi")
    )
    models = join_lookup(chosen, estimator.fit(points, "cohort"), ["cohort"], ["peers"])
    return materialize_compacted(models, n_groups)
