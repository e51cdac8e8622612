"""Toxicity grading with cumulative-link ordinal regression on sparse text features.

Each text is split into overlapping windows and takes the maximum window score. A window's score is
the sum of its term weights, normalized by its length. The probability that the grade exceeds ``k``
is ``logistic(score - threshold[k])``, so all thresholds share the same weights (McCullagh, 1980).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Interaction,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.expressions import evaluate_once, null_to_empty
from wordtide.llm.frames import unpack_row, stored, pack_row

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_STEM_LENGTH = 5
# Term counts are capped and normalized per window, so scores do not shrink as texts get longer.
_WINDOW_WORDS = 400
# Cap on a term's count per window, so repeating one ambiguous word cannot flag a text as toxic.
_SATURATION = 4
# Window length, in terms, at which length normalization becomes significant.
_SHORT_TEXT_LENGTH = 100
# Minimum G statistic for a term to be selected as a feature (p = 0.001).
_MIN_CHI_SQUARED = 10.83
# Smooths a term's association with toxicity by adding this many texts at the base rate.
_PRIOR_PSEUDOCOUNT = 5
# Scale of the threshold indicators. It is large so that regularization barely affects thresholds.
_STEP_SCALE = 10.0
_ROWS_PER_TASK = 20_000


def extract_text_features(text: Column) -> Column:
    """Return the lower-cased words of a text, followed by their stems (a prefix plus a dash)."""

    def append_stems(words: Column) -> Column:
        return F.concat(
            words,
            F.transform(
                words, lambda w: F.concat(w.substr(1, _STEM_LENGTH), F.lit("-"))
            ),
        )

    words = F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(_WORD_PATTERN), 0)
    return evaluate_once(words, append_stems)


def _literal_array(values: Sequence[str | float], element_type: str) -> Column:
    """Build an array from one string literal, which plans much faster than a literal per value.

    The values must not contain spaces.
    """
    parts = F.split(F.lit(" ".join(map(str, values))), " ")
    return F.slice(parts, 1, len(values)).cast(f"array<{element_type}>")


def _length_normalizer(terms: Column) -> Column:
    """Return the length normalization factor for a text's windows. Each word yields two terms."""
    return 1 / F.sqrt(
        1 + F.least(F.size(terms), F.lit(2 * _WINDOW_WORDS)) / _SHORT_TEXT_LENGTH
    )


def _filter_known_terms(terms: Column, vocabulary: Sequence[str]) -> Column:
    """Return the sorted terms found in ``vocabulary``, each at most ``_SATURATION`` times."""

    def cap_repeats(matches: Column) -> Column:
        return F.filter(
            matches, lambda term, i: ~term.eqNullSafe(F.get(matches, i - _SATURATION))
        )

    return evaluate_once(
        F.sort_array(F.filter(terms, lambda t: t.isin(*vocabulary))), cap_repeats
    )


def _sum_weights(terms: Column, weights: dict[str, float]) -> Column:
    """Sum the weights of ``terms``. Every term must be present in ``weights``."""
    weight_map = F.map_from_arrays(
        _literal_array(list(weights), "string"),
        _literal_array(list(weights.values()), "double"),
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + weight_map[term])


def _max_weight_window(terms: Column, weights: dict[str, float]) -> Column:
    """Return the total ``weight`` and matched terms (``uses``) of the highest-weighted window.

    ``terms`` is the output of ``extract_text_features``. Windows overlap by half, and the last one
    is aligned to the end of the text so that all have the same length.
    """
    n_words = F.shiftright(F.size(terms), 1)
    stride = _WINDOW_WORDS // 2
    length = F.least(n_words, F.lit(_WINDOW_WORDS))
    last_start = n_words - length

    def with_weight(matches: Column) -> Column:
        return F.struct(
            _sum_weights(matches, weights).alias("weight"), matches.alias("uses")
        )

    def score_window(start: Column) -> Column:
        first = F.least(start, last_start) + 1
        words = F.slice(terms, first, length)
        stems = F.slice(terms, first + n_words, length)
        return evaluate_once(
            _filter_known_terms(F.concat(words, stems), list(weights)), with_weight
        )

    return F.array_max(
        F.transform(
            F.sequence(F.lit(0), last_start + stride - 1, F.lit(stride)), score_window
        )
    )


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model: ascending ``grades``, the ``thresholds`` between them and term ``weights``."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: dict[str, float]

    def score_of(self, terms: Column) -> Column:
        """Return the maximum window score for the output of ``extract_text_features``."""
        return _max_weight_window(terms, self.weights)["weight"] * _length_normalizer(
            terms
        )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    max_rows: int = 30_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by hash and return their features and ``grade``.

    Grades are integers, and the lowest means clean. Labels with a null id, a null grade or no
    matching document are ignored. Rows are deduplicated by id, keeping the highest grade and the
    text that sorts last.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    grades = (
        labels.select(
            F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("grade").alias("grade"))
        .join(texts.select("id").distinct(), "id")
    )
    sampled_grades = stored(grades.orderBy(F.xxhash64("id"), "id").limit(max_rows))
    sample = texts.join(F.broadcast(sampled_grades), "id").groupBy("id", "grade")
    sample = sample.agg(F.max("text").alias("text"))
    sample = sample.select(extract_text_features(F.col("text")).alias("terms"), "grade")
    return stored(
        sample.withColumn("length_factor", _length_normalizer(F.col("terms")))
    )


def _select_toxic_terms(
    sample: DataFrame, clean_grade: int, max_terms: int
) -> dict[str, float]:
    """Select the top toxic terms by G-test and return their association scores (at most 1)."""
    toxic = (F.col("grade") > clean_grade).cast("int").alias("toxic")
    doc_terms = sample.select(F.array_distinct("terms").alias("terms"), toxic)
    (base_rate,) = doc_terms.selectExpr(
        "try_divide(sum(size(terms) * toxic), sum(size(terms)))"
    ).first()
    if base_rate in (None, 0, 1):
        return {}

    def g_component(observed: Column, expected_rate: float) -> Column:
        return observed * F.log(F.greatest(observed, F.lit(1)) / (n * expected_rate))

    n, n_toxic = F.count("*"), F.sum("toxic")
    g_statistic = 2 * (
        g_component(n_toxic, base_rate) + g_component(n - n_toxic, 1 - base_rate)
    )
    association = (n_toxic - n * base_rate) / (
        (n + _PRIOR_PSEUDOCOUNT) * (1 - base_rate)
    )
    ranked = (
        doc_terms.select(F.explode("terms").alias("term"), "toxic")
        .groupBy("term")
        .agg(g_statistic.alias("evidence"), association.alias("lean"))
        .where((F.col("lean") > 0) & (F.col("evidence") >= _MIN_CHI_SQUARED))
        .orderBy(F.desc("evidence"), "term")
    )
    return {row.term: row.lean for row in ranked.limit(max_terms).collect()}


def _fit_ordinal_regression(
    sample: DataFrame, grades: list[int], associations: dict[str, float], penalty: float
) -> SeverityModel:
    """Fit all cumulative splits as a single logistic regression with one row per text and split.

    Each row has an indicator for every threshold passed, so the splits share term weights and
    differ only in their intercepts (Li and Lin, 2007). Counts are scaled by the term's association
    score, so weakly associated terms are regularized the most (Wang and Manning, 2012).
    """
    n_steps = len(grades) - 2
    n_rows = sample.count() * (n_steps + 1)
    train = sample.coalesce(1 + n_rows // _ROWS_PER_TASK)
    train = train.select("*", F.posexplode(F.lit(grades[:-1])).alias("split", "bound"))
    step_cols = {f"step_{k}": (F.col("split") > k).cast("int") for k in range(n_steps)}
    train = train.withColumns(
        step_cols | {"label": (F.col("grade") > F.col("bound")).cast("double")}
    )
    scales = [_STEP_SCALE] * n_steps + [*associations.values(), 0.0]
    stages = [
        # The empty string is a placeholder that keeps the vocabulary non-empty.
        CountVectorizerModel.from_vocabulary([*associations, ""], "terms", "counts"),
        Interaction(inputCols=["counts", "length_factor"], outputCol="diluted"),
        VectorAssembler(inputCols=[*step_cols, "diluted"], outputCol="unscaled"),
        ElementwiseProduct(
            scalingVec=scales, inputCol="unscaled", outputCol="features"
        ),
    ]
    estimator = LogisticRegression(regParam=penalty / n_rows, standardization=False)
    model = estimator.fit(PipelineModel(stages).transform(train))

    coefs = model.coefficients.toArray().tolist()
    increments = [max(-coef * _STEP_SCALE, 0.0) for coef in coefs[:n_steps]]
    weights = {
        term: coef * scale
        for (term, scale), coef in zip(associations.items(), coefs[n_steps:])
    }
    thresholds = accumulate(increments, initial=-model.intercept)
    return SeverityModel(tuple(grades), tuple(thresholds), weights)


def fit_severity(
    sample: DataFrame,
    split_worst: bool = False,
    max_terms: int = 4096,
    penalty: float = 0.02,
) -> SeverityModel:
    """Fit a severity model with any number of grades to the output of ``sample_labelled_docs``.

    The model uses up to ``max_terms`` terms, with L2 regularization strength ``penalty``. It always
    predicts the same grade if the sample has only one, or grade 0 if the sample is empty. Feature
    selection uses whole texts, while training uses each text's window with the highest total
    association score.

    Use ``split_worst`` for binary labels. Toxic texts that score above their median in an initial
    fit are moved up one grade, and the model is refitted on clean, mild and severe grades.
    """
    (grades,) = sample.agg(F.array_sort(F.collect_set("grade"))).first()
    if len(grades) < 2:
        return SeverityModel(tuple(grades or [0]), (), {})
    associations = _select_toxic_terms(sample, grades[0], max_terms)
    sample = stored(
        sample.withColumn(
            "terms", _max_weight_window(F.col("terms"), associations)["uses"]
        )
    )
    model = _fit_ordinal_regression(sample, grades, associations, penalty)
    if not split_worst:
        return model

    max_grade = grades[-1]
    score = _sum_weights(F.col("terms"), model.weights) * F.col("length_factor")
    scored = stored(
        sample.withColumn("score", F.when(F.col("grade") == max_grade, score))
    )
    median_score, max_score = scored.agg(F.median("score"), F.max("score")).first()
    if median_score == max_score:
        return model
    new_grade = F.when(F.col("score") > median_score, max_grade + 1).otherwise(
        F.col("grade")
    )
    return _fit_ordinal_regression(
        scored.withColumn("grade", new_grade),
        [*grades, max_grade + 1],
        associations,
        penalty,
    )


def with_severity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add ``severity``, ``grade``, ``p_toxic`` and ``toxic`` columns without a shuffle.

    ``severity`` is the expected grade and ``grade`` is the median grade. ``p_toxic`` is the
    probability of any grade above the lowest; ``toxic`` is true if it strictly exceeds ``cutoff``.

    Texts are never truncated and take the maximum score of their 400-word windows. Null or empty
    texts score the same as texts with no toxic terms. Rows are scored independently, so duplicates
    and null ids have no effect. Input columns are preserved unless an output column has the same
    name. Empty input returns an empty DataFrame.
    """
    score = evaluate_once(extract_text_features(F.col(text_col)), model.score_of)
    scored = docs.select(pack_row(), score.alias("score"))
    tail_probs = [
        1 / (1 + F.exp(threshold - F.col("score"))) for threshold in model.thresholds
    ]
    severity = F.lit(float(model.grades[0]))
    grade = F.lit(model.grades[0])
    for prob, (lower, upper) in zip(tail_probs, pairwise(model.grades)):
        severity += prob * (upper - lower)
        grade = F.when(prob > 0.5, upper).otherwise(grade)
    p_toxic = tail_probs[0] if tail_probs else F.lit(0.0)
    results = {
        "severity": severity,
        "grade": grade,
        "p_toxic": p_toxic,
        "toxic": p_toxic > cutoff,
    }
    return unpack_row(scored, results)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Filter out rows that ``with_severity`` flags as toxic, leaving the rest unchanged."""
    packed = docs.select(F.struct("*").alias("document"), F.col(text_col).alias("text"))
    return with_severity(packed, model, cutoff).where("NOT toxic").select("document.*")
