"""Tests for ordinal toxicity grades on held-out texts. All texts and toxic words are synthetic."""

import math
from pathlib import Path
from statistics import mean

import pytest

from tests.llm.support import (
    DOC_SCHEMA,
    TextGenerator,
    assert_extra_columns_preserved,
    make_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df
from wordtide.llm import toxicity
from wordtide.llm.toxicity import SeverityModel

LABEL_SCHEMA = "doc_id long, level int"
SEVERITY_BY_WORD = {"grumpish": 1, "snarkle": 1, "blorgface": 2, "zzarglot": 3}


def test_learns_four_grades_with_shared_weights_and_ordered_thresholds(spark):
    generator = TextGenerator()
    neutral_words = generator.words(200)
    texts = []
    grades = []
    for _ in range(900):
        toxic_words = generator.random.sample(
            sorted(SEVERITY_BY_WORD), generator.random.choice([0, 0, 0, 1, 1, 2])
        )
        texts.append(
            " ".join(
                generator.random.sample(neutral_words, 20)
                + [f"{word.title()}!" for word in toxic_words]
            )
        )
        grades.append(min(sum(SEVERITY_BY_WORD[word] for word in toxic_words), 3))
    docs_df = make_documents_df(spark, texts)
    labels_df = make_df(spark, LABEL_SCHEMA, list(enumerate(grades))[:700])
    model = toxicity.fit_severity(
        toxicity.sample_labelled_docs(docs_df, labels_df, "level")
    )

    assert model.grades == (0, 1, 2, 3)
    assert 0 < model.thresholds[0] < model.thresholds[1] < model.thresholds[2]
    held_out_rows = toxicity.with_severity(
        docs_df.where("doc_id >= 700"), model
    ).collect()
    assert mean(row.grade == grades[row.doc_id] for row in held_out_rows) > 0.97
    assert mean(abs(row.severity - grades[row.doc_id]) for row in held_out_rows) < 0.1


def test_binary_labels_yield_three_grades_that_generalize(spark, sample_folder):
    folder = Path(sample_folder).with_name("sf0.1")
    docs_df, labels_df = (
        spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    sample_df = toxicity.sample_labelled_docs(
        docs_df, labels_df.where("doc_id % 4 != 0"), "toxic"
    )
    model = toxicity.fit_severity(sample_df, split_worst=True)
    held_out_df = docs_df.join(
        labels_df.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic AS flag"),
        "doc_id",
    )
    rows = (
        toxicity.with_severity(held_out_df, model)
        .select("flag", "toxic", "grade")
        .collect()
    )
    assert {row.grade for row in rows} == {0, 1, 2}
    # The labels are noisy: about 5% of flagged texts contain no toxic words.
    assert mean(row.toxic for row in rows if row.flag) > 0.9
    assert mean(row.toxic for row in rows if not row.flag) < 0.01


def test_edge_case_scores_match_cumulative_link_model(spark):
    model = SeverityModel((0, 1, 3), (1.0, 4.0), {"snarkle": 0.5, "blorg-": 200.0})
    # Scores are divided by 2 at 150 words and by 3 at 400 or more. Term frequency is capped at 4.
    scores = {
        None: 0,
        "": 0,
        "Snarkle " * 150: 1,
        f"{TextGenerator().text(79_949)} blorgish": 200 / 3,
    }
    rows = [(None, text) for text in scores] * 2
    docs_df = with_conflicting_columns(make_df(spark, DOC_SCHEMA, rows))
    scored_df = toxicity.with_severity(docs_df, model)
    assert "Exchange" not in get_physical_plan(
        scored_df
    ) and "Python" not in get_physical_plan(scored_df)
    assert_extra_columns_preserved(scored_df)
    for row in scored_df.collect():
        p_toxic, p_severe = (
            1 / (1 + math.exp(t - scores[row.text])) for t in model.thresholds
        )
        assert (row.p_toxic, row.severity) == pytest.approx(
            (p_toxic, p_toxic + 2 * p_severe)
        )
        assert (row.toxic, row.grade) == (
            (True, 3) if scores[row.text] == 200 / 3 else (False, 0)
        )
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns and non_toxic_df.count() == 6


def test_prediction_is_length_invariant_at_constant_toxic_word_density(spark):
    model = SeverityModel((0, 1), (2.0,), {"snarkle": 2.0})
    generator = TextGenerator()
    high_density = generator.words(48) + ["snarkle"] * 2
    low_density = generator.words(499) + ["snarkle"]
    lengths = (500, 20_000, 200_000)
    texts = [high_density] + [
        words * (n // len(words))
        for words in (high_density, low_density)
        for n in lengths
    ]
    docs_df = make_documents_df(spark, map(" ".join, texts))
    predictions_df = toxicity.with_severity(docs_df, model).select("doc_id", "toxic")
    assert_rows(predictions_df, [(i, i < 4) for i in range(7)])
    assert_rows(
        toxicity.drop_toxic(docs_df, model).select("doc_id"), [(4,), (5,), (6,)]
    )


def test_score_is_independent_of_toxic_passage_position(spark):
    model = SeverityModel((0, 1, 3), (1.0, 4.0), {"snarkle": 6.0, "blorg-": 9.0})
    generator = TextGenerator()
    neutral_words = generator.words(1_111)
    passage = ["snarkle", *generator.words(198), "blorgish"]
    texts = [
        " ".join(neutral_words[:pos] + passage + neutral_words[pos:])
        for pos in (0, 199, 201, 399, 1_001, 1_111)
    ]
    p_toxic, p_severe = (1 / (1 + math.exp(t - 5)) for t in model.thresholds)
    for row in toxicity.with_severity(make_documents_df(spark, texts), model).collect():
        assert (row.p_toxic, row.severity) == pytest.approx(
            (p_toxic, p_toxic + 2 * p_severe)
        )


def test_sample_respects_max_rows_and_ignores_invalid_labels(spark):
    docs_df = make_df(
        spark, DOC_SCHEMA, [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")]
    )
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(1, 0), (1, 2), (2, 1), (3, None), (None, 1), (9, 1)]
    )
    sample_df = toxicity.sample_labelled_docs(docs_df, labels_df, "level")
    assert_rows(sample_df.select("terms", "grade"), [(["a", "a-"], 2), ([], 1)])
    assert (
        toxicity.sample_labelled_docs(docs_df, labels_df, "level", max_rows=1).count()
        == 1
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 0), (1, 0), (2, 1)]])
def test_uninformative_labels_flag_no_documents(spark, labels):
    docs_df = make_documents_df(spark, ["same"] * 3)
    sample_df = toxicity.sample_labelled_docs(
        docs_df, make_df(spark, LABEL_SCHEMA, labels), "level"
    )
    model = toxicity.fit_severity(sample_df, split_worst=True)
    assert toxicity.drop_toxic(docs_df, model).count() == 3
    assert toxicity.with_severity(make_documents_df(spark, []), model).collect() == []
