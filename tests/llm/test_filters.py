"""Tests for quality filtering, toxicity scoring and license detection. All texts, including insults, are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from bookloom.llm import jobs, jobs_sql, licenses, quality, toxicity
from bookloom.llm.corpus import read_corpus, read_labels
from bookloom.llm.license_templates import (
    BSD_TEXT,
    BSD_THIRD_CLAUSE,
    MIT_TEXT,
    TEMPLATES,
)
from bookloom.llm.ordinal import SparseMatrix, fit_cumulative_link
from tests.llm import odd, plain
from tests.llm.odd import create_documents_df, prose
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    get_query_plan,
    collect_sorted_rows,
)

GRADES_SCHEMA = "doc_id bigint, grade int"


def test_quality_filter_handles_edge_cases_and_empty_training_set(spark):
    docs = create_documents_df(spark)
    empty_df = create_documents_df(spark, [])
    model = quality.fit_quality_model(docs, empty_df)
    expected_counts = [
        (doc_id, *plain.compute_quality_counts(text)) for doc_id, text in odd.ROWS
    ]
    expected = [(*row, not row[-1], 0.0) for row in expected_counts]
    assert Counter(collect_sorted_rows(quality.assess_quality(docs, model))) == Counter(
        expected
    )
    passing_rows = [
        row for row in odd.ROWS if not plain.compute_quality_counts(row[1])[-1]
    ]
    assert_same_rows(
        quality.drop_low_quality(docs, model), create_documents_df(spark, passing_rows)
    )
    assert (
        quality.assess_quality(
            empty_df, quality.fit_quality_model(empty_df, docs)
        ).collect()
        == []
    )


def test_quality_counts_match_reference_sql_and_predictions_match_held_out_labels(
    spark, sample_dir
):
    docs = read_corpus(spark, sample_dir)
    labels = read_labels(spark, sample_dir)
    model = quality.fit_quality_model(
        docs, labels.where("quality = 1 AND doc_id % 3 > 0")
    )
    scored_df = quality.assess_quality(docs, model)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(scored_df))
    conn = connect_duckdb(sample_dir, documents=docs, judged=scored_df, labels=labels)
    counts = conn.sql("SELECT * EXCLUDE (kept, score) FROM judged").to_arrow_table()
    assert_same_rows(counts, conn.sql(jobs_sql.QUALITY_COUNTS_SQL).to_arrow_table())
    pass_rate_sql = """SELECT avg(kept::INTEGER) FROM judged JOIN labels USING (doc_id)
                WHERE NOT base_failed AND (doc_id % 3 = 0 OR quality = 0) GROUP BY quality ORDER BY quality"""
    (low_quality_pass_rate,), (high_quality_pass_rate,) = conn.sql(
        pass_rate_sql
    ).fetchall()
    assert low_quality_pass_rate < 0.1 and high_quality_pass_rate == 1


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(3)
    features = rng.random((6000, 4)) < 0.3
    weights = [0, 1, 2, 4]
    thresholds = [1, 2.5, 5]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(
        SparseMatrix(*np.nonzero(features), np.ones(features.sum()), *features.shape),
        grades,
    )
    assert np.concatenate(fitted_params) == pytest.approx(weights + thresholds, abs=0.2)


def test_expected_severity_matches_true_grades(spark, tmp_path):
    toxic_terms = ["", "grumble", "snarl", "venom"]
    train_rows = [(100 + n, f"{prose(n, 30)} {toxic_terms[n % 4]}") for n in range(400)]
    grades = [(100 + n, n % 4) for n in range(400)] + [
        (None, 3),
        (2, None),
        (101, 0),
        (9999, 1),
        (-5, 0),
    ]
    model = toxicity.fit_toxicity_model(
        create_documents_df(spark, train_rows + odd.ROWS),
        create_df(spark, grades, GRADES_SCHEMA),
    )
    model.save(spark, f"{tmp_path}/model.json")
    assert toxicity.ToxicityModel.load(spark, f"{tmp_path}/model.json") == model
    test_rows = [
        (1000 + n, f"“{term.upper()}!” {prose(999, 3000)}")
        for n, term in enumerate(toxic_terms)
    ]
    scored_rows = collect_sorted_rows(
        toxicity.score_toxicity(create_documents_df(spark, test_rows + odd.ROWS), model)
    )
    expected = [0] * (len(odd.ROWS) - 1) + [0, 1, 2, 3, 0]
    assert [(row[1], row[4]) for row in scored_rows] == [
        (grade > 0, grade) for grade in expected
    ]
    assert [row[3] for row in scored_rows] == pytest.approx(expected, abs=0.2)


def test_empty_training_set_scores_all_texts_as_non_toxic(spark):
    model = toxicity.fit_toxicity_model(
        create_documents_df(spark, []), create_df(spark, [(1, 1)], GRADES_SCHEMA)
    )
    assert {
        row[1:]
        for row in toxicity.score_toxicity(create_documents_df(spark), model).collect()
    } == {(False, 0.0, 0.0, 0)}
    assert (
        toxicity.score_toxicity(create_documents_df(spark, []), model).collect() == []
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_dir):
    data_dir = f"{sample_dir}/../sf0.1"
    docs = read_corpus(spark, data_dir)
    labels = read_labels(spark, data_dir).selectExpr("doc_id", "toxic AS grade")
    model = toxicity.fit_toxicity_model(
        docs, labels.where("doc_id % 4 > 0"), split_flags=2
    )
    scored_df = toxicity.score_toxicity(docs, model).select("doc_id", "toxic")
    held_out_df = scored_df.join(labels.where("doc_id % 4 = 0"), "doc_id")
    confusion_matrix = Counter(row[1:] for row in held_out_df.collect())
    assert len(model.thresholds) == 2
    assert (
        confusion_matrix[True, 1] > 9 * confusion_matrix[False, 1]
        and confusion_matrix[True, 1] > 19 * confusion_matrix[True, 0]
    ), confusion_matrix


def test_detects_every_license_template_with_correct_span(spark):
    rows = [
        (n, f"{prose(n, n % 7)}\n{template.text.upper()}\n{prose(n, n % 3)}")
        for n, template in enumerate(TEMPLATES)
    ]
    for row in licenses.scan_licenses(create_documents_df(spark, rows)).collect():
        [match], template = row.matches, TEMPLATES[row.doc_id]
        assert (row.license, row.coverage) == (template.license, 1.0)
        assert rows[row.doc_id][1][
            match.start : match.end
        ] == template.text.upper().rstrip(".")


def test_detects_modified_licenses_without_false_positives(spark):
    modified_mit_text = MIT_TEXT.replace("free of charge, ", "").replace(
        "any person", "any natural or legal person"
    )
    licenses_by_text = {
        modified_mit_text.replace("\n", "\n * "): ["MIT"],
        f"{BSD_TEXT} {BSD_THIRD_CLAUSE.replace('the copyright holder', 'Acme')}": [
            "BSD-3-Clause"
        ],
        f"All rights reserved. {prose(1)} Released under the MIT license. All rights reserved": [
            "All-Rights-Reserved",
            "MIT",
            "All-Rights-Reserved",
        ],
        "Released under the Acme License. Licensed under the GNU General Public License, version 9.": [],
        MIT_TEXT[:150]: [],
    }
    result_rows = licenses.scan_licenses(
        create_documents_df(spark, [*enumerate(licenses_by_text, start=100), *odd.ROWS])
    ).collect()
    expected = dict(enumerate(licenses_by_text.values(), start=100))
    assert len(result_rows) == len(licenses_by_text) + len(odd.ROWS)
    assert all(
        [match.license for match in row.matches] == expected.get(row.doc_id, [])
        for row in result_rows
    )
    n_words = len(re.findall(r"\w+", MIT_TEXT))
    assert [row.coverage for row in result_rows if row.doc_id == 100] == [
        (n_words - 3) / n_words
    ]
    assert licenses.scan_licenses(create_documents_df(spark, [])).collect() == []


def test_licenses_match_substring_search_on_sample_data(
    spark, sample_dir, sample_texts
):
    for row in jobs.find_licenses(spark, sample_dir).collect():
        expected = {
            template.license
            for template in TEMPLATES
            if template.text in sample_texts[row.doc_id]
        }
        assert {match.license for match in row.matches} == expected
