"""Check the repeat-hack statistics against exact arithmetic and known values."""

import csv
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from ledgermill.operators.fisher import fisher_exact
from ledgermill.plans.risk import model, study
from ledgermill.plans.risk.cohorts import risk_state_after
from ledgermill.sources.landed import HACK_HISTORY
from tests.support import list_data_files, create_df, to_sorted_tuples

CONTINGENCY_TABLE_SCHEMA = "id int, a bigint, b bigint, c bigint, d bigint"


def projects(*hack_counts):
    return [
        {"project_id": i, "times_hacked": hack_count}
        for i, hack_count in enumerate(hack_counts)
    ]


def compute_exact_p_value(a, b, c, d):
    support = range(a - min(a, d), a + min(b, c) + 1)
    weights = {x: math.comb(a + b, x) * math.comb(c + d, a + c - x) for x in support}
    tail_weights = (
        weight
        for weight in weights.values()
        if weight * 10**7 <= weights[a] * (10**7 + 1)
    )
    return Fraction(sum(tail_weights), sum(weights.values()))


@pytest.mark.parametrize("alpha", ["0.05", "0.5"])
def test_fisher_matches_rational_arithmetic(spark, alpha):
    rng = random.Random(3)
    tables = [(3, 1, 1, 3), (8, 2, 1, 5), (60, 15, 75, 0)]
    tables += [(0, 0, 0, 0), (0, 0, 4, 9), (0, 1, 19, 0)]
    tables += [(900, 700, 10**6, 0), (3, 10**12, 5, 10**12), (900, 1000, 1000, 900)]
    tables += [
        tuple(rng.randrange(size) for _ in range(4)) for size in (3, 12, 300) * 30
    ]
    input_rows = [(table_id, *cells) for table_id, cells in enumerate(tables)]
    results = fisher_exact(
        create_df(spark, CONTINGENCY_TABLE_SCHEMA, input_rows), ["id"], float(alpha)
    ).collect()
    assert len(results) == len(tables)
    for row in results:
        p = compute_exact_p_value(*tables[row.id])
        log10_p = math.log10(p.numerator) - math.log10(p.denominator)
        assert row.log10_p_value == pytest.approx(log10_p, abs=6e-9), tables[row.id]
        assert row.significant == (p < Fraction(alpha)), tables[row.id]


def test_fisher_matches_normal_approximation_for_large_counts(spark):
    n, excess = 10**6, 1000
    contingency_df = create_df(
        spark,
        CONTINGENCY_TABLE_SCHEMA,
        [(0, n + excess, n - excess, n - excess, n + excess)],
    )
    z = (excess - 0.5) / math.sqrt(n / 4)
    result = fisher_exact(contingency_df).first()
    assert 10**result.log10_p_value == pytest.approx(
        math.erfc(z / math.sqrt(2)), rel=1e-5
    )
    assert result.odds_ratio == pytest.approx(((n + excess) / (n - excess)) ** 2)


def test_study_handles_input_with_only_hacked_projects(spark, land):
    source = land(hack_history=projects(*[1] * 90, *[2] * 10))
    report = study.risk_study(spark, source, population=4064).first()
    assert (report.total_incidents, report.never_hacked) == (110, 3964)
    assert 10**report.log10_p_value == pytest.approx(
        5.168249774713723e-17, rel=1e-7, abs=0
    )
    assert report.odds_ratio_haldane == pytest.approx(0.0010870283287990438)
    assert report.relative_risk == pytest.approx(4.064)
    assert report.transition_ratio == pytest.approx(4.51555555556)
    assert report.share_multiple == pytest.approx(0.999999999759, abs=1e-12)


def test_study_rejects_population_below_hacked_count(spark, land):
    with pytest.raises(ValueError, match="population of 1"):
        study.risk_study(spark, land(hack_history=projects(1, 2)), population=1)


def test_exported_csv_is_readable_by_standard_parser(spark, land, tmp_path):
    name = 'Say "hi",\ntwice \\'
    source = land(
        hack_history=[{"project_id": 1, "project_name": name, "times_hacked": 2}]
    )
    study.risk_study(spark, source, str(tmp_path / "out"))
    (path,) = list_data_files(tmp_path / "out")
    with path.open(newline="") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert (row["project_name"], row["Number of times hacked"]) == (name, "2")


def test_study_accepts_csv_with_extra_columns(spark, tmp_path):
    path = tmp_path / "incidents.csv"
    path.write_bytes(
        b'Project,Number of times hacked,Note\r\n"a,\r\nb",2,\r\nc,1,x\r\nd,,\r\n'
    )
    report = study.risk_study_of_csv(spark, str(path), population=10).first()
    assert report[:5] == (10, 3, 8, 1, 1)


def test_markov_state_probabilities_match_known_values(spark, land):
    source = land(hack_history=projects(*[1] * 90, *[2] * 10, *[0] * 3964))
    probabilities_df = risk_state_after(spark, source, steps=(10, 1000))
    expected = [
        (10, 0.799358569162, 0.128195991200, 0.072445439638),
        (1000, 1.88002445246e-10, 5.34773074341e-11, 0.999999999759),
    ]
    actual = to_sorted_tuples(
        probabilities_df, "steps", "p_never", "p_once", "p_multiple"
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-10)


def make_project_rows(tvl_values, audit_counts, repeat_labels):
    return [
        {
            "project_id": i,
            "tvl_usd": tvl,
            "audits": int(audit_count),
            "times_hacked": 1 + int(is_repeat),
        }
        for i, (tvl, audit_count, is_repeat) in enumerate(
            zip(tvl_values, audit_counts, repeat_labels, strict=True)
        )
    ]


@pytest.mark.parametrize("separable", [False, True])
def test_model_minimises_penalised_loss(spark, land, output, separable):
    rng = np.random.default_rng(5)
    tvl_values = np.exp(rng.uniform(0, 24, 600))
    audit_counts = rng.integers(0, 9, 600)
    features = np.column_stack([np.ones(600), np.log1p(tvl_values), audit_counts])
    repeat_labels = features @ [-1, 0.3, -0.6] > (
        0 if separable else rng.logistic(size=600)
    )
    source = land(
        hack_history=make_project_rows(tvl_values, audit_counts, repeat_labels)
    )

    scored_df = model.risk_repeat_model(spark, source, output)
    coefficients_df = spark.read.parquet(f"{output}/risk/repeat_model")
    coefficients = np.array(coefficients_df.first())
    predicted = 1 / (1 + np.exp(-features @ coefficients))
    gradient = features.T @ (predicted - repeat_labels) + coefficients * [0, 1, 1]
    np.testing.assert_allclose(gradient, 0, atol=1e-8)
    for result_df in (
        scored_df,
        model.score(HACK_HISTORY.read(spark, source), coefficients_df),
    ):
        scores = [p for _, p in to_sorted_tuples(result_df, "project_id", "p_repeat")]
        np.testing.assert_allclose(scores, predicted)


def test_training_and_scoring_skip_projects_with_invalid_features(spark, land):
    hacked_projects = make_project_rows(
        [0.0, 9.0, math.nan, math.inf, -1.0, None], [1] * 6, [0, 1, 1, 1, 1, 1]
    )
    other_projects = [
        {"project_id": 6, "tvl_usd": 1.0},
        {"project_id": 7, "tvl_usd": 1.0, "audits": 0},
    ]
    scored_rows = to_sorted_tuples(
        model.risk_repeat_model(
            spark, land(hack_history=hacked_projects + other_projects)
        )
    )
    assert [in_training_set for _, in_training_set, _ in scored_rows] == [
        True,
        True,
    ] + [False] * 6
    assert [project_id for project_id, _, p in scored_rows if p is not None] == [
        0,
        1,
        7,
    ]


def test_scores_are_null_when_training_data_has_one_class(spark, land):
    source = land(hack_history=make_project_rows([1.0, 2.0], [0, 1], [1, 1]))
    assert to_sorted_tuples(model.risk_repeat_model(spark, source)) == [
        (0, True, None),
        (1, True, None),
    ]
