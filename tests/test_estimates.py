"""Validate sketches against exact counts and trained models against actual outcomes."""

from bisect import bisect_left, bisect_right

import pandas as pd
import pytest

from schemaferry.operators.dependencies import DependencyGraph, count_dependents
from schemaferry.operators.error_templates import group_errors_by_template
from schemaferry.operators.prediction import (
    predict_retry_success,
    predict_transpile_failure,
)
from schemaferry.queries import conversion, reports
from schemaferry.queries.common_sql import HISTORY
from schemaferry.queries.reports_sql import EXACT_HISTORY_COUNTS
from tests.support import at, to_multiset, failure, make_history_df, logged, run_sql

SNAPSHOTS = pytest.mark.parametrize("snapshot", ["awkward_snapshot", "sample_snapshot"])


@SNAPSHOTS
def test_approx_weekly_object_counts_are_within_tolerance(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    exact_rows = sorted(run_sql(snapshot_dir, EXACT_HISTORY_COUNTS)[1])
    approx_rows = sorted(reports.approx_history_counts(spark, snapshot_dir).collect())
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


@SNAPSHOTS
def test_size_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, snapshot
):
    snapshot_dir = request.getfixturevalue(snapshot)
    definitions = run_sql(
        snapshot_dir, f"WITH {HISTORY} SELECT object_type, ddl_output FROM definitions"
    )[1]
    rows = conversion.definition_size_quantiles(spark, snapshot_dir).collect()
    assert len(rows) == 3 * len({object_type for object_type, _ in definitions})
    for object_type, percentile, count, max_size, size in rows:
        sizes = sorted(
            len(ddl)
            for definition_type, ddl in definitions
            if definition_type == object_type
        )
        assert (count, max_size) == (len(sizes), sizes[-1])
        assert size in sizes
        assert 100 * bisect_left(sizes, size) <= (percentile + 0.5) * count
        assert 100 * bisect_right(sizes, size) >= (percentile - 0.5) * count


def test_dependents_of_cycle_are_counted_once(spark):
    rows = [logged(f"user{n}", ddl_output="db.ring0 db.ring1") for n in range(5000)]
    rows += [logged(f"ring{n}", ddl_output=f"db.ring{(n + 1) % 7}") for n in range(7)]
    counts_df = count_dependents(
        DependencyGraph.from_history(make_history_df(spark, rows))
    )
    estimates = [
        row.all_dependents for row in counts_df.where("all_dependents > 0").collect()
    ]
    assert estimates == pytest.approx([5006] * 7, rel=0.06)


def area_under_curve(rows):
    labelled_rows = [row[-2:] for row in rows if row[-2] is not None]
    labelled_pdf = pd.DataFrame(labelled_rows, columns=["hit", "score"])
    n_pos = labelled_pdf.hit.sum()
    n_neg = (~labelled_pdf.hit).sum()
    assert n_pos + n_neg >= 300
    return (
        labelled_pdf.score.rank()[labelled_pdf.hit].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


@pytest.mark.parametrize(
    "query", [reports.predict_retry_success, reports.predict_transpile_failure]
)
def test_models_meet_holdout_auc_threshold_and_are_deterministic(
    spark, sample_snapshot, query
):
    rows = query(spark, sample_snapshot).collect()
    assert all(0 <= row.probability <= 1 for row in rows)
    assert area_under_curve(rows) >= 0.7
    assert to_multiset(query(spark, sample_snapshot)) == to_multiset(rows)


def test_retries_are_labelled_by_next_pass_without_informative_features(spark):
    rows = [
        failure(name, pass_number=1, error_message=None)
        for name in ("a", "b", "c", None)
    ]
    rows += [logged("a", pass_number=2), logged("b", pass_number=2, result="Skipped")]
    predictions_df = predict_retry_success(make_history_df(spark, rows))
    assert to_multiset(
        predictions_df.select("object", "recovered", "probability")
    ) == to_multiset([("a", True, 0.5), ("b", False, 0.5), ("c", None, 0.5)])


def test_conversions_are_labelled_by_first_attempt(spark):
    rows = [logged(name) for name in ("past", "tie", "later", "waiting")] + [
        failure("past", 1, process="transpile"),
        logged("tie", 5, process="transpile"),
        failure("tie", 5, process="transpile"),
        logged("later", 6, process="transpile"),
        failure("later", 7, process="transpile"),
        failure("textless", 6, process="transpile"),
    ]
    predictions_df = predict_transpile_failure(
        make_history_df(spark, rows), learn_before=at(5)
    )
    assert to_multiset(predictions_df.select("object", "failed")) == to_multiset(
        [("tie", True), ("later", False), ("waiting", None)]
    )


def test_error_templates_are_learned_with_and_without_error_code(spark):
    # These error messages are synthetic.
    hosts = ["alpha", "alpha", "beta", "gamma", "delta west", "epsilon"]
    messages = [f"Cannot reach host {host} at the moment" for host in hosts]
    messages += [f"[Error 7] No rights on db.t{n} for 'user {n}'" for n in range(6, 9)]
    messages += [
        f"Timeout after {n} ms" + "\n\tat step(Channel:4)" * n for n in (1, 2, 30)
    ]
    messages += [f"Timeout after {n} ms" for n in range(9)]
    messages += ["The disk is full at last", "", None]
    rows = [
        failure(f"t{n}", error_message=message) for n, message in enumerate(messages)
    ]
    templates_df = group_errors_by_template(make_history_df(spark, [*rows, logged()]))
    assert to_multiset(
        templates_df.select("error_code", "template", "failure_rows")
    ) == to_multiset(
        [
            ("none", "Cannot reach host <*> at the moment", 6),
            ("7", "[Error 7] No rights on <*> for <*>", 3),
            ("none", "Timeout after <*> ms <trace>", 3),
            ("none", "Timeout after <*> ms", 9),
            ("none", "The disk is full at last", 1),
            ("none", "<no message>", 2),
        ]
    )


def test_model_uses_all_predictive_tokens_in_large_vocabulary(spark):
    tokens = [f"w{n}" for n in range(120)]
    rows = [logged(token, ddl_output=token) for token in tokens]
    for i, token in enumerate(tokens):
        make_outcome = failure if i % 2 else logged
        for name in (f"{token}_{j}" for j in range(15)):
            rows += [
                logged(name, ddl_output=token),
                make_outcome(name, 1, process="transpile"),
            ]
    predictions_df = predict_transpile_failure(
        make_history_df(spark, rows), learn_before=at(5)
    )
    probabilities = dict(predictions_df.select("object", "probability").collect())
    assert all(
        abs(probabilities[token] - i % 2) < 0.2 for i, token in enumerate(tokens)
    )
