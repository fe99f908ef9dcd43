"""Tests for the late payment risk model, using synthetic installments with known risk."""

import random
from datetime import date, timedelta

import numpy as np

from instep.bookkeeping.gold.risk import late_payment_risk, score_late_payment_risk
from tests.bookkeeping.compare import query_expected_rows

INSTALLMENT_SCHEMA = "invoice_id bigint, installment_no bigint, amount double, pay_method string, due_on date, paid_on date"
DUE_DATE = date(2024, 1, 15)
LATE_RATES = {"debit": 0.1, "card": 0.25, "slip": 0.5, None: 0.35}


def installments(seed, size, extra_when_large):
    rng, rows = random.Random(seed), []
    for invoice_id in range(size):
        method = rng.choice(list(LATE_RATES))
        amount = rng.choice([20.0, 50.0, 900.0, 2000.0, None, -1.0])
        is_late = rng.random() < LATE_RATES[method] + extra_when_large * (
            (amount or 0) > 100
        )
        rows.append(
            (
                invoice_id,
                rng.randint(1, 12),
                amount,
                method,
                DUE_DATE,
                DUE_DATE + timedelta(days=is_late),
            )
        )
    return rows


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def compute_holdout_aucs(space, extra_when_large):
    train_df, test_df = (
        space.frame(INSTALLMENT_SCHEMA, *installments(seed, 2000, extra_when_large))
        for seed in (1, 2)
    )
    scored = score_late_payment_risk(train_df, test_df).collect()
    labels = [row.paid_on > row.due_on for row in scored]
    baseline_scores = [LATE_RATES[row.pay_method] for row in scored]
    return area_under_curve([row.risk for row in scored], labels), area_under_curve(
        baseline_scores, labels
    )


def test_model_matches_baseline_when_pay_method_is_the_only_signal(space):
    model_auc, baseline_auc = compute_holdout_aucs(space, extra_when_large=0)
    assert model_auc >= baseline_auc - 0.01


def test_model_learns_that_large_amounts_are_paid_later(space):
    model_auc, baseline_auc = compute_holdout_aucs(space, extra_when_large=0.35)
    assert model_auc > baseline_auc + 0.05


def test_scores_unseen_pay_methods_and_missing_values(space):
    always_late_df = space.frame(
        INSTALLMENT_SCHEMA,
        *[
            (key, key, 10.0 * key, "card", DUE_DATE, date(2024, 2, 1))
            for key in (1, 2, 3)
        ],
    )
    test_df = space.frame(
        INSTALLMENT_SCHEMA,
        (9, 0, None, "barter", DUE_DATE, None),
        (9, 1, 0.0, None, DUE_DATE, None),
    )
    assert [
        0.5 < row.risk < 1
        for row in score_late_payment_risk(always_late_df, test_df).collect()
    ] == [True, True]


def test_scoring_uses_broadcast_join_without_shuffle(space):
    train_df, test_df = (
        space.frame(INSTALLMENT_SCHEMA, *installments(seed, 200, 0)) for seed in (1, 2)
    )
    plan = (
        score_late_payment_risk(train_df, test_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_model_matches_pay_method_baseline_on_sample_data(spark, sample_root):
    risks = {
        row[:2]: row.risk
        for row in late_payment_risk(spark, f"{sample_root}/sf0.1").collect()
    }
    outcomes = query_expected_rows(
        f"{sample_root}/sf0.1", late_payment_risk, "payment_outcomes"
    )
    paid = [row for row in outcomes if row["late"] is not None]
    labels = [row["late"] for row in paid]
    scores = [risks[row["invoice_id"], row["installment_no"]] for row in paid]
    assert (
        area_under_curve(scores, labels)
        >= area_under_curve([row["method_share"] for row in paid], labels) - 0.01
    )
