"""Every bookkeeping job against independent SQL, on three sets of tables.

* landed: the sample data. A job that keeps tables runs twice in one folder and must not change its result.
* odd: awkward rows, without broadcasts or cross joins, and with the busier keys treated as hot and all tables as large.
* empty: no rows at all.
"""

import math
from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, pairwise
from unittest.mock import patch

import numpy as np
import pytest

from instep.bookkeeping.audit import estimates, monitors
from instep.bookkeeping.bronze import replicas, tenants
from instep.bookkeeping.gold import histories, risk
from instep.bookkeeping.jobs import discover_jobs, takes_output_dir
from instep.bookkeeping.statements import stated_result
from instep.operators import skew
from instep.sources import tables, versions
from tests.bookkeeping.compare import to_multiset, query_expected_rows
from tests.bookkeeping.odd_books import write_edge_case_tables
from tests.support import NO_BROADCASTS

pytestmark = pytest.mark.parametrize("data", ["landed", "odd", "empty"])


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def data_dirs(tmp_path_factory, sample_root):
    return {
        "landed": f"{sample_root}/sf0.001",
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=7),
        "empty": write_edge_case_tables(
            tmp_path_factory.mktemp("empty"), seed=8, scale=0
        ),
    }


@pytest.fixture(scope="module")
def running(request, spark, data_dirs, tmp_path_factory):
    """The selected tests' jobs, started ahead and side by side, since each is too small to fill the machine."""
    out = tmp_path_factory.mktemp("out")
    shuffling = spark.newSession()
    settings = NO_BROADCASTS | {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.crossJoin.enabled": False,
    }
    for name, value in settings.items():
        shuffling.conf.set(name, value)

    def run(job, data):
        if data == "landed" and takes_output_dir(job):
            folder = f"{out}/{job.__name__}"
            first, again = (
                job(spark, data_dirs[data], folder).toArrow().to_pylist()
                for _ in range(2)
            )
            assert to_multiset(again) == to_multiset(first)
            return first
        return (
            job(shuffling if data == "odd" else spark, data_dirs[data])
            .toArrow()
            .to_pylist()
        )

    def size_by_session(rows):
        return (
            math.inf
            if rows.sparkSession.conf.get("spark.sql.crossJoin.enabled") == "false"
            else 0
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with (
        patch.multiple(skew, HOT_ROWS=12, LANES_PER_PARTITION=100),
        patch.object(versions, "estimated_bytes", size_by_session),
        patch.object(tables, "MINOR_SHARE", math.inf),
        ThreadPoolExecutor(6) as pool,
    ):
        yield {(case["job"], case["data"]): pool.submit(run, **case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, job, data):
    return running[job, data].result()


@pytest.fixture
def stated(data_dirs, job, data):
    return lambda name=None: query_expected_rows(data_dirs[data], job, name)


def index_by_key(rows, *names):
    keyed = {tuple(row[name] for name in names): row for row in rows}
    assert len(keyed) == len(rows)
    return keyed


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


@parametrize_jobs(*filter(stated_result, discover_jobs().values()))
def test_job_returns_what_its_statement_says(result, stated):
    assert to_multiset(result) == to_multiset(stated())


@parametrize_jobs(tenants.unify_direct)
def test_direct_unification_numbers_the_rows_of_the_staged_one(result, stated):
    assert to_multiset(result, without="voucher_id_cloud") == to_multiset(
        stated("unify_staged")
    )
    assert all(number >= 1 for (number,) in index_by_key(result, "voucher_id_cloud"))


@parametrize_jobs(histories.gold_scd2_stream)
def test_person_dimension_numbers_every_version(result, stated):
    assert to_multiset(result, without="sk") == to_multiset(stated("person_versions"))
    assert all(number >= 1 for (number,) in index_by_key(result, "sk"))


@parametrize_jobs(histories.gold_inferred_members)
def test_member_dimension_numbers_every_person_who_arrived_or_was_named(result, stated):
    assert to_multiset(result, without="person_key") == to_multiset(
        stated("person_members")
    )
    assert all(number >= 1 for (number,) in index_by_key(result, "person_key"))


@parametrize_jobs(replicas.surrogate_keys_stable)
def test_units_keep_their_number_and_no_number_returns(result, stated):
    assert to_multiset(result, without="unit_guid_cloud") == to_multiset(
        stated("units_after_each_run")
    )
    runs = [
        {
            row["unit_guid"]: row["unit_guid_cloud"]
            for row in result
            if row["run_no"] == run
        }
        for run in range(4)
    ]
    highest = 0
    for before, after in pairwise(runs):
        assert len(set(after.values())) == len(after)
        assert all(
            number == before[unit] if unit in before else number > highest
            for unit, number in after.items()
        )
        highest = max([highest, *after.values()])


@parametrize_jobs(estimates.approx_changed_keys)
def test_changed_keys_are_close_to_the_exact_counts(result, stated):
    exact = index_by_key(stated("exact_changed_keys"), "commit_date")
    assert index_by_key(result, "commit_date") == {
        day: row
        | {
            "keys_day": approx_count(row["keys_day"]),
            "keys_week": approx_count(row["keys_week"]),
        }
        for day, row in exact.items()
    }


@parametrize_jobs(estimates.approx_column_profile)
def test_column_profile_is_close_to_the_exact_one(result, stated):
    exact = index_by_key(stated("exact_column_profile"), "column_name")
    assert len(index_by_key(result, "column_name")) == 9
    for row in result:
        _, rows, nulls, distinct = (
            exact[row["column_name"],].values() if exact else [0] * 4
        )
        assert (row["table_rows"], row["null_rows"], row["distinct_estimate"]) == (
            rows,
            nulls,
            approx_count(distinct),
        )


@parametrize_jobs(estimates.approx_lag_percentiles)
def test_lag_percentiles_occur_near_their_rank(result, stated):
    exact = index_by_key(stated("sorted_lags"), "feed_name", "commit_month")
    found = index_by_key(result, "feed_name", "commit_month")
    assert found.keys() == exact.keys()
    for group, row in found.items():
        lags = exact[group]["lags"]
        assert row["change_rows"] == len(lags)
        for name, share in estimates.LAG_PERCENTILES.items():
            ranks = range(
                bisect_left(lags, row[name]) + 1, bisect_right(lags, row[name]) + 1
            )
            assert any(
                abs(rank - share * len(lags)) <= 0.002 * len(lags) + 1 for rank in ranks
            )


@parametrize_jobs(estimates.approx_hot_keys)
def test_hot_keys_include_all_frequent_values_and_no_rare_ones(result, stated):
    exact = index_by_key(stated("rows_per_person"), "feed_name", "person_id")
    found = index_by_key(result, "feed_name", "person_id")
    assert found.keys() >= {
        key
        for key, row in exact.items()
        if row["person_rows"] >= 0.002 * row["feed_rows"]
    }
    for key, row in found.items():
        assert row["feed_rows"] == exact[key]["feed_rows"]
        assert exact[key]["person_rows"] >= 0.001 * row["feed_rows"]
        assert (
            abs(row["row_estimate"] - exact[key]["person_rows"])
            <= 0.001 * row["feed_rows"]
        )


@parametrize_jobs(monitors.change_volume_anomalies)
def test_expected_volume_is_the_least_squares_fit(result, stated):
    found = index_by_key(result, "schema_name", "commit_date")
    exact = index_by_key(stated("daily_voucher_changes"), "schema_name", "commit_date")
    assert found.keys() == exact.keys()
    for _, keys in groupby(sorted(exact), lambda key: key[0]):
        days = list(keys)
        design = np.array(
            [
                [number, *np.eye(7)[day.weekday()]]
                for number, (_, day) in enumerate(days)
            ]
        )
        changes = np.array([exact[key]["changes"] for key in days])
        fitted = design @ np.linalg.lstsq(design, changes)[0]
        unusual = abs(changes - fitted) > 1 + 3 * np.sqrt(
            np.mean((changes - fitted) ** 2)
        )
        assert [found[key]["changes"] for key in days] == changes.tolist()
        assert [found[key]["expected"] for key in days] == pytest.approx(
            fitted, abs=1e-6
        )
        assert [found[key]["unusual"] for key in days] == unusual.tolist()


@parametrize_jobs(risk.late_payment_risk)
def test_every_upcoming_installment_gets_a_risk(result, stated):
    upcoming = index_by_key(stated("payment_outcomes"), "invoice_id", "installment_no")
    assert (
        index_by_key(result, "invoice_id", "installment_no").keys() == upcoming.keys()
    )
    assert all(0 <= row["risk"] <= 1 for row in result)
