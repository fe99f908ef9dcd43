"""Jobs that are started again after each of several deliveries must end as if all had come at once."""

import shutil
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from instep.bookkeeping.audit import checks, monitors
from instep.bookkeeping.books import INVOICE_COLUMNS, Books, tenant_source_column
from instep.bookkeeping.bronze import recovery, replicas, tenants
from instep.bookkeeping.gold import histories, marts
from instep.bookkeeping.silver import entities, staging, streams
from instep.plans.backfill import split_into_periods
from tests.bookkeeping.compare import to_multiset, query_expected_rows
from tests.bookkeeping.odd_books import write_edge_case_tables
from tests.support import collect_sorted


def in_commit_order(feed: pa.Table) -> list[pa.Table]:
    time = pc.field("_commit_timestamp")
    runs = split_into_periods(datetime(2024, 3, 1), datetime(2024, 5, 1, 1))
    return [
        feed.filter(
            (time >= (run.since or datetime.min))
            & (time < (run.before or datetime.max))
        )
        for run in runs
    ]


def with_a_late_june(feed: pa.Table) -> list[pa.Table]:
    """For jobs that report on each of their own runs, the last of which stays open."""
    is_late = pc.field("_commit_timestamp") >= datetime(2024, 6, 1)
    return [feed.filter(~is_late), feed.filter(is_late)]


def in_any_order(feed: pa.Table) -> list[pa.Table]:
    return [feed.take(list(range(start, len(feed), 3))) for start in range(3)]


# How each job's feeds may be cut up.
SPLITS = {
    replicas.replicate_table: in_commit_order,
    replicas.replicate_hard_deletes: in_commit_order,
    replicas.replicate_schema: in_commit_order,
    tenants.unify_staged: in_commit_order,
    tenants.unify_direct: in_commit_order,
    streams.silver_stream_satellite: in_commit_order,
    streams.silver_stream_stage: in_commit_order,
    streams.stream_postimage_stage: in_commit_order,
    streams.silver_renamed_entity: in_commit_order,
    replicas.replicate_composite_key: in_commit_order,
    tenants.unify_add_source: in_commit_order,
    marts.stream_refresh_mart: in_commit_order,
    checks.reconcile_checksums: in_commit_order,
    replicas.surrogate_keys_stable: with_a_late_june,
    streams.silver_entity_multi_source: with_a_late_june,
    marts.rebuild_from_bronze: with_a_late_june,
    replicas.stream_replicate_unordered: in_any_order,
    entities.silver_vault_hub: in_any_order,
    entities.silver_vault_link: in_any_order,
    histories.gold_scd2_stream: in_any_order,
    histories.scd2_late_changes: in_any_order,
    marts.stream_incremental_totals: in_any_order,
    tenants.stream_change_archive: in_any_order,
    monitors.stream_merge_counters: in_any_order,
    monitors.stream_change_rates: in_any_order,
    monitors.stream_source_freshness: in_any_order,
    monitors.stream_change_bursts: in_any_order,
    monitors.stream_pair_feeds: in_any_order,
}

# For the jobs that number their rows: that column, and the statement for the other columns.
SURROGATE_KEY_JOBS = {
    tenants.unify_direct: ("voucher_id_cloud", "unify_staged"),
    histories.gold_scd2_stream: ("sk", "person_versions"),
    replicas.surrogate_keys_stable: ("unit_guid_cloud", "units_after_each_run"),
}

# Jobs whose results record when they ran: the source table that they follow, and the columns that must be current.
TIMESTAMPED_JOBS = {
    histories.raw_to_gold: (
        "person",
        ["person_id", "surname AS last_name", "NULL AS end_run"],
    ),
    histories.gold_inferred_members: ("person", ["person_id", "surname"]),
    staging.enrich_from_stage: ("invoice", ["invoice_id", "amount"]),
    staging.enrich_from_stage_unified: ("voucher", ["_source", "voucher_id", "amount"]),
    staging.silver_entity_cycle: ("invoice", ["invoice_id", "amount"]),
}


@pytest.fixture(scope="module")
def whole(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("whole"), seed=11)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("restarts")


@pytest.fixture(scope="module")
def running(request, spark, whole, root):
    """The selected tests' jobs, side by side, each with a folder of its own in which its feeds land."""

    def run(job: Callable) -> list[dict]:
        landed = shutil.copytree(
            whole, root / job.__name__, ignore=shutil.ignore_patterns("*_feed.parquet")
        )
        split = SPLITS.get(job, with_a_late_june)
        feeds = {
            feed.name: split(pq.read_table(feed))
            for feed in Path(whole).glob("*_feed.parquet")
        }
        for delivery, parts in enumerate(zip(*feeds.values(), strict=True)):
            for name, part in zip(feeds, parts, strict=True):
                (landed / name).mkdir(exist_ok=True)
                pq.write_table(part, landed / name / f"{delivery}.parquet")
            result = job(spark, str(landed), f"{landed}/out")
        return result.toArrow().to_pylist()

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(run, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SPLITS, ids=lambda job: job.__name__)
def test_several_deliveries_give_the_result_of_one(job, running, whole):
    number, statement = SURROGATE_KEY_JOBS.get(job, (None, None))
    result = running[job].result()
    assert result
    assert to_multiset(result, without=number) == to_multiset(
        query_expected_rows(whole, job, statement)
    )
    if number:
        assert len({(row[number], row.get("run_no")) for row in result}) == len(result)


@pytest.mark.parametrize("job", TIMESTAMPED_JOBS, ids=lambda job: job.__name__)
def test_commits_that_land_after_a_full_run_are_applied(spark, job, running, whole):
    (table, shown), books = TIMESTAMPED_JOBS[job], Books(spark, whole)
    late = books.live(table).filter("_commit_timestamp >= '2024-06-01'")
    if table == "voucher":
        late = late.withColumn("_source", tenant_source_column())
    else:
        late = late.join(
            books.live("person").filter("is_active"), "person_id", "left_semi"
        )
    expected = late.selectExpr(*shown)
    found = {
        tuple(row[name] for name in expected.columns) for row in running[job].result()
    }
    assert set() < set(collect_sorted(expected)) <= found


@pytest.mark.parametrize("job", [recovery.repair_drifted_rows])
def test_drift_that_comes_after_a_repair_is_repaired_too(
    spark, job, running, whole, root
):
    assert running[job].result()
    books = Books(spark, whole, f"{root}/{job.__name__}/out")
    reloaded = books.read("invoice_reload").filter("_deleted IS NOT TRUE")
    replica = replicas.build_invoice_replica(books).table
    assert collect_sorted(replica.read(), *INVOICE_COLUMNS) == collect_sorted(
        reloaded, *INVOICE_COLUMNS
    )
