"""Tests for job configuration options that the examples do not cover."""

import pytest

from instep.functions.changes import DELETE, INSERT, POSTIMAGE, PREIMAGE
from instep.plans.configuration import load_job
from tests.support import change, collect_sorted

ID = ["id"]

BASE_CONFIG = """
source = "${root}/feed"
checkpoint = "${root}/checkpoint"
target = "${root}/target"
keys = ["id"]
"""

NAMES_CONFIG = """
declared = { columns = "id bigint, name string", keys = ["id"] }
merge = { kind = "update_insert", on = ["id"], assign = ["id", "name"] }
"""


@pytest.fixture
def run(space, tmp_path):
    def run_job(config_text):
        (tmp_path / "job.toml").write_text(config_text)
        return load_job(space.spark, tmp_path / "job.toml", {"root": space.root}).run()

    return run_job


def test_image_stream_writes_preimage_and_postimage_stages(space, run):
    space.land(change(1, "a", PREIMAGE, 1), change(1, "b", POSTIMAGE, 1))
    job = run(
        f'job = "image_stream" {BASE_CONFIG} compared = ["name"] \n[postimage] {NAMES_CONFIG} [preimage] {NAMES_CONFIG}'
    )
    assert (
        collect_sorted(job.preimages.read()),
        collect_sorted(job.postimages.read()),
    ) == ([(1, "a")], [(1, "b")])


def test_deletes_cascade_to_staging_table(space, run):
    space.land(change(1, "a", DELETE, 1), change(2, "new", POSTIMAGE, 1))
    initial_df = space.frame("id bigint, name string", (1, "old"), (2, "old"))
    target, stage = (
        space.keyed(name).load(initial_df, ID) for name in ("target", "stage")
    )
    run(f"""job = "silver_stream" {BASE_CONFIG}
        merge = {{ kind = "delete_update", on = ["id"], assign = ["name"], delete_if = "s._operation = 'delete'" }}
        cascade = {{ stage = "${{root}}/stage", on = "t.id = s.id", delete_if = "s._operation = 'delete'" }}
    """)
    assert (collect_sorted(target.read()), collect_sorted(stage.read())) == (
        [(2, "new")],
        [(2, "old")],
    )


def test_change_feed_starts_at_first_version(space, run):
    space.land(change(1, "a", INSERT, 0), change(2, "b", INSERT, 1))
    assert collect_sorted(
        run(
            f'job = "silver_stream" {BASE_CONFIG} first_version = 1 {NAMES_CONFIG}'
        ).read()
    ) == [(2, "b")]


def test_enrich_query_joins_batch_to_lookup_tables(space, run):
    space.land(change(1, "a", INSERT, 0))
    space.keyed("labels").load(
        space.frame("code string, label string", ("a", "Apple")), ["code"]
    )
    target = run(f"""job = "silver_stream" {BASE_CONFIG} {NAMES_CONFIG}
        [enrich]
        view = "changes"
        query = "SELECT id, label AS name FROM changes JOIN labels ON code = name"
        tables = {{ labels = "${{root}}/labels" }}
    """)
    assert collect_sorted(target.read()) == [(1, "Apple")]
