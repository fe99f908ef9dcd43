"""Run the README's Python examples in order."""

import re
from pathlib import Path

from instep.functions.changes import DELETE, INSERT, POSTIMAGE
from tests.support import FEED_SCHEMA, change, collect_sorted

README = Path(__file__).parents[1] / "README.md"
INVOICE_FEED_SCHEMA = FEED_SCHEMA.replace(
    "id bigint, name string", "invoice_id bigint, amount int"
)


def test_examples_propagate_changes_from_raw_to_gold(space):
    script = "\n".join(
        re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL)
    ).replace("/lake", space.root)
    batches = (
        [change(1, 10, INSERT, 0), change(2, 20, INSERT, 0)],
        [change(1, 11, POSTIMAGE, 1), change(2, 20, DELETE, 1)],
    )
    namespace = {}
    for changes in batches:
        space.land(*changes, folder="raw/invoice", columns=INVOICE_FEED_SCHEMA)
        exec(script, namespace)
    versions_df = (
        namespace["history"]
        .read()
        .selectExpr("invoice_id", "total", "__END_AT IS NULL")
    )
    assert collect_sorted(versions_df) == [
        (1, 10, False),
        (1, 11, True),
        (2, 20, False),
    ]
