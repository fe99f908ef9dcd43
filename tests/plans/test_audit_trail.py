from instep import PlainTable
from instep.plans.audit_trail import collect_reports
from tests.support import hour, collect_sorted

REPORTS_SCHEMA = (
    "catalog_name string, report_name string, nome_schema string, nome_table string, "
    "qtd_raw int, qtd_bronze int, written_at timestamp_ntz"
)


def test_collect_reports_skips_only_already_collected_catalogs(space):
    reports_df = space.frame(
        REPORTS_SCHEMA,
        *[(catalog, "report", "dbo", "item", 1, 1, hour(0)) for catalog in "abc"],
    )
    history = PlainTable(space.spark, f"{space.root}/history")
    for catalogs in ("a", "abc", "abc"):
        collect_reports(reports_df, list(catalogs), hour(1), history)
    assert collect_sorted(history.read(), "nome_catalog") == [("a",), ("b",), ("c",)]
