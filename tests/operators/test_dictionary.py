from instep.operators.dictionary import get_bronze_layout, key_columns
from tests.support import DICTIONARY_SCHEMA, collect_sorted


def make_dictionary(space, *columns):
    """Build a data dictionary from (table, column, type, is_pk, fk_ref) tuples given in source column order."""
    rows = [
        ("shop", "dbo", table, name, position, *rest, None)
        for position, (table, name, *rest) in enumerate(columns)
    ]
    return space.frame(DICTIONARY_SCHEMA, *rows)


def test_key_roles_require_exact_marker_values(space):
    markers_by_column = {
        "both": ("PK", "other"),
        "unmarked": (None, " other "),
        "zero": ("0", "other"),
        "blank_reference": ("0", "  "),
        "empty_mark": ("", "other"),
        "lower_mark": ("pk", "other"),
    }
    dictionary_df = make_dictionary(
        space,
        *[("t", name, "int", *markers) for name, markers in markers_by_column.items()]
    )
    expected = [
        ("both", "PK", "other"),
        ("unmarked", "FK", "other"),
        ("zero", "FK", "other"),
    ]
    assert (
        collect_sorted(
            key_columns(dictionary_df), "column_name", "key_role", "referenced_table"
        )
        == expected
    )


def test_adds_surrogate_key_only_for_single_non_integer_primary_key(space):
    dictionary_df = make_dictionary(
        space,
        ("guid", "note", "text", None, None),
        ("guid", "owner", "int", "0", "number"),
        ("guid", "ID", "uniqueidentifier", "PK", None),
        ("guid", "id", "text", None, None),
        ("number", "id", "bigint", "PK", None),
        ("pair", "b", "text", "PK", None),
        ("pair", "a", "text", "PK", None),
        ("unkeyed", "id", "int", None, None),
    )
    layout = collect_sorted(
        get_bronze_layout(dictionary_df), "table_name", "column_position", "column_name"
    )
    assert [name for _, _, name in layout] == [
        "id_cloud",
        "id",
        "owner",
        "note",
        "id",
        "b",
        "a",
    ]
