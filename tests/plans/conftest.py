import pytest

from instep import Catalog, RawCatalog
from tests.support import DICTIONARY_SCHEMA, LISTING_SCHEMA, TAGS_SCHEMA


@pytest.fixture
def shop(space):
    """Return bronze job settings for two tenants of one product and one schema of another product."""
    tables = ("item", "code", "loose", "unlanded", "connector_log")
    listing_df = space.frame(
        LISTING_SCHEMA,
        *[("north", name) for name in tables],
        ("south", "item"),
        ("other", "item"),
    )
    tags_df = space.frame(
        TAGS_SCHEMA,
        ("north", "product", "shop"),
        ("south", "product", "shop"),
        ("other", "product", "Shop"),
    )
    column_specs = [
        ("item", "id", "bigint", "PK"),
        ("code", "NAME", "text", "PK"),
        ("loose", "id", "bigint", "0"),
    ]
    dictionary_rows = [
        ("shop", "dbo", table, column, 1, data_type, pk_flag, None, "NULL")
        for table, column, data_type, pk_flag in column_specs
    ]
    return {
        "raw": RawCatalog.in_folder("raw", f"{space.root}/raw", listing_df, tags_df),
        "bronze": Catalog(space.spark, f"{space.root}/bronze"),
        "dictionary": space.frame(DICTIONARY_SCHEMA, *dictionary_rows),
        "checkpoints": space.checkpoint,
    }
