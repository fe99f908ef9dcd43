"""Change data capture (CDC) on plain Spark and Parquet: replication, merges, history tables and audits.

This module exports the building blocks for jobs. Pure DataFrame transformations are in
``instep.operators``.
"""

from instep.errors import ConfigurationError, MissingTable, NotAFeed
from instep.operators.history import Versioning
from instep.operators.merge import Merge
from instep.plans.cycle import EntityCycle
from instep.plans.layers import Layers
from instep.plans.replication import Replication
from instep.plans.reprocessing import RuledMart
from instep.plans.staging import StagedJoin
from instep.plans.unification import Unification
from instep.session import build_session
from instep.sources.catalogs import Catalog, NamedCatalog, RawCatalog, RawTable
from instep.sources.feeds import NamedSource, Source
from instep.sources.named import NamedTable
from instep.sources.plain import PlainTable
from instep.sources.tables import KeyedTable, Table
from instep.sources.versions import Batch, Declaration
from instep.streaming.dimensions import DimensionStream
from instep.streaming.enrichment import LookupStep, SqlStep
from instep.streaming.entities import JoinedEntity
from instep.streaming.replica import Connector, Replica
from instep.streaming.silver import Cascade, ImageStage, ImageStream, SilverStream
from instep.streaming.state import LatestState

__all__ = [
    "Batch",
    "Cascade",
    "Catalog",
    "ConfigurationError",
    "Connector",
    "Declaration",
    "DimensionStream",
    "EntityCycle",
    "ImageStage",
    "ImageStream",
    "JoinedEntity",
    "KeyedTable",
    "LatestState",
    "Layers",
    "LookupStep",
    "Merge",
    "MissingTable",
    "NamedCatalog",
    "NamedSource",
    "NamedTable",
    "NotAFeed",
    "PlainTable",
    "RawCatalog",
    "RawTable",
    "Replica",
    "Replication",
    "RuledMart",
    "SilverStream",
    "Source",
    "SqlStep",
    "StagedJoin",
    "Table",
    "Unification",
    "Versioning",
    "build_session",
]
