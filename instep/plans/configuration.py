"""Load silver and gold job definitions from TOML files.

``job`` selects one of ``JOB_TYPES``. The remaining settings map to that job's attributes, with tables given as paths
and columns as SQL expressions. ``${name}`` placeholders in string values are replaced with the caller's variables.
``source`` is either the path of a keyed table or Parquet input, or a catalog ``table`` with reader ``options``.
``select`` prunes its columns, and ``first_version`` skips its earlier commits. Any other table can also be given as
a catalog ``table``, along with the attributes of a ``NamedTable``.
"""

import re
import tomllib
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from instep.errors import ConfigurationError
from instep.operators.frames import Transform
from instep.operators.history import Versioning
from instep.operators.merge import Merge
from instep.plans.staging import StagedJoin
from instep.sources.feeds import NamedSource, Source
from instep.sources.named import MergeTarget, NamedTable
from instep.sources.tables import KeyedTable
from instep.sources.versions import Declaration
from instep.streaming.dimensions import DimensionStream
from instep.streaming.enrichment import LookupStep, SqlStep, chain_transforms
from instep.streaming.silver import Cascade, ImageStage, ImageStream, SilverStream

JOB_TYPES = {
    "silver_stream": SilverStream,
    "image_stream": ImageStream,
    "staged_join": StagedJoin,
    "dimension": DimensionStream,
}

Job = SilverStream | ImageStream | StagedJoin | DimensionStream
Settings = Mapping[str, Any]


def load_job(
    spark: SparkSession, path: str | Path, variables: Mapping[str, str]
) -> Job:
    """Build a job from a TOML file. Missing or unknown settings raise an error before the job runs."""
    settings = _substitute_variables(tomllib.loads(Path(path).read_text()), variables)
    if settings.get("job") not in JOB_TYPES:
        raise ConfigurationError(
            f"{path} must set job to one of {', '.join(JOB_TYPES)}"
        )
    job_class = JOB_TYPES[settings.pop("job")]
    try:
        if "source" in settings:
            settings["source"] = _source(spark, settings)
        return job_class(
            **{
                name: _parse_attribute(spark, name, value)
                for name, value in settings.items()
            }
        )
    except (KeyError, TypeError) as exc:
        raise ConfigurationError(
            f"{path} lacks a setting or has an unknown one: {exc}"
        ) from exc


def _substitute_variables(setting: Any, variables: Mapping[str, str]) -> Any:
    def resolve_variable(placeholder: re.Match) -> str:
        if placeholder[1] not in variables:
            raise ConfigurationError(
                f"The variable {placeholder[1]} is used but not set"
            )
        return variables[placeholder[1]]

    match setting:
        case dict():
            return {
                name: _substitute_variables(value, variables)
                for name, value in setting.items()
            }
        case list():
            return [_substitute_variables(value, variables) for value in setting]
        case str():
            return re.sub(r"\$\{(\w+)}", resolve_variable, setting)
    return setting


def _source(spark: SparkSession, settings: dict[str, Any]) -> Source:
    """Build the configured ``source``, popping ``first_version`` and ``select`` from the settings and applying them."""
    config = settings["source"]
    if isinstance(config, Mapping):
        source = NamedSource(spark, config["table"], options=config.get("options", {}))
    elif (table := KeyedTable(spark, config)).exists():
        source = table.feed()
    else:
        source = Source(spark, config)
    if "first_version" in settings:
        source = source.from_version(settings.pop("first_version"))
    return source.select(*settings.pop("select")) if "select" in settings else source


def _table(spark: SparkSession, config: str | Settings) -> MergeTarget:
    if isinstance(config, str):
        return KeyedTable(spark, config)
    return NamedTable(
        spark,
        config["table"],
        **{name: value for name, value in config.items() if name != "table"},
    )


def _parse_attribute(spark: SparkSession, name: str, value: Any) -> Any:
    match name:
        case "target" | "stage" | "dimension":
            return _table(spark, value)
        case "declared":
            return Declaration(**value)
        case "merge":
            return Merge(**value)
        case "rule":
            return Versioning(**value)
        case "cascade":
            return Cascade(**value | {"stage": _table(spark, value["stage"])})
        case "postimage" | "preimage":
            return ImageStage(Declaration(**value["declared"]), Merge(**value["merge"]))
        case "enrich" | "join":
            return _build_transform(
                spark, value if isinstance(value, list) else [value]
            )
    return value


def _build_transform(spark: SparkSession, steps: Sequence[Settings]) -> Transform:
    def build_step(config: Settings) -> Transform:
        if "table" in config:
            return LookupStep(**{**config, "table": _table(spark, config["table"])})
        tables = {
            name: _table(spark, table)
            for name, table in config.get("tables", {}).items()
        }
        return SqlStep(**{**config, "tables": tables})

    return chain_transforms(*map(build_step, steps))
