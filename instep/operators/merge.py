"""MERGE as a DataFrame transformation: a single join that yields the merged table or its change feed.

Semantics follow SQL MERGE. A matched row takes the first applicable clause, with delete evaluated before update.
An omitted condition is true, and a null condition is false. Null keys never match. Unassigned columns keep
their value on update and are null on insert, while an explicitly assigned null overwrites. Assigned values
are cast to the target's types, and assigned columns missing from the target are added to its schema.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from instep.errors import ConfigurationError
from instep.functions.changes import CHANGE_TYPE, DELETE, INSERT, POSTIMAGE, PREIMAGE
from instep.functions.columns import (
    Expression,
    column,
    columns,
    all_equal_sql,
    column_list_sql,
    quote_identifier,
    require_keys,
)
from instep.functions.conditions import as_sql, equalities
from instep.operators.joins import SALT, align_join_keys, salt_join_inputs

logger = logging.getLogger(__name__)

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"

MatchCondition = Sequence[str] | Mapping[str, str] | Expression


class MergeClauses(NamedTuple):
    """The clauses enabled for a merge kind. ``prune`` deletes target rows not matched by the source."""

    delete: bool = False
    update: bool = False
    insert: bool = False
    prune: bool = False


MERGE_KINDS = {
    "update": MergeClauses(update=True),
    "delete_update": MergeClauses(delete=True, update=True),
    "update_insert": MergeClauses(update=True, insert=True),
    "delete_update_insert": MergeClauses(delete=True, update=True, insert=True),
    "full_sync": MergeClauses(update=True, insert=True, prune=True),
    "delete": MergeClauses(delete=True),
}


@dataclass(frozen=True)
class Merge:
    """Specification for merging source ``s`` into target ``t``. Conditions and values are SQL strings or Columns.

    Attributes:
        kind: One of ``MERGE_KINDS``.
        on: Join keys, as a list or a target-to-source column mapping, or an arbitrary condition. Its equi-join
            keys are used to salt hot keys and to pre-filter a large target.
        where: An additional match condition.
        assign: Maps target columns to values for both updates and inserts. A list copies the named
            source columns, and None copies all of them.
        skip_unchanged: Skips the update of a matched row if no assignment would change it.
        unique_source: Declares the source unique on the match condition, which skips the duplicate check.
    """

    kind: str
    on: MatchCondition
    assign: Mapping[str, Expression] | Sequence[str] | None = None
    delete_if: Expression | None = None
    update_if: Expression | None = None
    insert_if: Expression | None = None
    skip_unchanged: bool = False
    unique_source: bool = False
    where: Expression | None = None

    def __post_init__(self) -> None:
        # Store expressions as SQL strings so they can be used in both joins and MERGE statements.
        for name, value in vars(self).items():
            if isinstance(value, Column):
                object.__setattr__(self, name, as_sql(value))
        if isinstance(self.assign, Mapping):
            object.__setattr__(
                self,
                "assign",
                {name: as_sql(value) for name, value in self.assign.items()},
            )
        if self.kind not in MERGE_KINDS:
            raise ConfigurationError(
                f"Unknown merge type {self.kind!r}; choose one of {', '.join(MERGE_KINDS)}"
            )
        if not self.on:
            raise ConfigurationError(
                "A merge needs key columns or a condition to match on"
            )
        if not self.equated:
            logger.warning(
                "%s equates no columns: hot keys stay whole, and all pairs may be compared",
                self.on,
            )

    @classmethod
    def of_changes(cls, on: MatchCondition, removal: Expression, **options) -> "Merge":
        """Create a CDC merge that applies changes satisfying ``removal`` as deletes and the rest as upserts."""
        removal = as_sql(removal)
        return cls(
            "delete_update_insert",
            on,
            delete_if=removal,
            insert_if=f"({removal}) IS NOT TRUE",
            **options,
        )

    @property
    def clauses(self) -> MergeClauses:
        """The clauses enabled for this merge kind."""
        return MERGE_KINDS[self.kind]

    @property
    def equated(self) -> dict[str, str]:
        """The equi-join keys, as a mapping from target column to source column."""
        if isinstance(self.on, str):
            return dict(filter(None, equalities(self.on, "t", "s")))
        return (
            dict(self.on)
            if isinstance(self.on, Mapping)
            else {name: name for name in self.on}
        )

    @property
    def only_equates(self) -> bool:
        """Whether the match condition is a pure equi-join on ``equated``."""
        predicates = (
            equalities(self.on, "t", "s") if isinstance(self.on, str) else self.equated
        )
        return not self.where and len(predicates) == len(self.equated)

    @property
    def carried(self) -> dict[str, str]:
        """``equated``, excluding columns that an insert sets to something other than the source join key."""
        if not self.clauses.insert:
            return self.equated
        assignments = {
            (name.lower(), _normalize_sql(value))
            for name, value in self.assignments(list(self.equated)).items()
        }
        return {
            name: source_col
            for name, source_col in self.equated.items()
            if (name.lower(), _normalize_sql(f"s.{source_col}")) in assignments
        }

    @property
    def match_condition(self) -> str:
        """``on`` and ``where`` combined into a single SQL condition."""
        predicates = (
            f"{quote_identifier(name, 't')} = {quote_identifier(source_col, 's')}"
            for name, source_col in self.equated.items()
        )
        return f"({self.on if isinstance(self.on, str) else ' AND '.join(predicates)}) AND {_condition_sql(self.where)}"

    def for_source_keyed_by(self, keys: Sequence[str]) -> "Merge":
        """Return this spec, with ``unique_source`` set if a source unique on ``keys`` rules out duplicate matches."""
        return (
            replace(self, unique_source=True)
            if set(keys) <= set(self.carried.values())
            else self
        )

    def assignments(self, source_columns: Sequence[str]) -> dict[str, str]:
        """Resolve ``assign`` against the source columns into a mapping from target column to SQL expression."""
        if isinstance(self.assign, Mapping):
            return {
                name.removeprefix("t."): value for name, value in self.assign.items()
            }
        return copy_assignments(
            *(source_columns if self.assign is None else self.assign)
        )


def copy_assignments(*names: str) -> dict[str, str]:
    """Return assignments that copy the given columns from the source unchanged."""
    return {name: quote_identifier(name, "s") for name in names}


def increment_assignments(*names: str) -> dict[str, str]:
    """Return assignments that increment the given target columns by their source values."""
    return {
        name: f"zeroifnull({quote_identifier(name, 't')}) + {quote_identifier(name, 's')}"
        for name in names
    }


def merge(
    target: DataFrame,
    source: DataFrame,
    spec: Merge,
    keys: Sequence[str],
    outcome: str | None = None,
) -> DataFrame:
    """Return the result of merging ``source`` into ``target``, which must be unique on ``keys``.

    ``outcome`` names an extra column recording whether each row was inserted, updated or kept. The job fails
    if multiple source rows match one target row, except in a delete-only merge, where duplicates are harmless.
    """
    if spec.kind == "delete":
        retained_df = _filter_by_match(target, source, spec, keys, "left_anti")
        return retained_df.withColumn(outcome, F.lit(KEPT)) if outcome else retained_df
    joined_df, fields = _resolve_outcomes(
        target, source, spec, keys, whole_target=not spec.clauses.prune
    )
    select_exprs = [field.selected(f"__outcome != '{KEPT}'") for field in fields]
    if outcome:
        select_exprs.append(f"__outcome AS {quote_identifier(outcome)}")
    return joined_df.filter(f"__outcome != '{DELETED}'").selectExpr(*select_exprs)


def merge_images(
    target: DataFrame, source: DataFrame, spec: Merge, keys: Sequence[str]
) -> DataFrame:
    """Return the changes that ``merge`` would make, as CDC row images labelled with ``_change_type``.

    A key update is emitted as a delete and an insert, since most change feed consumers ignore pre-images.
    """
    if spec.kind == "delete":
        return _filter_by_match(target, source, spec, keys, "left_semi").withColumn(
            CHANGE_TYPE, F.lit(DELETE)
        )
    joined_df, fields = _resolve_outcomes(
        target, source, spec, keys, whole_target=spec.clauses.prune
    )
    select_exprs = [
        field.selected(f"__image IN ('{INSERT}', '{POSTIMAGE}')") for field in fields
    ]
    images_df = joined_df.selectExpr(
        "*", f"explode({_change_types_sql(_get_key_fields(fields, keys))}) AS __image"
    )
    return images_df.selectExpr(*select_exprs, f"__image AS {CHANGE_TYPE}")


def get_merged_schema(target: DataFrame, source: DataFrame, spec: Merge) -> StructType:
    """Return the schema after the merge: the target's columns followed by any new ones."""
    if spec.kind == "delete":
        return target.schema
    joined_df = _join_matched_rows(target, source, spec)
    fields = _build_fields(target, joined_df, spec.assignments(source.columns))
    return joined_df.selectExpr(
        *[f"{field.new} AS {quote_identifier(field.name)}" for field in fields]
    ).schema


def build_merge_clauses(
    target: DataFrame, source: DataFrame, spec: Merge, target_filter: str = "true"
) -> str:
    """Build the SQL that follows ``MERGE INTO t USING s``, limited to target rows satisfying ``target_filter``."""
    on_clause = f"ON {spec.match_condition} AND ({target_filter})"
    if spec.kind == "delete":
        # SQL allows multiple source rows to match one target row only if the DELETE clause is unconditional.
        return (
            f"{on_clause} AND {_condition_sql(spec.delete_if)} WHEN MATCHED THEN DELETE"
        )
    fields = _build_fields(
        target,
        _join_matched_rows(target, source, spec),
        spec.assignments(source.columns),
    )
    assignments = {field.name: field.new for field in fields if field.new != field.old}
    update_sql = ", ".join(
        f"{quote_identifier(name)} = {value}" for name, value in assignments.items()
    )
    insert_sql = (
        f"({column_list_sql(assignments)}) VALUES ({', '.join(assignments.values())})"
    )
    clauses = {
        "delete": f"WHEN MATCHED AND {_condition_sql(spec.delete_if)} THEN DELETE",
        "update": f"WHEN MATCHED AND {_update_condition_sql(spec, fields)} THEN UPDATE SET {update_sql}",
        "insert": f"WHEN NOT MATCHED AND {_condition_sql(spec.insert_if)} THEN INSERT {insert_sql}",
        "prune": f"WHEN NOT MATCHED BY SOURCE AND ({target_filter}) THEN DELETE",
    }
    return " ".join(
        [
            on_clause,
            *(sql for name, sql in clauses.items() if getattr(spec.clauses, name)),
        ]
    )


class _MergeField(NamedTuple):
    """An output column, with SQL expressions for its current target value and its assigned value."""

    name: str
    data_type: str
    old: str
    new: str

    @property
    def altered(self) -> str:
        # Spark cannot compare maps, so compare their JSON representations instead.
        old, new = (
            f"to_json(array({expr}))" if "map<" in self.data_type else expr
            for expr in (self.old, self.new)
        )
        return f"({new}) IS DISTINCT FROM {old}"

    def value(self, write_condition: str) -> str:
        return f"IF({write_condition}, {self.new}, {self.old})"

    def selected(self, write_condition: str) -> str:
        return f"{self.value(write_condition)} AS {quote_identifier(self.name)}"


def _normalize_sql(sql: str) -> str:
    return sql.replace("`", "").strip().lower()


def _condition_sql(condition: str | None) -> str:
    return f"({condition})" if condition else "true"


def _update_condition_sql(spec: Merge, fields: Sequence[_MergeField]) -> str:
    """Build the SQL condition for updating a matched row that is not deleted."""
    return f"{_condition_sql(spec.update_if)} AND {_any_changed_sql(fields) if spec.skip_unchanged else 'true'}"


def _join_matched_rows(target: DataFrame, source: DataFrame, spec: Merge) -> DataFrame:
    return target.alias("t").join(source.alias("s"), F.expr(spec.match_condition))


def _join(
    target: DataFrame,
    source: DataFrame,
    spec: Merge,
    keys: Sequence[str],
    how: str,
    extra_condition: str | None = None,
) -> DataFrame:
    """Join ``t`` to ``s``, salting hot keys when one source row can match many target rows."""
    require_keys(keys)
    if (
        spec.equated
        and not set(keys) <= set(spec.equated)
        and (spec.only_equates or not spec.clauses.insert)
    ):
        target, source = _salt_merge_inputs(target, source, spec, keys)
    salt_condition = (
        all_equal_sql([SALT], "t", "s") if SALT in target.columns else "true"
    )
    join_condition = f"{spec.match_condition} AND {salt_condition} AND {_condition_sql(extra_condition)}"
    joined_df = target.alias("t").join(source.alias("s"), F.expr(join_condition), how)
    return (
        joined_df.filter("__in_target OR __is_new")
        if "__is_new" in source.columns
        else joined_df
    )


def _salt_merge_inputs(
    target: DataFrame, source: DataFrame, spec: Merge, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides with ``salt_join_inputs``, allowing their join keys to have different names.

    A replicated source row may have no match in its own salt bucket but match in another. For merges that
    insert, ``__is_new`` therefore flags one replica of each source row that has no match in any bucket.
    """
    key_aliases = {f"__match_{index}": name for index, name in enumerate(spec.equated)}
    source_keys = align_join_keys(target, source, spec.equated)
    target = target.withColumns(
        {alias: column(name) for alias, name in key_aliases.items()}
    )
    source = source.withColumns(
        {alias: source_keys[name] for alias, name in key_aliases.items()}
    )
    target, source, _ = salt_join_inputs(
        target, source, list(key_aliases), spread_by=keys
    )
    if spec.clauses.insert and SALT in source.columns:
        target_keys_df = (
            target.select(*key_aliases).distinct().selectExpr("*", "true AS __is_known")
        )
        is_new = F.expr(f"__is_known IS NULL AND {SALT} = 0")
        source = (
            source.join(target_keys_df, list(key_aliases), "left")
            .withColumn("__is_new", is_new)
            .drop("__is_known")
        )
    return target.drop(*key_aliases), source.drop(*key_aliases)


def _filter_by_match(
    target: DataFrame, source: DataFrame, spec: Merge, keys: Sequence[str], how: str
) -> DataFrame:
    """Keep (semi join) or drop (anti join) the target rows matched by a delete.

    The source is first deduplicated on the columns referenced by the conditions, to avoid a many-to-many
    join on keys with many rows on both sides.
    """
    conditions = f"{spec.match_condition} {spec.delete_if or ''}".lower()
    referenced_cols = [
        name
        for name in columns(source.columns)
        if name[1:-1].lower() in conditions or ".*" in conditions
    ]
    distinct_source_df = source.selectExpr(*referenced_cols).distinct()
    return _join(
        target, distinct_source_df, spec, keys, how, spec.delete_if
    ).selectExpr(*columns(target.columns))


def _resolve_outcomes(
    target: DataFrame,
    source: DataFrame,
    spec: Merge,
    keys: Sequence[str],
    whole_target: bool,
) -> tuple[DataFrame, list[_MergeField]]:
    """Join the target to the source and compute ``__outcome`` for each joined row."""
    marker_exprs = ["true AS __in_source"]
    # Numbering duplicates by the join keys needs no extra shuffle, but inserts must be checked by the target key.
    can_check_by_join_keys = spec.only_equates and (
        not spec.clauses.insert or set(spec.carried) == set(keys)
    )
    if can_check_by_join_keys and not spec.unique_source:
        marker_exprs.append(_row_number_sql(columns(spec.equated.values())))
    if spec.clauses.insert:
        how = "full" if whole_target else "right"
    else:
        how = "left" if whole_target else "inner"
    joined_df = _join(
        target.selectExpr("*", "true AS __in_target"),
        source.selectExpr("*", *marker_exprs),
        spec,
        keys,
        how,
    )
    fields = _build_fields(target, joined_df, spec.assignments(source.columns))
    joined_df = joined_df.selectExpr("*", f"{_outcome_sql(spec, fields)} AS __outcome")
    return (
        joined_df
        if spec.unique_source
        else _reject_duplicate_matches(joined_df, fields, keys)
    ), fields


def _outcome_sql(spec: Merge, fields: Sequence[_MergeField]) -> str:
    """Build the SQL for a joined row's outcome, which is null for an unmatched source row that is not inserted."""
    cases = [
        f"WHEN __in_source IS NULL THEN '{DELETED if spec.clauses.prune else KEPT}'"
    ]
    if spec.clauses.insert:
        cases.append(
            f"WHEN __in_target IS NULL THEN IF({_condition_sql(spec.insert_if)}, '{INSERTED}', NULL)"
        )
    if spec.clauses.delete:
        cases.append(f"WHEN {_condition_sql(spec.delete_if)} THEN '{DELETED}'")
    return f"CASE {' '.join(cases)} WHEN {_update_condition_sql(spec, fields)} THEN '{UPDATED}' ELSE '{KEPT}' END"


def _change_types_sql(key_fields: Sequence[_MergeField]) -> str:
    """Build the SQL for the array of change types emitted for a joined row's outcome."""
    return f"""
        CASE __outcome
            WHEN '{UPDATED}' THEN IF(
                {_any_changed_sql(key_fields)}, array('{DELETE}', '{INSERT}'), array('{PREIMAGE}', '{POSTIMAGE}')
            )
            WHEN '{INSERTED}' THEN array('{INSERT}')
            WHEN '{DELETED}' THEN array('{DELETE}')
        END
    """


def _any_changed_sql(fields: Sequence[_MergeField]) -> str:
    return (
        "("
        + (
            " OR ".join(field.altered for field in fields if field.new != field.old)
            or "false"
        )
        + ")"
    )


def _get_key_fields(
    fields: Sequence[_MergeField], keys: Sequence[str]
) -> list[_MergeField]:
    key_names = {key.lower() for key in keys}
    return [field for field in fields if field.name.lower() in key_names]


def _build_fields(
    target: DataFrame, joined_df: DataFrame, assignments: Mapping[str, str]
) -> list[_MergeField]:
    """Build the output fields: the target's columns followed by assigned columns missing from the target."""
    fields = {
        name.lower(): _MergeField(
            name, dtype, quote_identifier(name, "t"), quote_identifier(name, "t")
        )
        for name, dtype in target.dtypes
    }
    value_types = [
        data_type for _, data_type in joined_df.selectExpr(*assignments.values()).dtypes
    ]
    for (name, value), value_type in zip(assignments.items(), value_types, strict=True):
        field = fields.get(name.lower(), _MergeField(name, value_type, "NULL", value))
        cast_value = (
            value
            if field.data_type == value_type
            else f"CAST({value} AS {field.data_type})"
        )
        fields[name.lower()] = field._replace(new=cast_value)
    return list(fields.values())


def _row_number_sql(partition_exprs: Sequence[str]) -> str:
    return f"row_number() OVER (PARTITION BY {', '.join(partition_exprs)} ORDER BY true) AS __copy"


def _reject_duplicate_matches(
    joined_df: DataFrame, fields: Sequence[_MergeField], keys: Sequence[str]
) -> DataFrame:
    """Fail the job if multiple source rows match the same target row or insert the same key."""
    key_exprs = [
        field.value(f"__outcome = '{INSERTED}'")
        for field in _get_key_fields(fields, keys)
    ]
    if "__copy" not in joined_df.columns:
        joined_df = joined_df.filter("__outcome IS NOT NULL").selectExpr(
            "*", _row_number_sql(key_exprs)
        )
    key_string_sql = " || ', ' || ".join(f"string({expr})" for expr in key_exprs)
    error_sql = f"raise_error('Several source rows for the target row with key ' || {key_string_sql})"
    # Run the check in a filter so that column pruning cannot remove it.
    return joined_df.filter(
        f"IF(__copy > 1 AND {key_string_sql} IS NOT NULL, {error_sql}, true)"
    )
