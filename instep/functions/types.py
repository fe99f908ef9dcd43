"""Schema evolution and type widening for sources whose column types change."""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

from instep.errors import ConfigurationError

# Minimum precision that Parquet readers require to read each integer type as a decimal.
_INTEGRAL_PRECISION = {
    ByteType(): 10,
    ShortType(): 10,
    IntegerType(): 10,
    LongType(): 20,
}
_MAX_PRECISION = 38


def widen_schema(current_schema: StructType, incoming_schema: StructType) -> StructType:
    """Return ``current_schema`` with its types widened to fit ``incoming_schema`` and any new columns appended."""
    fields = {field.name.lower(): field for field in current_schema.toNullable()}
    for new in incoming_schema.toNullable():
        old = fields.setdefault(new.name.lower(), new)
        fields[new.name.lower()] = StructField(
            old.name, _widen_type(old.dataType, new.dataType, old.name)
        )
    return StructType(list(fields.values()))


def _widen_type(old: DataType, new: DataType, name: str) -> DataType:
    if old == new or new == NullType():
        return old
    for widening_order in (list(_INTEGRAL_PRECISION), [FloatType(), DoubleType()]):
        if old in widening_order and new in widening_order:
            return max(old, new, key=widening_order.index)
    match [
        (
            DecimalType(_INTEGRAL_PRECISION[dtype], 0)
            if dtype in _INTEGRAL_PRECISION
            else dtype
        )
        for dtype in (old, new)
    ]:
        case [DecimalType() as old_decimal, DecimalType() as new_decimal]:
            scale = max(old_decimal.scale, new_decimal.scale)
            precision = scale + max(
                old_decimal.precision - old_decimal.scale,
                new_decimal.precision - new_decimal.scale,
            )
            if precision <= _MAX_PRECISION:
                return DecimalType(precision, scale)
        case [StructType(), StructType()]:
            return widen_schema(old, new)
        case [ArrayType(), ArrayType()]:
            return ArrayType(_widen_type(old.elementType, new.elementType, name))
    raise ConfigurationError(
        f"{name} changed from {old.simpleString()} to {new.simpleString()}; no type holds both"
    )
