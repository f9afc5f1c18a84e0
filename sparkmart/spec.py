"""Declared tables: the columns a warehouse table promises, and their Spark types.

A declaration is catalogue metadata (one row per declared column), so it is read to the driver
like a schema; table data never is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# System columns every replica row carries: commit position, delete flag, arrival time.
VERSION = "_version"
DELETED = "_is_deleted"
SYNCED_AT = "_synced_at"
SYSTEM_COLUMNS = (VERSION, DELETED, SYNCED_AT)
RUN_ID = "_run_id"

# Warehouse scalar type names and the Spark type each one maps to.
_SCALAR_TYPES = {
    "Int8": T.ByteType(), "Int16": T.ShortType(), "Int32": T.IntegerType(), "Int64": T.LongType(),
    "UInt8": T.ShortType(), "UInt16": T.IntegerType(), "UInt32": T.LongType(),
    "UInt64": T.DecimalType(20, 0),
    "Int128": T.DecimalType(38, 0), "Int256": T.StringType(),
    "UInt128": T.DecimalType(38, 0), "UInt256": T.StringType(),
    "Float32": T.FloatType(), "Float64": T.DoubleType(),
    "Bool": T.BooleanType(), "Boolean": T.BooleanType(),
    "String": T.StringType(), "UUID": T.StringType(), "FixedString": T.StringType(),
    "IPv4": T.StringType(), "IPv6": T.StringType(), "Enum": T.StringType(),
    "Enum8": T.StringType(), "Enum16": T.StringType(), "JSONString": T.StringType(),
    "Date": T.DateType(), "Date32": T.DateType(),
    "DateTime": T.TimestampNTZType(), "DateTime64": T.TimestampNTZType(),
}

_WRAPPER = re.compile(r"^(Nullable|LowCardinality)\((.*)\)$")
_CALL = re.compile(r"^(\w+)(?:\((.*)\))?$")


def unwrap_type(type_text: str) -> tuple[str, bool]:
    """Strip ``Nullable(...)`` and ``LowCardinality(...)``; say whether Nullable was present."""
    text = type_text.strip()
    nullable = False
    while True:
        m = _WRAPPER.match(text)
        if not m:
            return text, nullable
        nullable = nullable or m.group(1) == "Nullable"
        text = m.group(2).strip()


def split_arguments(text: str) -> list[str]:
    """Type arguments cut at commas outside brackets."""
    depth, parts = 0, [""]
    for c in text:
        depth += (c == "(") - (c == ")")
        if c == "," and not depth:
            parts.append("")
        else:
            parts[-1] += c
    return [p.strip() for p in parts]


def _named_type(text: str, place: int) -> tuple[str, T.DataType]:
    """A tuple element such as ``city String``; one without a name goes by its place."""
    name, _, rest = text.partition(" ")
    return (name, warehouse_type(rest)) if rest and "(" not in name else (str(place), warehouse_type(text))


def value_range(type_text: str) -> tuple[int, int] | None:
    """Smallest and largest value of an unsigned integer type, which Spark stores in a wider one."""
    m = re.fullmatch(r"UInt(8|16|32|64|128)", unwrap_type(type_text)[0])
    return (0, min(2 ** int(m[1]), 10 ** 38) - 1) if m else None


def warehouse_type(type_text: str) -> T.DataType:
    """Spark type for a warehouse column type such as ``LowCardinality(Nullable(String))``.

    ``DateTime`` types map to ``timestamp_ntz`` because source times are wall-clock times.
    """
    base, _ = unwrap_type(type_text)
    m = _CALL.match(base)
    if not m:
        raise ValueError(f"unsupported column type {type_text!r}")
    name, args = m.group(1), m.group(2)
    if name == "Decimal":
        precision, scale = (int(a) for a in args.split(","))
        return T.DecimalType(min(precision, 38), scale)
    if name == "Array":
        return T.ArrayType(warehouse_type(args))
    if name == "Map":
        return T.MapType(*[warehouse_type(a) for a in split_arguments(args)])
    if name in ("Tuple", "Nested"):
        fields = [T.StructField(*_named_type(a, i)) for i, a in enumerate(split_arguments(args), 1)]
        return T.StructType(fields) if name == "Tuple" else T.ArrayType(T.StructType(fields))
    if name in ("JSON", "Variant", "Dynamic"):
        return T.VariantType()
    if name not in _SCALAR_TYPES:
        raise ValueError(f"unsupported column type {type_text!r}")
    return _SCALAR_TYPES[name]


def types_match(declared_text: str, actual: T.DataType) -> bool:
    """Whether a stored column type satisfies a declared one; both timestamp kinds fit DateTime."""
    expected = warehouse_type(declared_text)
    if isinstance(expected, T.TimestampNTZType):
        return isinstance(actual, (T.TimestampNTZType, T.TimestampType))
    return expected == actual


@dataclass(frozen=True)
class DeclaredColumn:
    name: str
    data_type: str
    nullable: bool
    position: int
    masking_policy: str | None = None
    default_value: str | None = None

    @property
    def spark_type(self) -> T.DataType:
        return warehouse_type(self.data_type)


@dataclass(frozen=True)
class Declaration:
    """The declared columns of one warehouse table, in position order."""

    table: str
    columns: tuple[DeclaredColumn, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> DeclaredColumn:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def present_in(self, schema: T.StructType) -> list[T.StructField]:
        """Declared columns the source has, in declared order, typed as the source types them."""
        by_name = {f.name: f for f in schema.fields}
        return [by_name[c.name] for c in self.columns if c.name in by_name]


def read_declaration(declared_columns: DataFrame, table: str) -> Declaration:
    """Collect the declaration of ``table`` from a declared-columns table.

    Rows equal in (table_name, column_name) are copies, so each column is kept once.
    """
    rows = (declared_columns.where(declared_columns.table_name == table)
            .dropDuplicates(["table_name", "column_name"]).collect())
    cols = sorted(
        (DeclaredColumn(r.column_name, r.data_type, bool(r.is_nullable), int(r.position),
                        r.masking_policy, r.default_value) for r in rows),
        key=lambda c: (c.position, c.name))
    return Declaration(table, tuple(cols))
