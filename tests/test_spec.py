"""Warehouse column types and how stored types satisfy them."""

import pytest
from pyspark.sql import types as T

from sparkmart.spec import types_match, unwrap_type, warehouse_type


def test_wrappers_and_scalars():
    assert unwrap_type("LowCardinality(Nullable(String))") == ("String", True)
    assert unwrap_type("Int64") == ("Int64", False)
    assert warehouse_type("Nullable(Int16)") == T.ShortType()
    assert warehouse_type("UInt64") == T.DecimalType(20, 0)
    assert warehouse_type("Decimal(38, 2)") == T.DecimalType(38, 2)
    assert warehouse_type("Decimal(76, 10)") == T.DecimalType(38, 10)
    assert warehouse_type("DateTime64(6)") == T.TimestampNTZType()
    assert warehouse_type("Array(Nullable(String))") == T.ArrayType(T.StringType())
    with pytest.raises(ValueError):
        warehouse_type("Geometry")


def test_types_match():
    assert types_match("DateTime64(6)", T.TimestampType())
    assert types_match("DateTime64(6)", T.TimestampNTZType())
    assert types_match("LowCardinality(String)", T.StringType())
    assert not types_match("Nullable(Decimal(38, 2))", T.StringType())
    assert not types_match("Int64", T.IntegerType())
