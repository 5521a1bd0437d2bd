"""Helpers that control how often Spark evaluates an expensive expression."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, from_json, get, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return get(transform(array(value), lambda x: body(x)), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap an expression to stop Catalyst from inlining it into downstream filters."""
    return explode(array(value))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal with a single ``from_json`` call, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def map_literal(mapping: Mapping[str, object], value_type: str) -> Column:
    """Build a map literal. Spark scans the keys linearly, so common keys should come first."""
    return nested_literal(mapping, f"map<string, {value_type}>")
