"""Helpers for building compact expressions: nested literals, row generators and let bindings."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: list | tuple | dict, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM in one call. Catalyst constant-folds the parsing."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup_number(key: Column, mapping: Mapping[str, float]) -> Column:
    """Look up ``key`` in a small ``mapping``, returning null if it is not found."""
    return constant(dict(mapping), "map<string, double>")[key]


def inline_rows(rows: Iterable[Sequence], schema: str) -> Column:
    """Generate one row per entry of ``rows``. Entries may mix columns and literal values.

    ``schema`` is the output schema as a DDL string, e.g. ``"name string, size bigint"``.
    """
    return F.inline(rows_to_struct_array(rows, schema))


def rows_to_struct_array(rows: Iterable[Sequence], schema: str) -> Column:
    """Convert ``rows`` to an array of structs. See :func:`inline_rows` for the arguments."""
    row_type = f"struct<{schema}>"
    structs = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    return F.array(*structs).cast(f"array<{row_type}>")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once and excluding ``func`` from codegen."""
    return F.transform(F.array(value), func)[0]
