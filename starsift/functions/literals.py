"""Literals for complex types."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def complex_literal(value: Any, data_type: str) -> Column:
    """Build an array, map or struct literal with the DDL type ``data_type``.

    This avoids the per-element JVM calls that ``lit`` makes by passing one JSON string, which
    the optimizer constant-folds to the same literal.
    """
    return from_json(lit(json.dumps(value)), data_type)
