"""Serialize the bounded part of a fitted model as JSON, which works on any storage and executes no code on load."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from bankmart.errors import MissingInputError
from bankmart.sources import files


def write_model(spark: SparkSession, path: str, **state: object) -> None:
    """Write ``state`` as JSON. NumPy and Arrow arrays are supported and are read back as lists."""
    files.write_text(
        spark, path, json.dumps(state, default=lambda values: values.tolist())
    )


def read_model(spark: SparkSession, path: str) -> dict:
    if not (text := files.read_text(spark, path)):
        raise MissingInputError(f"there is no model at {path}")
    return json.loads(text)
