"""Observation XML documents stored one per row, parsed on the executors.

A document's root holds ``member`` elements.  Each member's first child holds,
by position, a place, a time, a parameter name and a value element; tag names
and namespaces differ between providers, so fields are taken by position.
Spark's XML reader and ``xpath`` functions select by name or need one literal
path per field, so this step runs Python's standard XML parser inside
``mapInPandas``: documents stay partitioned across the cluster and each task
parses only its own rows.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors run this module's functions; ship them by value so a worker
# needs only PySpark installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSED_SCHEMA = ("doc_id long, position int, Time string, Type string, Value double, "
                 "well_formed boolean, error string, place string")

# A plain decimal number, after surrounding white space is removed.
_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _number(text: str | None) -> float | None:
    if text is None:
        return None
    t = text.strip()
    return float(t) if _DECIMAL.fullmatch(t) else None


def _element_text(elements: list, index: int) -> str | None:
    """Text of the element at ``index`` as written; null when it is missing or empty."""
    if index >= len(elements):
        return None
    return elements[index].text


def parse_document(doc_id: int, body: str | None) -> list[tuple]:
    """Rows of one document, or a single row flagging it as not well-formed."""
    try:
        root = ET.fromstring(body or "")
    except ET.ParseError as exc:
        return [(doc_id, None, None, None, None, False, str(exc), None)]
    rows = []
    for position, member in enumerate(list(root), start=1):
        children = list(member)
        fields = list(children[0]) if children else []
        value_text = _element_text(fields, 3)
        rows.append((doc_id, position, _element_text(fields, 1), _element_text(fields, 2),
                     _number(value_text) if value_text is not None else None, True, None,
                     _element_text(fields, 0) or None))
    return rows


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["doc_id", "position", "Time", "Type", "Value", "well_formed", "error", "place"]
    for batch in batches:
        rows = []
        for doc_id, body in zip(batch["doc_id"], batch["body"]):
            rows.extend(parse_document(int(doc_id), body))
        out = pd.DataFrame(rows, columns=columns)
        out["position"] = out["position"].astype("Int32")
        out["Value"] = out["Value"].astype("float64")
        yield out


def parse_observation_documents(docs: DataFrame, id_col: str = "doc_id",
                                body_col: str = "body") -> DataFrame:
    """One row per member of every document, plus one flagged row per bad document.

    ``well_formed`` is false (and ``error`` set) on the row standing for a body
    that is not well-formed XML; such a document yields no member rows.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(body_col).alias("body")).mapInPandas(_parse_batches, PARSED_SCHEMA)


def read_xml_documents(spark, path: str) -> DataFrame:
    """XML files under ``path`` as documents: ``doc_id`` (hash of the file path), ``body``.

    Each file is one document read whole; Spark spreads the files over tasks.
    """
    raw = spark.read.option("wholetext", "true").text(path)
    return raw.select(F.xxhash64(F.col("_metadata.file_path")).alias("doc_id"),
                      F.col("value").alias("body"))
