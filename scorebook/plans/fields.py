"""Which fields the loaded documents hold, at any depth, and which of them corrections change.

Documents nest to no fixed depth, so each one is walked in Python, next to the scan.
Every task counts the fields of many documents before it sends anything.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBERS = ("meta", "info", "innings")
#: Objects whose member names are names of sides and people, not of fields.
NAMED_BY_DATA = ("/info/players", "/info/registry/people")

_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
_COUNTS = "path string, json_type string, occurrences bigint, documents bigint, first_modified_ts timestamp_ntz, last_modified_ts timestamp_ntz"
_CHANGES = "match_type_number bigint, stg_file_name string, stg_file_row_number bigint, path string, change string, old_value string, new_value string"


def values_of(document: dict[str, Any], as_fields: bool = False) -> Iterator[tuple[str, Any]]:
    """Every value of the record with its JSON Pointer.

    With ``as_fields`` array positions and names of sides and people become ``*``.
    """
    waiting: list[tuple[str, Any]] = [(f"/{name}", document[name]) for name in MEMBERS]
    while waiting:
        path, value = waiting.pop()
        yield path, value
        if isinstance(value, list):
            waiting += [(f"{path}/{'*' if as_fields else i}", item) for i, item in enumerate(value)]
        elif isinstance(value, dict):
            for name, item in value.items():
                step = "*" if as_fields and path in NAMED_BY_DATA else name.replace("~", "~0").replace("/", "~1")
                waiting.append((f"{path}/{step}", item))


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[tuple[str, str], list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            found: dict[tuple[str, str], int] = {}
            for path, value in values_of({name: json.loads(row[name]) for name in MEMBERS}, as_fields=True):
                field = path, _TYPES[type(value)]
                found[field] = found.get(field, 0) + 1
            at = row["stg_modified_ts"]
            for field, n in found.items():
                total = seen.setdefault(field, [0, 0, at, at])
                total[:] = total[0] + n, total[1] + 1, min(total[2], at), max(total[3], at)
    columns = zip(*((*field, *total) for field, total in seen.items())) if seen else [[]] * 6
    types = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.timestamp("us"), pa.timestamp("us"))
    yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)], [c.split()[0] for c in _COUNTS.split(", ")])


def field_inventory(raw: DataFrame) -> DataFrame:
    """One row per field and JSON type: how often and in how many records it occurs, and when first and last.

    Paths are JSON Pointers. A field with two types has two rows.
    """
    texts = raw.select(*[F.to_json(name).alias(name) for name in MEMBERS], "stg_modified_ts")
    return texts.mapInArrow(_count_fields, _COUNTS).groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"),
        F.min("first_modified_ts").alias("first_modified_ts"), F.max("last_modified_ts").alias("last_modified_ts"))


class _Digits(str):
    """A number as the document writes it."""


def _leaves(content: bytes, record: int) -> dict[str, Any]:
    """Path and value of all strings, numbers, booleans, nulls and empty objects and arrays of a file's record."""
    value = json.loads(content, parse_int=_Digits, parse_float=_Digits)
    document = value[record - 1] if isinstance(value, list) else value
    return {path: leaf for path, leaf in values_of(document) if not (isinstance(leaf, (dict, list)) and leaf)}


def _comparable(leaf: Any) -> tuple[type, Any]:
    return type(leaf), Decimal(leaf) if isinstance(leaf, _Digits) else leaf


def _text(leaf: Any) -> str | None:
    return leaf if leaf is None or isinstance(leaf, str) else json.dumps(leaf)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            old, new = _leaves(row["old"], row["old_record"]), _leaves(row["new"], row["stg_file_row_number"])
            for path in old.keys() | new.keys():
                if path in old and path in new and _comparable(old[path]) == _comparable(new[path]):
                    continue
                change = "added" if path not in old else "removed" if path not in new else "changed"
                out.append((row["match_type_number"], row["stg_file_name"], row["stg_file_row_number"], path, change, _text(old.get(path)), _text(new.get(path))))
        columns = zip(*out) if out else [[]] * 7
        types = (pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 4)
        yield pa.record_batch([pa.array([str(v) if isinstance(v, _Digits) else v for v in c], t) for c, t in zip(columns, types)], [c.split()[0] for c in _CHANGES.split(", ")])


def correction_changes(late: DataFrame, canonical: DataFrame, files: DataFrame) -> DataFrame:
    """One row per value that a late record adds to, removes from or changes in its match's canonical document.

    Paths are JSON Pointers, so arrays compare by position. Numbers are equal if
    their values are, and are shown as written. Only files of corrected matches are read again.
    """
    first = canonical.select("match_type_number", F.col("stg_file_name").alias("old_file"), F.col("stg_file_row_number").alias("old_record"))
    pairs = late.select("match_type_number", "stg_file_name", "stg_file_row_number").join(first, "match_type_number")
    both = (pairs.join(files.select(F.col("path").alias("stg_file_name"), F.col("content").alias("new")), "stg_file_name")
            .join(files.select(F.col("path").alias("old_file"), F.col("content").alias("old")), "old_file"))
    return both.select("match_type_number", "stg_file_name", "stg_file_row_number", "new", "old", "old_record").mapInArrow(_compare, _CHANGES)
