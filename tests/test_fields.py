"""Field inventory and changes by corrections compared with a plain recursive walk, and on made-up odd documents."""

import json
from collections import Counter

import pytest

from scorebook import jobs
from scorebook.plans import curated, profiling
from scorebook.plans.fields import correction_changes, field_inventory
from scorebook.sources import warehouse
from scorebook.sources.stage import loaded_records
from tests import python_model as pm
from tests.documents import golden, stage_frame


def walked(value, path=()):
    kind = {"dict": "object", "list": "array", "str": "string", "bool": "boolean", "NoneType": "null"}.get(type(value).__name__, "number")
    out = [("/" + "/".join(path), kind)]
    if kind == "array":
        for item in value:
            out += walked(item, (*path, "*"))
    if kind == "object":
        for name, item in value.items():
            named = path in (("info", "players"), ("info", "registry", "people"))
            out += walked(item, (*path, "*" if named else name))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_inventory_of_all_documents(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    loaded, _ = pm.records([tuple(r) for r in warehouse.read_stage(spark, root).collect()])
    expected = {}
    for _path, _i, _key, ts, doc in loaded:
        found = Counter(f for name in ("meta", "info", "innings") for f in walked(doc[name], (name,)))
        for field, more in found.items():
            n, documents, first, last = expected.get(field, (0, 0, ts, ts))
            expected[field] = (n + more, documents + 1, min(first, ts), max(last, ts))
    assert {(r[0], r[1]): tuple(r[2:]) for r in jobs.document_field_inventory(spark, root).collect()} == expected


def test_names_with_slashes_types_that_vary_and_no_documents(spark):
    files = {"odi/json/1.json": golden(**{"a/b~c": 1}), "odi/json/2.json": golden(**{"a/b~c": "1", "A/b~c": [None, True]}), "odi/json/3.json": b"{"}
    found = {(r.path, r.json_type): (r.occurrences, r.documents) for r in field_inventory(loaded_records(stage_frame(spark, files))).collect()}
    assert found["/info/a~1b~0c", "number"] == found["/info/a~1b~0c", "string"] == (1, 1)
    assert found["/info/A~1b~0c/*", "null"] == found["/info/A~1b~0c/*", "boolean"] == (1, 1)
    assert found["/info/players/*/*", "string"] == (12, 2) and found["/meta", "object"] == (2, 2)
    assert field_inventory(loaded_records(stage_frame(spark, {"odi/json/3.json": b"{"}))).count() == 0


def test_changes_of_all_corrections(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    loaded, _ = pm.records([tuple(r) for r in warehouse.read_stage(spark, root).collect()])
    documents = {(path, i): (key, doc) for path, i, key, _ts, doc in loaded}
    chosen = {number: (v[0], v[1]) for number, v in pm.canonical(loaded).items()}

    def leaves(value, path=""):
        items = value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) else ()
        return {k: v for name, item in items for k, v in leaves(item, f"{path}/{name}").items()} if items else {path: value}
    expected = set()
    for (path, i), (key, doc) in documents.items():
        old_key, old = documents[chosen[doc["info"]["match_type_number"]]]
        if key != old_key:
            a, b = ({k: v for k, v in leaves(d).items() if k.split("/")[1] in ("meta", "info", "innings")} for d in (old, doc))
            expected |= {(path, i, k, "added" if k not in a else "removed" if k not in b else "changed") for k in a.keys() | b.keys() if k not in a or k not in b or a[k] != b[k]}
    found = [(r.stg_file_name, r.stg_file_row_number, r.path, r.change) for r in jobs.correction_changes(spark, root).collect()]
    assert expected and len(found) == len(set(found)) and set(found) == expected


def test_changed_values_are_shown_as_written(spark):
    old = golden(rate=1, share=12.5, flag=True, rest=[])
    new = b'{"other": 1, ' + json.dumps(golden(rate="1", flag=1, rest=["x", {}])).replace('"rate": "1"', '"rate": 1.0, "share": 12.50, "note": null, "cost": 3.10').encode()[1:]
    files = stage_frame(spark, {"odi/json/1.json": old, "odi/json/2.json": b"[" + new + b"]"})
    raw = loaded_records(files)
    canonical = curated.canonical_documents(raw)
    found = correction_changes(profiling.late_corrections(curated.match_detail(raw), canonical), canonical, files)
    assert {tuple(r)[3:] for r in found.collect()} == {
        ("/info/flag", "changed", "true", "1"), ("/info/note", "added", None, None), ("/info/cost", "added", None, "3.10"),
        ("/info/rest", "removed", "[]", None), ("/info/rest/0", "added", None, "x"), ("/info/rest/1", "added", None, "{}")}
