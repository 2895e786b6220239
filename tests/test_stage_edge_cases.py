"""Stage parsing, records, lineage, rejects and null tokens on small invented files."""

import hashlib
import json

from scorebook.plans import curated
from scorebook.sources import stage as stage_source
from tests.documents import GOLDEN, golden, stage_frame


def test_json_scan_types_and_counts(spark):
    files = {
        "odi/json/a.json": golden(),
        "odi/json/b.json": [golden(), golden()],
        "odi/json/c.json": b"",
        "odi/json/d.json": b'{"meta": {"revision": 1}, "info": {',  # made-up truncated upload
        "odi/json/e.json": b'{"a": 1} {"b": 2}',
        "odi/json/f.json": b'{"a": 1}]',
        "odi/json/g.json": b'  "text"  ',
        "odi/json/h.json": b"\x00\x01listing\xff\xfe",  # made-up non-UTF-8 bytes
        "odi/json/i.json": b'{"a": "\xff"}',
        "odi/json/j.json": b"[]",
        "odi/json/k.json": b"null",
        "odi/json/l.json": b"12.5",
        "odi/readme.txt": b"not a stage file",
    }
    got = {r.path: (r.is_json, r.json_type, r.record_count)
           for r in stage_source.json_scan(stage_source.match_files(stage_frame(spark, files))).collect()}
    assert got == {
        "odi/json/a.json": (True, "object", 1), "odi/json/b.json": (True, "array", 2),
        "odi/json/c.json": (False, None, 0), "odi/json/d.json": (False, None, 0),
        "odi/json/e.json": (False, None, 0), "odi/json/f.json": (False, None, 0),
        "odi/json/g.json": (True, "string", 1), "odi/json/h.json": (False, None, 0),
        "odi/json/i.json": (False, None, 0), "odi/json/j.json": (True, "array", 0),
        "odi/json/k.json": (True, "null", 1), "odi/json/l.json": (True, "number", 1),
    }


def test_two_matches_in_an_array_share_a_content_key(spark):
    content = [golden(), golden(match_type_number=2)]
    stage = stage_frame(spark, {"odi/json/pair.json": content})
    raw = stage_source.loaded_records(stage).orderBy("stg_file_row_number").collect()
    assert [r.stg_file_row_number for r in raw] == [1, 2]
    assert len({r.stg_file_hashkey for r in raw}) == 1
    data = stage.first().content
    assert raw[0].stg_file_hashkey == hashlib.md5(data).hexdigest()


def test_rejects_with_reasons_and_numbering_gaps(spark):
    no_innings = {k: v for k, v in GOLDEN.items() if k != "innings"}
    files = {
        "odi/json/ok.json": [golden(), "a string", {"meta": 1, "info": {}, "innings": []}, no_innings,
                             {"meta": {}, "info": [], "innings": []}],
        "odi/json/bad.json": b"{",
    }
    stage = stage_frame(spark, files)
    rejects = {(r.path, r.record_number): r.reason for r in stage_source.load_rejects(stage).collect()}
    assert rejects == {
        ("odi/json/ok.json", 2): "not an object", ("odi/json/ok.json", 3): "missing meta",
        ("odi/json/ok.json", 4): "missing innings", ("odi/json/ok.json", 5): "missing info",
        ("odi/json/bad.json", None): "not json",
    }
    loaded = [r.stg_file_row_number for r in stage_source.loaded_records(stage).collect()]
    assert loaded == [1]


def test_null_tokens_on_city_and_match_rules(spark):
    files = {f"odi/json/{i}.json": golden(match_type_number=i, city=c)
             for i, c in enumerate(["", "null", "\\n", "NULL", " null", None])}
    files["odi/json/9.json"] = golden(match_type_number=9, event={"name": "Cup", "match_number": 3},
                                     outcome={"winner": "Avalon", "by": {"wickets": 1}})
    files["odi/json/10.json"] = golden(match_type_number=10, event=None, outcome={"winner": "Avalon"})
    raw = stage_source.loaded_records(stage_frame(spark, files))
    rows = {r.match_type_number: r for r in curated.match_detail(raw).collect()}
    assert [rows[i].city for i in range(6)] == [None, None, None, "NULL", " null", None]
    assert (rows[9].match_stage, rows[9].margin) == ("3", "1 wickets")
    assert (rows[10].match_stage, rows[10].event_name, rows[10].margin) == ("NA", None, "NA")


def test_empty_extras_and_wickets_keep_one_row(spark):
    doc = golden()
    doc["innings"] = [{"team": "Avalon", "overs": [{"over": 0, "deliveries": [
        {"batter": "A1", "non_striker": "A2", "bowler": "B1", "runs": {"batter": 1, "extras": 0, "total": 1},
         "extras": {}, "wickets": []}]}]}]
    raw = stage_source.loaded_records(stage_frame(spark, {"odi/json/1.json": doc}))
    rows = curated.deliveries(raw, with_positions=True).collect()
    assert len(rows) == 1 and (rows[0].extra_pos, rows[0].wicket_pos, rows[0].extra_type) == (0, 0, None)


def test_empty_innings_gives_match_and_players_only(spark):
    doc = golden()
    doc["innings"] = []
    raw = stage_source.loaded_records(stage_frame(spark, {"odi/json/1.json": doc}))
    assert curated.match_detail(raw).count() == 1 and curated.players(raw).count() == 6
    assert curated.deliveries(raw).count() == 0


def test_cities_written_as_numbers_keep_their_spelling(spark):
    """Made-up documents whose city is a number, spelt in ways that a parser would normalise."""
    def document(city):
        return json.dumps(golden(city="CITY")).replace('"CITY"', city)
    spellings = ["12.50", "1e3", "-0", "1.0E+2", "12345678901234567890123456789012345678901", '"7.0"', "true", "null", '"\\\\n"']
    files = {f"odi/json/{i}.json": document(city).encode() for i, city in enumerate(spellings)}
    files["odi/json/both.json"] = f"[{document('5.10')}, 3, {document('1, \"city\": 2.00')}]".encode()
    files["odi/json/cut.json"] = document("1.50").encode()[:-1]
    found = {(r.stg_file_name[9:-5], r.stg_file_row_number): (r.city_source, r.city) for r in stage_source.record_cities(stage_frame(spark, files)).collect()}
    expected = {(str(i), 1): (city, city) for i, city in enumerate(spellings[:5])}
    assert found == expected | {("5", 1): ("7.0", "7.0"), ("6", 1): ("true", "true"), ("7", 1): (None, None), ("8", 1): ("\\n", None),
                                ("both", 1): ("5.10", "5.10"), ("both", 3): ("2.00", "2.00")}
