"""Invented match documents for tests (made up; no real match is described)."""

import copy
import datetime as dt
import json

GOLDEN = {
    "meta": {"revision": 1},
    "info": {
        "match_type_number": 1, "match_type": "ODI", "team_type": "international",
        "gender": "male", "season": 2023, "overs": 20, "dates": ["2023-11-19"],
        "event": {"name": "Sample Cup", "stage": "Final"},
        "venue": "North Ground", "city": "Northport",
        "teams": ["Avalon", "Borea"],
        "toss": {"winner": "Borea", "decision": "field"},
        "outcome": {"winner": "Avalon", "by": {"runs": 8}},
        "players": {"Avalon": ["A1", "A2", "A3"], "Borea": ["B1", "B2", "B3"]},
    },
    "innings": [
        {"team": "Avalon", "overs": [
            {"over": 0, "deliveries": [
                {"batter": "A1", "non_striker": "A2", "bowler": "B3", "runs": {"batter": 4, "extras": 0, "total": 4}},
                {"batter": "A1", "non_striker": "A2", "bowler": "B3", "runs": {"batter": 0, "extras": 1, "total": 1},
                 "extras": {"wides": 1}},
                {"batter": "A1", "non_striker": "A2", "bowler": "B3", "runs": {"batter": 0, "extras": 5, "total": 5},
                 "extras": {"noballs": 1, "byes": 4}}]},
            {"over": 1, "deliveries": [
                {"batter": "A2", "non_striker": "A1", "bowler": "B2", "runs": {"batter": 6, "extras": 0, "total": 6}},
                {"batter": "A2", "non_striker": "A1", "bowler": "B2", "runs": {"batter": 0, "extras": 0, "total": 0},
                 "wickets": [{"player_out": "A2", "kind": "caught", "fielders": [{"name": "B1"}]}]}]}]},
        {"team": "Borea", "overs": [
            {"over": 0, "deliveries": [
                {"batter": "B1", "non_striker": "B2", "bowler": "A3", "runs": {"batter": 4, "extras": 1, "total": 5},
                 "extras": {"noballs": 1}},
                {"batter": "B1", "non_striker": "B2", "bowler": "A3", "runs": {"batter": 0, "extras": 2, "total": 2},
                 "extras": {"legbyes": 2}},
                {"batter": "B1", "non_striker": "B2", "bowler": "A3", "runs": {"batter": 1, "extras": 0, "total": 1},
                 "wickets": [{"player_out": "B1", "kind": "run out"},
                             {"player_out": "B2", "kind": "retired hurt"}]}]}]},
    ],
}


def golden(**info_changes):
    doc = copy.deepcopy(GOLDEN)
    for key, value in info_changes.items():
        if value is None:
            doc["info"].pop(key, None)
        else:
            doc["info"][key] = value
    return doc


def stage_rows(files, start=dt.datetime(2024, 1, 1, 6, 0, 0)):
    """Stage rows from {path: document or raw bytes}, one minute apart in the given order."""
    rows = []
    for i, (path, content) in enumerate(files.items()):
        data = content if isinstance(content, bytes) else json.dumps(content).encode("utf-8")
        rows.append((path, start + dt.timedelta(minutes=i), len(data), data))
    return rows


def stage_frame(spark, files, start=dt.datetime(2024, 1, 1, 6, 0, 0)):
    from scorebook.schemas import STAGE_SCHEMA
    return spark.createDataFrame(stage_rows(files, start), STAGE_SCHEMA)
