"""Table schemas, column groups and declared limits of the warehouse."""

from pyspark.sql import types as T

# Stage rows: one per staged file (a binaryFile listing has the same shape).
STAGE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_ts", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

LOAD_HISTORY_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content_key", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("loaded_ts", T.TimestampNTZType()),
])

# File lineage carried by the raw and curated tables.
LINEAGE = ["stg_file_name", "stg_file_row_number", "stg_file_hashkey", "stg_modified_ts"]
DOC_KEY = ["stg_file_name", "stg_file_row_number"]

RAW_SCHEMA = T.StructType([
    T.StructField("meta", T.VariantType()),
    T.StructField("info", T.VariantType()),
    T.StructField("innings", T.ArrayType(T.VariantType())),
    T.StructField("stg_file_name", T.StringType()),
    T.StructField("stg_file_row_number", T.LongType()),
    T.StructField("stg_file_hashkey", T.StringType()),
    T.StructField("stg_modified_ts", T.TimestampNTZType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("record_number", T.LongType()),
    T.StructField("reason", T.StringType()),
])

DATE_DIM_COLUMNS = [
    "date_id", "full_dt", "day", "month", "year", "quarter", "dayofweek", "dayofmonth",
    "dayofyear", "dayofweekname", "isweekend",
]

SIDE_MEASURES = [
    "overs_played", "bowls_played", "extra_bowls_played", "extra_runs_scored", "fours",
    "sixes", "total_score", "wicket_lost",
]

MATCH_FACT_COLUMNS = [
    "match_id", "date_id", "team_a_id", "team_b_id", "match_type_id", "venue_id",
    "total_overs", "balls_per_over",
    *[f"{m}_by_team_a" for m in SIDE_MEASURES],
    *[f"{m}_by_team_b" for m in SIDE_MEASURES],
    "toss_winner_team_id", "toss_decision", "match_result", "winner_team_id",
]

DELIVERY_FACT_COLUMNS = [
    "match_id", "team_id", "bowler_id", "batter_id", "non_striker_id", "over", "runs",
    "extra_runs", "extra_type", "player_out", "player_out_kind",
]

# Required (NOT NULL) columns of the raw and curated tables.
REQUIRED_COLUMNS = {
    "match_raw_table": ["meta", "info", "innings", *LINEAGE],
    "player_clean_tbl": ["match_type_number", "country", "player_name"],
    "delivery_clean_tbl": ["match_type_number", "country", "over", "bowler", "batter", "non_striker"],
}

# Declared digit limits (number(p)) of the match fact: overs_played and
# wicket_lost hold 2 digits, the other six side measures 3.
_TWO_DIGIT_MEASURES = {"overs_played", "wicket_lost"}
MATCH_FACT_DIGITS = {
    "total_overs": 3,
    "balls_per_over": 1,
    **{f"{m}_by_team_{s}": (2 if m in _TWO_DIGIT_MEASURES else 3)
       for s in ("a", "b") for m in SIDE_MEASURES},
}

# Declared text limits (varchar(n)).
DELIVERY_FACT_LENGTHS = {"extra_type": 255, "player_out": 255, "player_out_kind": 255}
DATE_DIM_LENGTHS = {"dayofweekname": 3}
