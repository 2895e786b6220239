"""The file stage: staged match files, JSON scanning, records, lineage and rejects.

A stage row is one file: ``path`` (relative to the stage root), ``modified_ts``,
``length`` and ``content`` (the bytes). A stage can be a directory of real
files (see ``folder``) or a table of that shape.

Each file must hold one JSON value: a match object, or an array of them. Every
file is parsed once, in executor tasks, into a variant; records are the array
elements (numbered from 1) or the single value (number 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.json import accept_duplicate_keys, parse_single_json, top_level_type, written_numbers
from scorebook.functions.text import null_if_tokens
from scorebook.schemas import RAW_SCHEMA, REJECT_SCHEMA, STAGE_SCHEMA

# Path prefix of the match files within the stage.
MATCH_PREFIX = "odi/json/"

# Where a load puts its records.
RAW_TABLE = "match_raw_table"
REJECT_TABLE = "load_rejects"

# Reasons a record is skipped by a load, in the order they are tested.
REASON_NOT_JSON = "not json"
REASON_NOT_OBJECT = "not an object"
REASON_NO_META = "missing meta"
REASON_NO_INFO = "missing info"
REASON_NO_INNINGS = "missing innings"

_PARTS = "struct<meta:variant,info:variant,innings:variant>"
_OBJECT_PROBE = "struct<probe:variant>"


def read_stage_table(spark: SparkSession, path: str) -> DataFrame:
    """A stage held as a table of (path, modified_ts, length, content) rows."""
    return spark.read.schema(STAGE_SCHEMA).parquet(path)


def stage_inventory(stage: DataFrame) -> DataFrame:
    """Every staged file with its size and modification time; nothing parsed."""
    return stage.select("path", "length", "modified_ts")


def match_files(stage: DataFrame, prefix: str = MATCH_PREFIX) -> DataFrame:
    """Files under the match prefix (sub-folders and hidden-looking names included)."""
    return stage.where(F.col("path").startswith(prefix))


def scan_files(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse each file once: path, modified_ts, content_key, is_json, json_type, value, parsed, and the columns to ``carry``.

    ``parsed`` holds the value at ``$[0]``. Reading parts there saves the copy of the whole that ``value`` is.
    """
    accept_duplicate_keys(files.sparkSession)
    text = F.col("content").cast("string")
    is_json, whole = parse_single_json(text)
    parsed = files.select(
        "path",
        "modified_ts",
        F.md5("content").alias("content_key"),
        text.alias("_text"),
        is_json.alias("is_json"),
        whole.alias("parsed"),
        *carry,
    )
    return parsed.select(
        "path", "modified_ts", "content_key", "is_json",
        top_level_type(F.col("_text"), F.col("is_json")).alias("json_type"),
        F.when(F.col("is_json"), F.try_variant_get("parsed", "$[0]", "variant")).alias("value"), "parsed", *carry,
    )


def json_scan(files: DataFrame) -> DataFrame:
    """Classify files: is_json, top-level json_type and record_count."""
    scanned = scan_files(files)
    elements = F.size(F.variant_get("value", "$", "array<variant>"))
    return scanned.select(
        "path",
        "is_json",
        "json_type",
        F.when(~F.col("is_json"), F.lit(0))
        .when(F.col("json_type") == "array", elements)
        .otherwise(F.lit(1)).cast("bigint").alias("record_count"),
    )


def _record_array(scanned: DataFrame) -> Column:
    """Records of a file: array elements, or the value itself; one NULL slot for non-JSON."""
    return (
        F.when(~F.col("is_json"), F.array(F.lit(None).cast("variant")))
        .when(F.col("json_type") == "array", F.variant_get("value", "$", "array<variant>"))
        .otherwise(F.array(F.col("value")))
    )


def split_records(scanned: DataFrame) -> DataFrame:
    """One row per record of each JSON file: path, record_number (from 1), doc."""
    exploded = scanned.where("is_json").select(
        "path", "modified_ts", "content_key", F.posexplode(_record_array(scanned)).alias("pos", "doc"),
    )
    return exploded.select(
        "path", "modified_ts", "content_key",
        (F.col("pos") + 1).cast("bigint").alias("record_number"), "doc",
    )


def _record_parts(source: Column, at: str) -> Column:
    """The three parts of the record at a path of a variant, and whether it is an object at all."""
    return F.struct(
        # Casting to a one-field struct tests for an object without copying it.
        F.try_variant_get(source, at, _OBJECT_PROBE).isNotNull().alias("is_object"),
        F.try_variant_get(source, f"{at}.meta", "variant").alias("meta"),
        F.try_variant_get(source, f"{at}.info", "variant").alias("info"),
        F.try_variant_get(source, f"{at}.innings", "array<variant>").alias("innings"),
    )


def classify_records(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every record of every file with its three parts and a reject reason.

    A non-JSON file yields one row with a NULL record number. ``reason`` is NULL
    for loadable records: objects with an object ``meta``, an object ``info``
    and an array ``innings``. Each record keeps the columns of its file that ``carry`` names.
    """
    scanned = scan_files(files, carry)
    several = F.transform(F.variant_get("parsed", "$[0]", "array<variant>"), lambda doc: _record_parts(doc, "$"))
    # Parts that are made before the generator are made once; after it, once more for each filter.
    records = F.when(F.col("is_json") & (F.col("json_type") == "array"), several).otherwise(
        F.array(_record_parts(F.when(F.col("is_json"), F.col("parsed")), "$[0]")))
    rows = scanned.select("path", "modified_ts", "content_key", "is_json", *carry, F.posexplode(records).alias("pos", "record")).select(
        "path", "modified_ts", "content_key", "is_json", *carry,
        F.when(F.col("is_json"), F.col("pos") + 1).cast("bigint").alias("record_number"), "record.*",
    )
    reason = (
        F.when(~F.col("is_json"), F.lit(REASON_NOT_JSON))
        .when(~F.col("is_object"), F.lit(REASON_NOT_OBJECT))
        .when(F.try_variant_get("meta", "$", _OBJECT_PROBE).isNull(), F.lit(REASON_NO_META))
        .when(F.try_variant_get("info", "$", _OBJECT_PROBE).isNull(), F.lit(REASON_NO_INFO))
        .when(F.col("innings").isNull(), F.lit(REASON_NO_INNINGS))
    )
    return rows.select(
        "path", "modified_ts", "content_key", "record_number", "meta", "info", "innings", reason.alias("reason"), *carry,
    )


def lineage_columns() -> list[Column]:
    """File name, record number, content key and modification time of a record."""
    return [
        F.col("path").alias("stg_file_name"),
        F.col("record_number").alias("stg_file_row_number"),
        F.col("content_key").alias("stg_file_hashkey"),
        F.col("modified_ts").alias("stg_modified_ts"),
    ]


def loaded_records(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The raw table's rows: meta, info, innings and lineage of every loadable record, and the file columns to ``carry``."""
    return classify_records(files, carry).where(F.col("reason").isNull()).select("meta", "info", "innings", *lineage_columns(), *carry)


def record_cities(files: DataFrame) -> DataFrame:
    """The city of every loadable record as its file spells it, and with the null tokens applied."""
    spelt = files.withColumn("spelt", written_numbers(F.col("content").cast("string"), "info", "city"))
    number = F.get("spelt", (F.col("stg_file_row_number") - 1).cast("int"))
    source = F.coalesce(number, F.variant_get("info", "$.city", "string"))
    return loaded_records(spelt, ("spelt",)).select(
        "stg_file_name", "stg_file_row_number", source.alias("city_source"), null_if_tokens(source).alias("city"))


def load_rejects(files: DataFrame) -> DataFrame:
    """What a load skips: path, record_number (NULL for a file), reason."""
    return classify_records(files).where(F.col("reason").isNotNull()).select("path", "record_number", "reason")


def load_rows(files: DataFrame) -> DataFrame:
    """Raw rows and rejects from one parse, told apart by the name in ``table``; each leaves the other's columns NULL."""
    good = F.col("reason").isNull()
    raw = [F.col("meta").alias("meta"), F.col("info").alias("info"), F.col("innings").alias("innings"), *lineage_columns()]
    return classify_records(files).select(
        F.when(good, F.lit(RAW_TABLE)).otherwise(F.lit(REJECT_TABLE)).alias("table"),
        *[F.when(good, column).alias(name) for column, name in zip(raw, RAW_SCHEMA.names, strict=True)],
        *[F.when(~good, F.col(name)).alias(name) for name in REJECT_SCHEMA.names])


def unloaded_files(files: DataFrame, history: DataFrame) -> DataFrame:
    """Files whose (path, content key) pair has no row in the load history."""
    keyed = files.select("path", F.md5("content").alias("content_key"), "modified_ts")
    loaded = history.select(F.col("file_name").alias("path"), "content_key")
    return keyed.join(loaded, ["path", "content_key"], "left_anti")


def single_file_preview(stage: DataFrame, path: str | Column) -> DataFrame:
    """Parts and lineage of the records of one staged file, queried in place."""
    target = path if isinstance(path, Column) else F.lit(path)
    one = stage.where(F.col("path") == target)
    scanned = scan_files(one)
    records = split_records(scanned)
    parts = F.try_variant_get("doc", "$", _PARTS)
    return records.select(
        parts["meta"].alias("meta"),
        parts["info"].alias("info"),
        F.try_variant_get(parts["innings"], "$", "array<variant>").alias("innings"),
        F.col("path").alias("file_name"),
        F.col("record_number").alias("file_row_number"),
        F.col("content_key").alias("file_content_key"),
        "modified_ts",
    )


def default_preview_path(stage: DataFrame) -> Column:
    """The smallest staged path ending in ``.json``, as a scalar subquery."""
    return stage.where(F.col("path").endswith(".json")).agg(F.min("path")).scalar()
