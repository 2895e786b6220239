"""The incremental refresh: one re-runnable job from newly staged files to both facts.

Steps, in order:

1. ``raw``: a stream loads new stage files; each micro-batch is one commit of raw
   rows, rejects and load history entries.
2. ``curated``: three consumers append curated match, player and delivery rows for
   the raw rows that each hasn't read yet. Required columns are checked first; a
   violation leaves the consumer where it was.
3. ``teams``: extend the team dimension with unseen sides.
4. ``dimensions``: extend the player (after teams), venue, match type and date
   dimensions.
5. ``match_fact``: append fact rows for matches not seen before. A match that names
   a side without an id waits until the side has one.
6. ``delivery_fact``: append delivery rows for the new fact rows.

Every load has a version, and so does every step's commit: that of the newest load it
covers. A step reads only what was committed after its own last version, and old
rows only by key. A run stopped anywhere is completed by the next, and a run without
new files appends nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scorebook.plans import bulk_load, curated, dimensions, facts
from scorebook.plans.full_build import bounds_check, not_null_check
from scorebook.schemas import (
    DATE_DIM_COLUMNS, DATE_DIM_LENGTHS, DELIVERY_FACT_COLUMNS, DELIVERY_FACT_LENGTHS, DOC_KEY, LOAD_HISTORY_SCHEMA, MATCH_FACT_COLUMNS,
    MATCH_FACT_DIGITS, RAW_SCHEMA, REJECT_SCHEMA,
)
from scorebook.sources import stage as stage_source
from scorebook.sources import tables, warehouse

STEPS = ("raw", "curated", "teams", "dimensions", "match_fact", "delivery_fact")

#: The schedule of the continuous refresh.
INTERVAL = "3 minutes"

APPENDED_TABLES = (
    "match_raw_table", "match_detail_clean", "player_clean_tbl", "delivery_clean_tbl", "team_dim", "venue_dim",
    "player_dim", "match_type_dim", "date_dim", "match_fact", "delivery_fact",
)

#: Tables that are committed together share a folder; every other table has its own.
_FOLDERS = {
    "match_raw_table": "loads", "load_rejects": "loads", "load_history": "loads", "player_dim": "dimensions", "venue_dim": "dimensions",
    "match_type_dim": "dimensions", "date_dim": "dimensions", "match_dates": "dimensions", "match_documents": "match_fact",
    "waiting_matches": "match_fact", "waiting_deliveries": "delivery_fact",
}
_CONSUMERS = {"match_detail_clean": curated.match_detail, "player_clean_tbl": curated.players, "delivery_clean_tbl": curated.deliveries}
_SIDES = ("first_team", "second_team", "toss_winner", "winner")
_FACT_TEXTS = {"toss_decision", "match_result", *DELIVERY_FACT_LENGTHS}


def _fact_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType() if c in _FACT_TEXTS else T.LongType()) for c in columns])


class IncrementalRefresh:
    """Refresh state kept under ``state_folder``.

    ``warehouse_root`` holds the load history and the key tables of an earlier build;
    without it the warehouse starts empty. ``stage`` is a stream of stage rows, such as
    that of a folder; by default it is the stage table of the warehouse, where new
    Parquet files are new arrivals.
    """

    def __init__(self, spark: SparkSession, warehouse_root: str | None, state_folder: str, stage: DataFrame | None = None):
        self.spark = spark
        self.root = warehouse_root
        self.folder = state_folder.rstrip("/")
        self.stage = stage

    def commits(self, table: str) -> str:
        """The folder that holds a table's commits."""
        return f"{self.folder}/tables/{_FOLDERS.get(table, table)}"

    @cached_property
    def schemas(self) -> dict[str, T.StructType]:
        """Schemas of the tables this job writes."""
        raw = self.spark.createDataFrame([], RAW_SCHEMA)
        curated_schemas = {name: build(raw).schema for name, build in _CONSUMERS.items()}
        of = lambda columns: self.spark.createDataFrame([], columns).schema
        documents = T.StructType([*curated_schemas["match_detail_clean"].fields, T.StructField("version", T.LongType())])
        return curated_schemas | {
            "match_raw_table": RAW_SCHEMA, "load_rejects": REJECT_SCHEMA,
            "load_history": LOAD_HISTORY_SCHEMA, "team_dim": of("team_id long, team_name string"),
            "venue_dim": of("venue_id long, venue_name string, city string"), "player_dim": of("player_id long, team_id long, player_name string"),
            "match_type_dim": of("match_type_id long, match_type string"), "match_dates": of("event_date date"),
            "date_dim": dimensions.with_calendar(self.spark.createDataFrame([], "date_id long, full_dt date")).schema,
            "match_fact": _fact_schema(MATCH_FACT_COLUMNS), "delivery_fact": _fact_schema(DELIVERY_FACT_COLUMNS),
            "match_documents": documents, "waiting_matches": documents, "waiting_deliveries": documents,
        }

    def read(self, name: str, only: list[int] | None = None) -> DataFrame:
        """Current content of a table this job maintains, or what some of its versions added."""
        return tables.read_commits(self.spark, self.commits(name), name, self.schemas[name], only)

    def versions(self, name: str) -> list[int]:
        return tables.versions(self.spark, self.commits(name))

    def _last(self, name: str) -> int:
        return max(self.versions(name), default=0)

    def _write(self, rows: DataFrame, staging: str, name: str, check=None) -> DataFrame:
        return tables.write_part(rows.select(*self.schemas[name].names), staging, name, check)

    def seed_dimensions(self) -> None:
        """Version 0 of the dimensions: the key tables that an earlier build left behind."""
        keys = {"team_dim": warehouse.TEAM_KEYS, "player_dim": warehouse.PLAYER_KEYS, "venue_dim": warehouse.VENUE_KEYS,
                "match_type_dim": warehouse.MATCH_TYPE_KEYS, "date_dim": warehouse.DATE_KEYS}
        for together in (["team_dim"], ["player_dim", "venue_dim", "match_type_dim", "date_dim"]):
            if self.root is None or self.versions(together[0]):
                continue
            with tables.commit(self.spark, self.commits(together[0]), 0) as staging:
                for dim in together:
                    rows = warehouse.read_table(self.spark, self.root, keys[dim])
                    self._write(dimensions.with_calendar(rows) if dim == "date_dim" else rows, staging, dim)

    # Step 1: raw.
    def load_history(self) -> DataFrame:
        """The prior load history and what this job has loaded; a bulk load given it takes no file again."""
        own = self.read("load_history")
        return own if self.root is None else warehouse.read_load_history(self.spark, self.root).unionByName(own)

    def _start(self, follow: bool, **trigger) -> StreamingQuery:
        files = warehouse.stage_stream(self.spark, self.root) if self.stage is None else self.stage

        def load(arrived: DataFrame, batch: int) -> None:
            # A batch that is repeated after a stop has the same files and number.
            if batch + 1 not in self.versions("load_history"):
                bulk_load.load(stage_source.match_files(arrived), self.load_history(), self.commits("load_history"), batch + 1)
            if follow:
                self._follow(None)
        return files.writeStream.foreachBatch(load).option("checkpointLocation", f"{self.folder}/checkpoint").trigger(**trigger).start()

    # Step 2: curated consumers.
    def follow_loads(self, consumer: str, build: Callable[[DataFrame], DataFrame], check=None) -> None:
        """Append to the consumer's table what ``build`` makes of the raw rows that it hasn't read yet."""
        new = [v for v in self.versions("match_raw_table") if v > self._last(consumer)]
        if new:
            with tables.commit(self.spark, self.commits(consumer), new[-1]) as staging:
                tables.write_part(build(self.read("match_raw_table", new)), staging, consumer, check)

    def step_curated(self) -> None:
        for table, build in _CONSUMERS.items():
            self.follow_loads(table, build, not_null_check(table))

    def _new(self, table: str, step: str) -> DataFrame:
        """Rows added to a table since the last commit of a step."""
        return self.read(table, [v for v in self.versions(table) if v > self._last(step)])

    # Steps 3 and 4: dimensions.
    def step_teams(self, staging: str) -> None:
        self._write(dimensions.extend_team_dim(self.read("team_dim"), self._new("player_clean_tbl", "team_dim")), staging, "team_dim")

    def step_dimensions(self, staging: str) -> None:
        players, matches = self._new("player_clean_tbl", "player_dim"), self._new("match_detail_clean", "player_dim")
        self._write(dimensions.extend_player_dim(self.read("player_dim"), players, self.read("team_dim")), staging, "player_dim")
        self._write(dimensions.extend_venue_dim(self.read("venue_dim"), matches), staging, "venue_dim")
        self._write(dimensions.extend_match_type_dim(self.read("match_type_dim"), matches), staging, "match_type_dim")
        # The first and last match date so far, as the dimension has no gap between them.
        dates = matches.select("event_date").unionByName(self.read("match_dates", self.versions("match_dates")[-1:]))
        ends = dates.agg(F.array(F.min("event_date"), F.max("event_date")).alias("ends")).select(F.explode("ends").alias("event_date"))
        ends = self._write(ends, staging, "match_dates")
        self._write(dimensions.extend_date_dim(self.read("date_dim").select("date_id", "full_dt"), ends).select(*DATE_DIM_COLUMNS), staging, "date_dim",
                    bounds_check("date_dim", lengths=DATE_DIM_LENGTHS))

    # Steps 5 and 6: facts.
    def _deliveries_of(self, documents: DataFrame, step: str) -> DataFrame:
        """Curated deliveries of some documents, from the versions that hold them alone."""
        held = {r.version for r in documents.select("version").distinct().collect()}  # a row for each refresh that left matches waiting
        ends = sorted({*self.versions(step), self._last("delivery_clean_tbl")})
        since = {end: start for start, end in zip([0, *ends], ends, strict=False)}
        wanted = [v for v in self.versions("delivery_clean_tbl") if any(since.get(h, 0) < v <= h for h in held)]
        return self.read("delivery_clean_tbl", wanted).join(documents.select(*DOC_KEY), DOC_KEY, "left_semi")

    def step_match_fact(self, staging: str) -> None:
        """Fact rows of matches whose first document is new, and of those that waited for a side's id."""
        now, last = self._last("match_detail_clean"), self._last("match_fact")
        known = self.read("match_detail_clean", [v for v in self.versions("match_detail_clean") if v <= last]).select("match_type_number")
        fresh = curated.canonical_rows(self._new("match_detail_clean", "match_fact")).join(known, "match_type_number", "left_anti")
        waited = self.read("waiting_matches", self.versions("match_fact")[-1:])
        usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ("event_date", "match_type", "venue", "city", *_SIDES)], F.col("winner") != "NA")
        candidates = fresh.where(usable).withColumn("version", F.lit(now).cast("long")).unionByName(waited)
        sides = candidates.select(*DOC_KEY, F.explode(F.array(*_SIDES)).alias("team_name"))
        nameless = sides.join(self.read("team_dim"), "team_name", "left_anti").select(*DOC_KEY).distinct()
        self._write(candidates.join(nameless, DOC_KEY, "left_semi"), staging, "waiting_matches")
        ready = self._write(candidates.join(nameless, DOC_KEY, "left_anti"), staging, "match_documents")
        rows = facts.match_fact(ready, self._deliveries_of(ready, "match_fact"), self.read("team_dim"), self.read("venue_dim"),
                                self.read("match_type_dim"), self.read("date_dim"))
        self._write(rows, staging, "match_fact", bounds_check("match_fact", digits=MATCH_FACT_DIGITS))

    def step_delivery_fact(self, staging: str) -> None:
        """Delivery rows of new fact rows, and of those that had none since no player was known."""
        documents = self._new("match_documents", "delivery_fact").unionByName(self.read("waiting_deliveries", self.versions("delivery_fact")[-1:]))
        rows = facts.delivery_fact(self._deliveries_of(documents, "match_fact"), self.read("match_fact"), self.read("team_dim"), self.read("player_dim"))
        written = self._write(rows, staging, "delivery_fact", bounds_check("delivery_fact", lengths=DELIVERY_FACT_LENGTHS))
        done = written.select(F.col("match_id").alias("match_type_number")).distinct()
        self._write(documents.join(done, "match_type_number", "left_anti"), staging, "waiting_deliveries")

    def _follow(self, through: str | None) -> None:
        """Bring all steps after the load up to its version."""
        if through == "raw":
            return
        self.step_curated()
        for step, table in (("teams", "team_dim"), ("dimensions", "player_dim"), ("match_fact", "match_fact"), ("delivery_fact", "delivery_fact")):
            if through == "curated":
                return
            now = self._last("match_detail_clean")
            if now > self._last(table):
                with tables.commit(self.spark, self.commits(table), now) as staging:
                    getattr(self, f"step_{step}")(staging)
            if step == through:
                return

    def run(self, through: str | None = None) -> DataFrame:
        """Take in what has arrived, up to and including step ``through``; rows appended per table."""
        self.seed_dimensions()
        before = {table: self.versions(table) for table in APPENDED_TABLES}
        query = self._start(follow=False, availableNow=True)
        query.awaitTermination()
        self._follow(through)
        added = {table: [v for v in self.versions(table) if v not in before[table]] for table in APPENDED_TABLES}
        return self._report({table: self.read(table, new).count() for table, new in added.items()}, "rows_appended")

    def start(self, interval: str = INTERVAL) -> StreamingQuery:
        """Keep every table current: all steps run after each load, on a schedule, until the query is stopped."""
        self.seed_dimensions()
        return self._start(follow=True, processingTime=interval)

    def _report(self, counts: dict[str, int], label: str) -> DataFrame:
        return self.spark.createDataFrame([(t, counts[t]) for t in APPENDED_TABLES], f"table_name string, {label} bigint")

    def counts(self) -> dict[str, int]:
        return {name: self.read(name).count() for name in APPENDED_TABLES}

    def table_counts(self) -> DataFrame:
        return self._report(self.counts(), "row_count")

    def named_matches(self) -> DataFrame:
        """The match fact with names in place of ids, and the file that each match was read from."""
        named = facts.match_fact_named(self.read("match_fact"), self.read("team_dim"), self.read("venue_dim"), self.read("match_type_dim"), self.read("date_dim"))
        return named.join(self.read("match_documents").select(F.col("match_type_number").alias("match_id"), "stg_file_name"), "match_id")
