"""The warehouse model as lazily composed DataFrames, from the stage to both facts.

``Model`` wires the builders together for one warehouse folder. Nothing runs
until a DataFrame is acted on; each attribute is a plan that Catalyst prunes
to the columns a query uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans import curated, dimensions, facts
from scorebook.schemas import LINEAGE, RAW_SCHEMA
from scorebook.session import new_run_folder
from scorebook.sources import stage as stage_source
from scorebook.sources import warehouse


class Model:
    """Raw, curated, dimension and fact plans of the warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = stage_source.MATCH_PREFIX,
                 reuse_raw: bool = False, reuse_deliveries: bool = False):
        self.spark = spark
        self.root = root
        self.prefix = prefix
        self.reuse_raw = reuse_raw
        self.reuse_deliveries = reuse_deliveries

    def _kept(self, rows: DataFrame, label: str) -> DataFrame:
        """With ``reuse_raw``, rows that several branches read, written once.

        Each branch then starts from a small table of known size instead of repeating
        all steps before it, and Spark broadcasts it only while it is small.
        """
        return self.written(rows, label) if self.reuse_raw else rows

    def written(self, rows: DataFrame, label: str) -> DataFrame:
        """The rows, written once and read back."""
        folder = new_run_folder(self.spark, label)
        rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    @cached_property
    def stage(self) -> DataFrame:
        return warehouse.read_stage(self.spark, self.root)

    @cached_property
    def files(self) -> DataFrame:
        """Stage files under the match prefix."""
        return stage_source.match_files(self.stage, self.prefix)

    @cached_property
    def raw(self) -> DataFrame:
        """Loaded records. With ``reuse_raw`` the files are parsed once into a raw table
        of its own, for jobs that read it along many branches; each branch then
        scans only the parts of the documents that it needs."""
        raw = stage_source.loaded_records(self.files)
        return self._kept(raw.select(*RAW_SCHEMA.names), "raw-records")

    # Curated tables over every loaded document.
    @cached_property
    def matches(self) -> DataFrame:
        return self._kept(curated.match_detail(self.raw), "matches")

    @cached_property
    def players(self) -> DataFrame:
        return self._kept(curated.players(self.raw), "players")

    @cached_property
    def deliveries(self) -> DataFrame:
        if self.reuse_deliveries:
            return self.positions.select(*curated.deliveries(self.raw).columns)
        return curated.deliveries(self.raw)

    @cached_property
    def positions(self) -> DataFrame:
        """With ``reuse_deliveries`` they are flattened once, for jobs that read them several times."""
        positions = curated.deliveries(self.raw, with_positions=True)
        return self.written(positions, "deliveries") if self.reuse_deliveries else positions

    @cached_property
    def scores(self) -> DataFrame:
        """Positions for sums that need no player's name."""
        return self.positions if self.reuse_deliveries else curated.deliveries(self.raw, with_positions=True, names=False)

    @cached_property
    def every_position(self) -> DataFrame:
        """Positions of all documents, with a row for those without deliveries."""
        return curated.deliveries(self.raw, with_positions=True, every_document=True)

    # Canonical documents: one per match number.
    @cached_property
    def canonical(self) -> DataFrame:
        return curated.pick_canonical(self.matches.select("match_type_number", *LINEAGE))

    @cached_property
    def canonical_matches(self) -> DataFrame:
        return curated.canonical_rows(self.matches)

    @cached_property
    def canonical_players(self) -> DataFrame:
        return curated.canonical_only(self.players, self.canonical)

    @cached_property
    def canonical_deliveries(self) -> DataFrame:
        return curated.canonical_only(self.deliveries, self.canonical)

    @cached_property
    def canonical_positions(self) -> DataFrame:
        return curated.canonical_only(self.positions, self.canonical)

    # Dimensions.
    @cached_property
    def venue_dim(self) -> DataFrame:
        return self._kept(dimensions.venue_dim(self.matches), "venue-dim")

    @cached_property
    def team_dim(self) -> DataFrame:
        return self._kept(dimensions.team_dim(self.players), "team-dim")

    @cached_property
    def player_dim(self) -> DataFrame:
        return self._kept(dimensions.player_dim(self.players, self.team_dim), "player-dim")

    @cached_property
    def match_type_dim(self) -> DataFrame:
        return self._kept(dimensions.match_type_dim(self.matches), "match-type-dim")

    @cached_property
    def date_spine(self) -> DataFrame:
        return dimensions.date_spine(self.matches)

    @cached_property
    def date_dim(self) -> DataFrame:
        return self._kept(dimensions.date_dim(self.date_spine), "date-dim")

    # Facts. Deliveries are summed per document first; joining the sums to canonical
    # matches leaves out those of other documents.
    @cached_property
    def match_fact(self) -> DataFrame:
        return self._kept(facts.match_fact(self.canonical_matches, self.scores, self.team_dim, self.venue_dim,
                                           self.match_type_dim, self.date_dim), "match-fact")

    @cached_property
    def match_fact_corrected(self) -> DataFrame:
        return self._kept(facts.match_fact_corrected(self.canonical_matches, self.scores, self.team_dim,
                                                     self.venue_dim, self.match_type_dim, self.date_dim), "match-fact-corrected")

    @cached_property
    def delivery_fact(self) -> DataFrame:
        return facts.delivery_fact(self.canonical_deliveries, self.match_fact, self.team_dim, self.player_dim)

    @cached_property
    def delivery_fact_corrected(self) -> DataFrame:
        return facts.delivery_fact_corrected(self.positions, self.canonical_matches,
                                             self.match_fact_corrected, self.team_dim, self.player_dim)
