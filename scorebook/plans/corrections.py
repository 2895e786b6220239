"""Late corrections: curated tables and corrected facts that show each match once, in its latest version."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans import curated, dimensions
from scorebook.plans.full_build import bounds_check
from scorebook.plans.model import Model
from scorebook.schemas import DELIVERY_FACT_LENGTHS, LINEAGE, MATCH_FACT_DIGITS
from scorebook.sources import tables, warehouse


class CurrentModel(Model):
    """The warehouse by the latest version of each match, with the dimension ids of the build before."""

    @cached_property
    def canonical_matches(self) -> DataFrame:
        return self._kept(curated.current_rows(self.matches), "current-matches")

    @cached_property
    def canonical(self) -> DataFrame:
        return self.canonical_matches.select("match_type_number", *LINEAGE)

    def _keys(self, name: str) -> DataFrame:
        return warehouse.read_table(self.spark, self.root, name)

    @cached_property
    def team_dim(self) -> DataFrame:
        known = self._keys(warehouse.TEAM_KEYS)
        return self._kept(dimensions.extended(known, dimensions.extend_team_dim(known, self.players)), "team-dim")

    @cached_property
    def player_dim(self) -> DataFrame:
        known = self._keys(warehouse.PLAYER_KEYS)
        return self._kept(dimensions.extended(known, dimensions.extend_player_dim(known, self.players, self.team_dim)), "player-dim")

    @cached_property
    def venue_dim(self) -> DataFrame:
        known = self._keys(warehouse.VENUE_KEYS)
        return self._kept(dimensions.extended(known, dimensions.extend_venue_dim(known, self.matches)), "venue-dim")

    @cached_property
    def match_type_dim(self) -> DataFrame:
        known = self._keys(warehouse.MATCH_TYPE_KEYS)
        return self._kept(dimensions.extended(known, dimensions.extend_match_type_dim(known, self.matches)), "match-type-dim")

    @cached_property
    def date_dim(self) -> DataFrame:
        known = self._keys(warehouse.DATE_KEYS).select("date_id", "full_dt")
        return self._kept(dimensions.extended(dimensions.with_calendar(known), dimensions.extend_date_dim(known, self.matches)), "date-dim")


def apply_late_corrections(spark: SparkSession, warehouse_root: str, out: str) -> DataFrame:
    """Write the three curated tables and both corrected facts under ``out``; the curated match rows.

    Every table replaces the one that is there, once its rows passed their checks.
    Rows of matches without a correction come out as before, and so does
    everything if no file has arrived.
    """
    m = CurrentModel(spark, warehouse_root, reuse_raw=True, reuse_deliveries=True)
    tables.write_checked(m.canonical_matches, f"{out}/match_detail_clean")
    tables.write_checked(m.canonical_players, f"{out}/player_clean_tbl")
    tables.write_checked(m.canonical_deliveries, f"{out}/delivery_clean_tbl")
    tables.write_checked(m.match_fact_corrected, f"{out}/match_fact_corrected", bounds_check("match_fact", digits=MATCH_FACT_DIGITS))
    tables.write_checked(m.delivery_fact_corrected, f"{out}/delivery_fact_corrected", bounds_check("delivery_fact", lengths=DELIVERY_FACT_LENGTHS))
    return tables.read_table(spark, f"{out}/match_detail_clean")
