"""The lazily evaluated pipeline from source tables to the funnel."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from bidtrail.operators import (
    attribution,
    extract,
    funnel,
    matching,
    outcomes,
    prepare,
    tiers,
    uplift,
)
from bidtrail.plans import tables
from bidtrail.session import run_concurrently
from bidtrail.settings import PILOT, Settings
from bidtrail.sources.parquet import Source, get_source_tables
from bidtrail.sources.scratch import materialize
from bidtrail.sources.warehouse import Table, Warehouse

LOT_RESULT_TABLES = (
    "auctions",
    "inventory",
    "categories",
    "won_lots",
    "winner_refs",
    "bid_audit",
)
LEDGER_BID_TABLES = ("auctions", "inventory", "entered_bids")


class Step(cached_property):
    """A pipeline step whose result is read from its stored table if available, or computed on first access."""

    def __init__(
        self,
        derive: Callable[[Study], DataFrame],
        table: Table | None,
        shared: bool,
        ranged: bool,
    ) -> None:
        super().__init__(self._resolve)
        self.derive = derive
        self.table = table
        self.shared = shared
        self.ranged = ranged
        self.__doc__ = table.description if table else derive.__doc__

    def _resolve(self, study: Study) -> DataFrame:
        if study.is_stored(self):
            return study.warehouse.read(self.table)
        df = self.derive(study).drop(*study.omitted.get(self, ()))
        return materialize(df, self.attrname) if self.shared else df


def step(
    table: Table | None = None, *, shared: bool = False, ranged: bool = False
) -> Callable[..., Step]:
    """Declare a pipeline step and its output table.

    ``shared`` output is materialized for reuse downstream. ``ranged`` output is already range-partitioned by lot.
    """
    return partial(Step, table=table, shared=shared, ranged=ranged)


class Study:
    """The attribution pipeline for one auction house. Each step's result is an attribute, such as ``study.outcomes``.

    Args:
        spark: The Spark session.
        source: The directory of Parquet source tables, or a mapping of table names to DataFrames.
        destination: The output directory. Existing tables built with the same settings are reused as input to
            downstream steps. If not set, stored tables last only for the lifetime of the Spark application.
        settings: The house, period and business constants.
        omitted: Unused columns to prune, keyed by step. They are dropped when it is computed as an intermediate result.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        destination: str | None = None,
        settings: Settings = PILOT,
        omitted: Mapping[Step, Sequence[str]] | None = None,
    ) -> None:
        self.spark = spark
        self.sources = get_source_tables(spark, source)
        self.warehouse = Warehouse(spark, destination)
        self.settings = settings
        self.omitted = omitted or {}

    def store(
        self, target_step: Step, df: DataFrame | None = None, **notes: Any
    ) -> DataFrame:
        """Overwrite a step's table with ``df`` or its recomputed result, and use that table for downstream steps."""
        table = replace(
            target_step.table, arrives_in_ranges=target_step.ranged and df is None
        )
        df = target_step.derive(self) if df is None else df
        if target_step is Study.registrations:
            # A sorted write samples its input first, so materialize to avoid a second full scan of the event log.
            df = materialize(df, "registrations")
        stored_df = self.warehouse.replace(
            table, df, settings=self._fingerprint(target_step), **notes
        )
        # Steps are declared in dependency order, so only cached results declared after this one need invalidating.
        attr_names = list(vars(Study))
        for name in attr_names[attr_names.index(target_step.attrname) + 1 :]:
            vars(self).pop(name, None)
        setattr(self, target_step.attrname, stored_df)
        return stored_df

    def is_stored(self, target_step: Step, **notes: Any) -> bool:
        """Return whether the step has a committed table matching the current settings and the metadata in ``notes``."""
        if target_step.table is None:
            return False
        expected_metadata = {"settings": self._fingerprint(target_step), **notes}
        return (
            expected_metadata.items() <= self.warehouse.notes(target_step.table).items()
        )

    def _fingerprint(self, target_step: Step) -> str:
        return (
            repr(self.settings)
            if target_step is Study.funnel
            else self.settings.fingerprint
        )

    @step(tables.HOUSES)
    def houses(self) -> DataFrame:
        return self.sources["houses"]

    @cached_property
    def house_id(self) -> int | None:
        """The catalogue id of the configured auction house."""
        return extract.get_house_id(self.houses, self.settings)

    @step(tables.CLICKS)
    def clicks(self) -> DataFrame:
        return extract.extract_clicks(self.sources["click_log"], self.settings)

    @step(tables.REGISTRATIONS)
    def registrations(self) -> DataFrame:
        return extract.extract_registrations(self.sources["event_log"], self.settings)

    @step(tables.TRACKED_BIDS)
    def tracked_bids(self) -> DataFrame:
        return extract.extract_tracked_bids(self.sources["event_log"], self.settings)

    @step(tables.LISTING_EXTRACTS)
    def listing_extracts(self) -> DataFrame:
        catalogue_dfs = [
            self.sources[name]
            for name in ("listings_archive", "listings_live", "categories")
        ]
        return extract.extract_listings(*catalogue_dfs, self.house_id, self.settings)

    @step(tables.LOT_RESULTS)
    def lot_results(self) -> DataFrame:
        return extract.extract_lot_results(
            *[self.sources[name] for name in LOT_RESULT_TABLES], self.settings
        )

    @step(tables.LEDGER_BIDS, shared=True)
    def ledger_bids(self) -> DataFrame:
        return extract.extract_ledger_bids(
            *[self.sources[name] for name in LEDGER_BID_TABLES], self.settings
        )

    @step(tables.LISTINGS)
    def listings(self) -> DataFrame:
        return prepare.merge_listings(self.listing_extracts)

    @step(tables.CLEAN_BIDS, shared=True, ranged=True)
    def clean_bids(self) -> DataFrame:
        bids_df, listings_df = run_concurrently(
            self.spark, lambda: self.tracked_bids, lambda: self.listings
        )
        return prepare.clean_bids(bids_df, listings_df, self.houses)

    @step(tables.LOTS, shared=True)
    def lots(self) -> DataFrame:
        return prepare.normalize_amounts(self.lot_results)

    @step(tables.LOT_BIDS, shared=True, ranged=True)
    def lot_bids(self) -> DataFrame:
        return prepare.attach_bids(
            *run_concurrently(self.spark, lambda: self.lots, lambda: self.clean_bids)
        )

    @step()
    def linked_bids(self) -> DataFrame:
        """All rows of ``lot_bids``, joined to the matching ledger bid where one exists."""
        bid_dfs = run_concurrently(
            self.spark, lambda: self.lot_bids, lambda: self.ledger_bids
        )
        return matching.match_bids(*bid_dfs, self.settings)

    @step(shared=True)
    def matched_bids(self) -> DataFrame:
        """The ledger match details for each tracked bid."""
        return matching.filter_tracked_bids(self.linked_bids).select(
            matching.MATCH_COLUMNS
        )

    @step(shared=True)
    def filled_bids(self) -> DataFrame:
        """Linked bids, with a placeholder bid for each untracked sale."""
        return matching.fill_untracked_sales(
            self.linked_bids, self.house_id, self.settings
        )

    @step()
    def user_sources(self) -> DataFrame:
        """Each bidder's traffic source, inferred by majority vote."""
        return attribution.infer_user_source(self.filled_bids, self.settings)

    @step(tables.ATTRIBUTED_BIDS, shared=True, ranged=True)
    def attributed_bids(self) -> DataFrame:
        return attribution.attribute_bids(
            self.filled_bids, self.user_sources, self.settings
        )

    @step()
    def flagged_bids(self) -> DataFrame:
        """Bids on sold lots, flagged as winning or losing."""
        return outcomes.flag_winners(self.attributed_bids)

    @step()
    def cleaned_outcomes(self) -> DataFrame:
        """Flagged bids with duplicate wins and invalid losing bids removed."""
        return outcomes.clean_outcomes(self.flagged_bids)

    @step(tables.OUTCOMES, ranged=True)
    def outcomes(self) -> DataFrame:
        return outcomes.add_commissions(
            outcomes.resolve_outcomes(self.attributed_bids), self.settings
        )

    @step()
    def outcome_facts(self) -> DataFrame:
        """Outcomes projected to the columns used in analyses, for consumers that read them more than once."""
        facts_df = self.outcomes.selectExpr(outcomes.FACT_COLUMNS)
        return (
            facts_df
            if self.is_stored(Study.outcomes)
            else materialize(facts_df, "outcomes")
        )

    @step(tables.TIERS)
    def tiers(self) -> DataFrame:
        return tiers.price_tiers(self.attributed_bids, self.settings)

    @step(tables.TIERED_BIDS)
    def tiered_bids(self) -> DataFrame:
        return tiers.tiered_bids(self.attributed_bids, self.tiers)

    @step(tables.TIERED_OUTCOMES)
    def tiered_outcomes(self) -> DataFrame:
        return tiers.tiered_outcomes(self.outcomes, self.tiers)

    @step(tables.UPLIFT)
    def uplift(self) -> DataFrame:
        return uplift.price_uplift(self.outcome_facts, self.tiers, self.settings)

    @step(tables.FUNNEL)
    def funnel(self) -> DataFrame:
        return funnel.source_funnel(self.wide_funnel(), self.settings)

    def wide_funnel(self, *, monthly: bool = False) -> DataFrame:
        """Return the sixteen funnel metrics in wide format, aggregated over the report months or per month."""
        input_dfs = (
            self.clicks,
            self.registrations,
            self.attributed_bids,
            self.outcome_facts,
            self.uplift,
        )
        return funnel.build_wide_funnel(*input_dfs, self.settings, monthly=monthly)
