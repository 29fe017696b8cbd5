"""Warehouse storage layout and atomic publishing.

Each full load is written to a new numbered folder and, once validated, is published by creating an
empty marker file. Readers therefore see either the old release or the new one, never a partial
load, and a failed load leaves the published release unchanged.
"""

from collections.abc import Collection, Iterable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waitscope.analyses.stored_views import register_in_catalog
from waitscope.analyses.views import register_views, view_definitions
from waitscope.folders import create_marker_file, list_entry_numbers
from waitscope.settings import DEFAULTS, Settings
from waitscope.sources.fact_table import read_fact


@dataclass(frozen=True)
class Load:
    """Storage paths for one full load and its subsequent changes."""

    number: int
    root: str

    @property
    def fact(self) -> str:
        """Path to the fact table."""
        return f"{self.root}/fact"

    @property
    def export(self) -> str:
        """Path to the CSV export of the cleaned rows as originally loaded."""
        return f"{self.root}/export"

    @property
    def quarantine(self) -> str:
        """Path to the rows that failed type conversion."""
        return f"{self.root}/quarantine"

    @property
    def validation(self) -> str:
        """Path to the validation results for the table as originally loaded."""
        return f"{self.root}/validation"

    @property
    def corrections(self) -> str:
        """Path to the corrections that took precedence in each merge, including deletes."""
        return f"{self.root}/corrections"

    @property
    def reloaded_years(self) -> str:
        """Path containing one folder per year reloaded from a later release."""
        return f"{self.root}/reloaded_years"


@dataclass(frozen=True)
class Warehouse:
    """Storage layout under a root path that must be accessible to every executor.

    If ``database`` is set, jobs also register the table and views under it in the Spark catalog.
    """

    root: str
    database: str | None = None

    @property
    def published(self) -> Load:
        """The load currently visible to readers."""
        return self._load(max(self._numbers("published"), default=0))

    @property
    def last_started(self) -> Load:
        """The most recently started load, which is unpublished if it did not complete."""
        return self._load(max(self._numbers("loads"), default=0))

    @property
    def fact(self) -> str:
        """Path to the published fact table."""
        return self.published.fact

    @property
    def export(self) -> str:
        """Path to the published load's CSV export."""
        return self.published.export

    @property
    def quarantine(self) -> str:
        """Path to the published load's invalid rows."""
        return self.published.quarantine

    def release(self, name: str) -> str:
        """Return the path to an archived raw release."""
        return f"{self.root}/releases/{name}"

    def profile(self, name: str) -> str:
        """Return the path to a raw release's profile."""
        return f"{self.root}/profiles/{name}"

    def report(self, name: str) -> str:
        """Return the path to the latest version of a report."""
        return f"{self.root}/reports/{name}"

    def new_load(self) -> Load:
        """Return unused paths for the next load."""
        return self._load(self.last_started.number + 1)

    def publish(
        self,
        spark: SparkSession,
        load: Load,
        settings: Settings = DEFAULTS,
        after: Iterable[Future] = (),
    ) -> None:
        """Publish a new or updated load and recreate the views.

        View definitions are built immediately, but nothing is published until all futures in
        ``after`` succeed.
        """
        views = view_definitions(read_fact(spark, load.fact), settings)
        for future in after:
            future.result()
        create_marker_file(spark, f"{self.root}/published/{load.number}")
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        if self.database:
            register_in_catalog(
                spark, self.database, f"{self.root}/catalog", load.fact, settings
            )

    def open(
        self,
        spark: SparkSession,
        settings: Settings = DEFAULTS,
        years: Collection[int] = (),
    ) -> DataFrame:
        """Register session views, optionally filtered to ``years``, and return the full table."""
        fact = read_fact(spark, self.fact)
        register_views(fact, settings, years)
        return fact

    def _load(self, number: int) -> Load:
        """Return a load by number. Load 0 is a table written directly under the root."""
        return Load(number, f"{self.root}/loads/{number}" if number else self.root)

    def _numbers(self, folder: str) -> list[int]:
        return list_entry_numbers(SparkSession.active(), f"{self.root}/{folder}")
