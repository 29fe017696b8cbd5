"""Configuration that varies by publisher or release."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import date

from waitscope.schema import AUTHORITY, HOSPITAL, PROCEDURE


@dataclass(frozen=True)
class Settings:
    """Labels, years and thresholds shared by all jobs. Integer years are fiscal start years."""

    # Labels that mark a subtotal row, and the catch-all procedure, which is not a subtotal.
    all_authorities: str = "All Health Authorities"
    all_hospitals: str = "All Facilities"
    all_procedures: str = "All Procedures"
    residual_procedure: str = "All Other Procedures"

    # Years used to flag fact rows as pandemic-disrupted or provisional.
    disrupted_years: tuple[int, ...] = (2020, 2021)
    provisional_year: str = "2024/25"

    # Baselines, targets and thresholds for the analyses.
    baseline_year: int = 2018
    trend_years: int = 5
    volume_year: int = 2023
    volume_tiles: int = 4
    p50_target_days: int = 182
    p90_target_days: int = 364
    outlier_z: float = 2.0
    material_waiting: int = 20

    # Counts below this threshold are masked in a release, and their percentiles are suppressed.
    min_published_count: int = 5

    # Date of the case registry extract.
    extract_date: date = date(2025, 3, 31)

    # Expected values for post-load checks on the stored table.
    expected_years: int = 16
    expected_anomalies: int = 54

    # Fail on rows that can't be cast to the schema instead of quarantining them.
    strict: bool = False

    @property
    def subtotal_labels(self) -> dict[str, str]:
        """Mapping of column name to subtotal label."""
        return {
            AUTHORITY: self.all_authorities,
            HOSPITAL: self.all_hospitals,
            PROCEDURE: self.all_procedures,
        }

    @property
    def count_mask(self) -> str:
        """The placeholder string for a masked count."""
        return f"<{self.min_published_count}"

    @property
    def largest_masked_count(self) -> int:
        """The maximum number of patients a masked count can represent."""
        return self.min_published_count - 1

    @property
    def disruption_start(self) -> int:
        """The first disrupted year, from which recovery is measured."""
        return min(self.disrupted_years)

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file, using defaults for missing keys."""
        with open(path, "rb") as file:
            values = tomllib.load(file)
        if "disrupted_years" in values:
            values["disrupted_years"] = tuple(values["disrupted_years"])
        return cls(**values)


DEFAULTS = Settings()
