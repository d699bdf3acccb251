"""Job configuration: dates, sizes and thresholds.

Jobs use configured cutoff dates instead of the system clock for the current date, so every run is reproducible.
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters and evaluation settings for the purchase model."""

    seed: int = 42
    trees: int = 10
    depth: int = 4
    step_size: float = 0.4
    min_leaf_rows: int = 30
    bins: int = 64
    holdout_one_in: int = 4
    folds: int = 5
    shuffles: int = 5


@dataclass(frozen=True)
class ModelThresholds:
    """Acceptance thresholds for a trained model, including the AUC at which target leakage is suspected."""

    margin_over_rules: float = 0.05
    leak_auc: float = 0.99
    min_lift: float = 2.5


@dataclass(frozen=True)
class Settings:
    """Business parameters shared by the jobs.

    If ``enforce`` is set, a failed check aborts its job; otherwise the failure is logged and the job continues.
    """

    # Cutoff dates for the call queue and the training set. Labels come from the week after the earlier, training cutoff.
    serving_cut: date = date(2026, 8, 31)
    training_cut: date = date(2026, 8, 1)
    horizon_days: int = 7
    # First trading day, and the peak months in which shops stock up: April, June and October.
    calendar_start: date = date(2024, 9, 1)
    peak_months: tuple[int, ...] = (4, 6, 10)
    # Days without an order before a customer is at risk of churn, and the length of a product's launch period.
    silence_days: int = 90
    launch_days: int = 120
    # Upper bounds on cumulative revenue share for ABC classes A and B.
    abc_cuts: tuple[Decimal, Decimal] = (Decimal("0.80"), Decimal("0.95"))
    # Weekly call capacity of the whole team.
    queue_size: int = 200
    # Expected row count range for the fact table, and the revenue control total from accounting, if known.
    volume_band: tuple[int, int] = (140_000, 250_000)
    control_total: Decimal | None = None
    enforce: bool = False
    model: ModelSettings = ModelSettings()
    thresholds: ModelThresholds = ModelThresholds()


DEFAULTS = Settings()
