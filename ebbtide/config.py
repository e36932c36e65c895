"""Job parameters and their defaults."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from ebbtide.schemas import MODEL_FEATURES


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a period must end after it starts, got {self.start} to {self.end}"
            )

    def __str__(self) -> str:
        return f"{self.start}:{self.end}"

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(date(year, month, 1), date(year + month // 12, month % 12 + 1, 1))

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def dates(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(self.days)]


# Lookback windows are inclusive ranges of day numbers. Day 1 is the anchor date and day 2 is the day before.
Windows = Sequence[tuple[int, int]]

GAME_PROJECT = 1234
BILLING_PROJECTS = (10, 20, 30)
IDLE_DAYS = 30
SEED = 42
LOOKBACK_WINDOWS: Windows = ((1, 3), (4, 10), (11, 17), (18, 24), (25, 31))
VALIDATION_FRACTION = 0.25
MINORITY_RATIO = 0.15
THRESHOLD = 0.28554
MODES = ("train", "test")

# Scale factor for the nearest-neighbour search radius. A value of 1 makes the search exact.
EXACT_SEARCH_FACTOR = 1.0

DATA_PERIOD = Period(date(2019, 1, 1), date(2020, 1, 1))
TRAINING_WINDOW = Period.month(2019, 9)
SCORING_WINDOW = Period.month(2019, 10)

# Streaming jobs run indefinitely, so their period is open-ended.
OPEN_PERIOD = Period(DATA_PERIOD.start, date(9999, 1, 1))

# The date range of the activity logs, the complete weeks within it, and the months old enough to label.
LOGGED_DAYS = Period(date(2019, 8, 1), DATA_PERIOD.end)
LOGGED_WEEKS = Period(date(2019, 8, 5), date(2019, 12, 30))
LABELLED_MONTHS = (Period.month(2019, 8), TRAINING_WINDOW, SCORING_WINDOW)

# Inactivity cutoff: players last seen before this date count as churned.
IDLE_SINCE = DATA_PERIOD.end - timedelta(days=IDLE_DAYS)


def current_day() -> date:
    """Return the current date in UTC, the time zone used by all tables."""
    return datetime.now(UTC).date()


def validate_choice(value: str, choices: Sequence[str], name: str) -> str:
    """Return ``value`` if it is in ``choices``; otherwise raise a ``ValueError`` listing the choices."""
    if value not in choices:
        raise ValueError(
            f"unknown {name} {value!r}; expected one of {', '.join(choices)}"
        )
    return value


@dataclass(frozen=True)
class SampleRules:
    """Selection criteria for the labelled sample.

    A player whose last login falls in ``window`` is labelled churned. A player seen more than ``idle_days``
    before the window and again more than ``idle_days`` after it is labelled retained.
    """

    window: Period = TRAINING_WINDOW
    min_level: int = 1
    max_level: int = 100
    idle_days: int = IDLE_DAYS
    project: int = GAME_PROJECT
    billing_projects: Sequence[int] = BILLING_PROJECTS
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.min_level > self.max_level:
            raise ValueError(
                f"the level range {self.min_level} to {self.max_level} is empty"
            )


@dataclass(frozen=True)
class ExtractSettings:
    """Extract job settings: the sample rules, the activity period, and the as-of date for computing ages."""

    rules: SampleRules = SampleRules()
    period: Period = DATA_PERIOD
    as_of: date = DATA_PERIOD.end


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the gradient-boosted trees. A depth of 5 allows up to 32 leaves."""

    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    min_leaf_rows: int = 20
    max_bins: int = 255
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    seed: int = SEED


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for the training pipeline, from raw dataset to saved model.

    A ``reach`` below 1 uses approximate nearest neighbours for oversampling, which shuffles less data.
    """

    validation_share: float = VALIDATION_FRACTION
    minority_ratio: float = MINORITY_RATIO
    reach: float = EXACT_SEARCH_FACTOR
    features: Sequence[str] = MODEL_FEATURES
    threshold: float = THRESHOLD
    boosting: TreeSettings = TreeSettings()
    seed: int = SEED


@dataclass(frozen=True)
class ScoringSettings:
    """Optional model artifacts to use for scoring, in addition to the model's trees and default threshold."""

    use_training_statistics: bool = False
    use_tuned_threshold: bool = False
    use_calibration: bool = False
