"""The feature specification shared by training and scoring.

One frozen object names the columns, the measures, the window and the lags.
It is the only place feature names are generated, so the feature table,
the model input and the scoring service cannot drift apart. It is saved next
to every trained model.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

# Default column names and constants of the sensor feed and the feature recipe.
MEASURES = ("sensor_1", "sensor_2", "sensor_3", "pressure_setting", "temperature_setting")
ROLL_STATS = ("mean", "std", "min", "max")
CALENDAR = ("hour_of_day", "day_of_week", "month")


@dataclass(frozen=True)
class FeatureSpec:
    """Columns and parameters of the per-machine feature recipe.

    ``row_id`` lists the columns that identify a row; after ``ts`` they also
    break ties in each machine's order, so the order is total.
    ``chunk_rows`` bounds the rows one window task handles for one machine.
    ``numbers`` and ``texts`` are further columns of a feed: numbers are filled like the
    measures but get no history features, texts are used as they are.
    ``fit_rows`` is about how many rows each tree of the forest draws at most from all
    training rows; which ones depends only on their ids.
    """

    key: str = "machine_id"
    ts: str = "timestamp"
    row_id: tuple[str, ...] = ("reading_id",)
    label: str = "failure_event_occurred"
    measures: tuple[str, ...] = MEASURES
    numbers: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()
    window: int = 10
    lags: tuple[int, ...] = (1, 3, 5)
    chunk_rows: int = 500_000
    train_fraction: float = 0.8
    fit_rows: int = 1_000_000
    forest: dict = field(
        default_factory=lambda: {"numTrees": 100, "maxDepth": 30, "seed": 42,
                                 "featureSubsetStrategy": "sqrt", "maxBins": 32}
    )

    # ---- generated names -------------------------------------------------
    @property
    def order(self) -> tuple[str, ...]:
        """Ordering of rows inside a machine: timestamp, then the row id."""
        return (self.ts, *self.row_id)

    @property
    def history(self) -> int:
        """Rows before the current one that any rolling or lag value reads."""
        return max(self.window - 1, max(self.lags) if self.lags else 0)

    @property
    def filled(self) -> tuple[str, ...]:
        """Numeric columns whose gaps are filled."""
        return (*self.measures, *self.numbers)

    def roll_columns(self) -> list[str]:
        return [f"{m}_roll_{s}" for m in self.measures for s in ROLL_STATS]

    def lag_columns(self) -> list[str]:
        return [f"{m}_lag_{k}" for m in self.measures for k in self.lags]

    def derived_columns(self) -> list[str]:
        return self.roll_columns() + self.lag_columns()

    def numeric_features(self) -> list[str]:
        """Numeric model inputs in training order (43 with the defaults)."""
        return [*self.filled, *CALENDAR, *self.roll_columns(), *self.lag_columns()]

    def feature_columns(self) -> list[str]:
        """All model inputs in training order: the key, the numeric ones, then further texts."""
        return [self.key, *self.numeric_features(), *self.texts]

    def text_features(self) -> list[str]:
        """Model inputs that are one-hot encoded."""
        return [self.key, *self.texts]

    # ---- persistence -----------------------------------------------------
    def to_json(self) -> str:
        d = asdict(self)
        d["feature_columns"] = self.feature_columns()
        return json.dumps(d, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpec":
        d = json.loads(text)
        d.pop("feature_columns", None)
        for k in ("row_id", "measures", "numbers", "texts", "lags"):
            d[k] = tuple(d[k])
        return cls(**d)

    def with_(self, **changes) -> "FeatureSpec":
        d = asdict(self)
        d.update(changes)
        for k in ("row_id", "measures", "numbers", "texts", "lags"):
            d[k] = tuple(d[k])
        return FeatureSpec(**d)


READINGS_SPEC = FeatureSpec()
CSV_SPEC = FeatureSpec(row_id=("export_id", "line_no"))
