"""Frozen settings shared by the jobs.

The data defaults follow the churn and recommendation pipelines this library rebuilds;
model settings are our own because the models are MLlib re-expressions of neural networks.
"""

from __future__ import annotations

from dataclasses import dataclass

# The six member event types and their integer codes; 0 is reserved for padding.
EVENT_CODES: dict[str, int] = {
    "new membership": 1,
    "rejoin membership": 2,
    "renewed membership": 3,
    "wash": 4,
    "expired": 5,
    "terminated": 6,
}
EVENT_TYPES: tuple[str, ...] = tuple(EVENT_CODES)

# Export each event source comes from, and its rank in the tie order of equal times.
SOURCE_RANK: dict[str, int] = {"visit": 0, "notice": 1, "membership": 2}

# Earliest last-event time the observation cutoff may use.
CUTOFF_FLOOR = "2000-01-01 00:00:00"


@dataclass(frozen=True)
class ChurnSettings:
    days_out: int = 30
    min_events: int = 10
    max_len: int = 50
    test_size: float = 0.2
    seed: int = 42
    # Width of the time buckets that spread one member's history over many tasks.
    bucket_seconds: int = 3600
    # Classifier: 0 hidden layers gives logistic regression.
    hidden_layers: tuple[int, ...] = ()
    max_iter: int = 100
    reg_param: float = 0.05
    threshold: float = 0.5


@dataclass(frozen=True)
class RecommenderSettings:
    min_user_rows: int = 2
    min_item_rows: int = 50
    val_fraction: float = 0.3
    negative_fraction: float = 0.5
    batch_size: int = 512
    rank: int = 32
    reg_param: float = 0.05
    max_epochs: int = 100
    patience: int = 5
    feature_ridge: float = 1.0
    feature_blend: float = 0.3
    top_n: int = 50
    seed: int = 7
    integer_targets: bool = True
    score_scaling_factor: float | None = None
