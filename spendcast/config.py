"""Run parameters of the forecast job, with the production defaults."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Providers a multi-provider run covers, in the upper case the job stores.
DEFAULT_PROVIDERS: tuple[str, ...] = ("AWS", "AZURE", "GCP", "OCI")


@dataclass(frozen=True)
class ForecastConfig:
    """Constants of the cleaning, routing and forecasting steps.

    The defaults are the production settings: a 12-month horizon, six
    observed months for the long-history route, damped Holt smoothing with
    alpha 0.6, beta 0.5 and phi 0.8, 1.5 IQR fences, a three-month recent
    window and the collapse and floor ratios of the refit rule.
    """

    horizon: int = 12
    min_long_months: int = 6
    alpha: float = 0.6
    beta: float = 0.5
    phi: float = 0.8
    regression_start_points: int = 10
    iqr_multiplier: float = 1.5
    recent_window: int = 3
    collapse_mean_ratio: float = 0.6
    collapse_min_ratio: float = 0.4
    floor_drop_ratio: float = 0.5
    floor_last_ratio: float = 0.05
    floor_recent_ratio: float = 0.02
    # True: a collapse needs positive recent spend (the main job).
    # False: any low forecast is refitted and floored (the AWS variant).
    require_positive_recent: bool = True

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError("horizon must be at least 1")
        if self.min_long_months < 2:
            raise ValueError("min_long_months must be at least 2")
        if self.recent_window < 1:
            raise ValueError("recent_window must be at least 1")

    def aws_variant(self) -> "ForecastConfig":
        """The same settings with the unguarded collapse rule."""
        return replace(self, require_positive_recent=False)
