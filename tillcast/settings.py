"""Parameters of the growth forecast."""

from dataclasses import dataclass

from tillcast.errors import SettingsError

LENGTH_FIELDS = ("window_months", "rolling_rows", "horizon_days")
MAX_LENGTH = 10_000
MAX_GROWTH = 1.0


@dataclass(frozen=True)
class ForecastSettings:
    """Lookback window and projection parameters for a forecast.

    Attributes:
        window_months: Calendar months of history, counted back from the latest sale.
        rolling_rows: Trading days in the moving average, including the current day.
        horizon_days: Forecast horizon in calendar days.
        daily_growth: Linear growth rate per day; the default is about 1% a month.
    """

    window_months: int = 6
    rolling_rows: int = 7
    horizon_days: int = 60
    daily_growth: float = 0.00033

    def __post_init__(self) -> None:
        for name in LENGTH_FIELDS:
            length = getattr(self, name)
            if not 1 <= length <= MAX_LENGTH:
                raise SettingsError(
                    f"{name} must be from 1 to {MAX_LENGTH}, not {length}"
                )
        if not -MAX_GROWTH <= self.daily_growth <= MAX_GROWTH:
            raise SettingsError(
                f"daily_growth must be from {-MAX_GROWTH} to {MAX_GROWTH}, not {self.daily_growth}"
            )


DEFAULT_SETTINGS = ForecastSettings()
