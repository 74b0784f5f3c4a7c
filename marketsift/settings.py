"""Job configuration: lookback windows, thresholds and prompt templates."""

import datetime as dt
import tomllib
from dataclasses import dataclass, fields
from pathlib import Path

from marketsift.errors import InvalidDateError, InvalidSettingsError

DateLike = dt.date | str


@dataclass(frozen=True)
class Settings:
    """Configuration for computing and screening signals.

    A lookback of N days covers the N - 1 bars preceding the current bar.
    """

    run_date: DateLike | None = None
    retire_former_members: bool = False

    price_lookback_days: int = 252
    ret_lookback_days: int = 60
    vol_lookback_days: int = 60

    # Anomaly scoring and daily screening.
    min_abs_ret_z: float = 2.0
    min_rvol: float = 2.0
    detect_crosses: bool = True
    min_score: float = 2.0
    screen_size: int = 50

    # Indicators that do not contribute to the anomaly score.
    min_gap_atr: float = 1.5
    min_vol_spike_z: float = 2.0
    rs_top_pct: float = 0.9
    rs_bottom_pct: float = 0.1
    eps_surprise_threshold: float = 0.1
    news_intensity_z_threshold: float = 2.0

    # Vendor API limits.
    articles_per_symbol: int = 50
    calls_per_minute: int = 750

    # Number of state store partitions (defaults to the session's shuffle partitions) and of shards
    # per symbol in streaming joins. Neither can change once the stream has run.
    stream_partitions: int | None = None
    stream_symbol_shards: int = 8

    def __post_init__(self):
        if (
            min(
                self.price_lookback_days, self.ret_lookback_days, self.vol_lookback_days
            )
            < 2
        ):
            raise InvalidSettingsError(
                "a lookback must be at least 2 days to cover an earlier bar"
            )

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load settings from a TOML file, using defaults for omitted keys."""
        try:
            values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise InvalidSettingsError(
                f"cannot read the settings in {path}: {error}"
            ) from error
        unknown = values.keys() - {field.name for field in fields(cls)}
        if unknown:
            raise InvalidSettingsError(
                f"unknown settings in {path}: {', '.join(sorted(unknown))}"
            )
        return cls(**values)


@dataclass(frozen=True)
class PromptTemplate:
    """Static prompt sections included in a text bundle for the downstream tool."""

    preamble: str = "Explain the move below."
    hint: str = "Name the main themes."
    no_news_note: str = "No news was found."
    closing: str = "Write the summary now."


DEFAULTS = Settings()
DEFAULT_PROMPT_TEMPLATE = PromptTemplate()


def to_date(value: DateLike) -> dt.date:
    """Convert a date or ISO 8601 string to a date, dropping any time component."""
    try:
        return dt.datetime.fromisoformat(str(value)).date()
    except ValueError:
        raise InvalidDateError(
            f"{value!r} is not a date; expected YYYY-MM-DD"
        ) from None
