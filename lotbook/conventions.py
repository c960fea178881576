"""Regional settings for a portfolio: reporting currency, time zone and FX pairs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Maps each FX pair's quote-service id to the symbol under which its bars are stored.
SGD_FX_SYMBOLS = {"SGD=X": "USD/SGD", "HKDSGD=X": "HKD/SGD"}


@dataclass(frozen=True)
class Conventions:
    """Settings shared by the ingestion and valuation jobs.

    Attributes:
        home_currency: The currency that every FX pair is quoted in.
        time_zone: The time zone used to convert epoch times to bar dates and session hours.
        fx_symbols: Mapping from quote-service id to stored symbol (``BASE/HOME``) per FX pair.
        legacy_session_codes: Whether the security master uses the legacy HHHH encoding (the
            hour repeated) instead of HHMM for three of its session bounds.
    """

    home_currency: str = "SGD"
    time_zone: str = "+08:00"
    fx_symbols: Mapping[str, str] = field(default_factory=SGD_FX_SYMBOLS.copy)
    legacy_session_codes: bool = True


SINGAPORE = Conventions()
