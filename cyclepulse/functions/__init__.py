"""Column expressions: pure JVM-side building blocks that keep whole-stage codegen intact."""

from cyclepulse.functions.columns import (
    clean_name,
    duration_seconds,
    haversine_km,
    two_digit,
    weekday_abbrev,
)

__all__ = ["clean_name", "duration_seconds", "haversine_km", "two_digit", "weekday_abbrev"]
