"""Unrounded reliability metrics. Preserve the order of operations, as it affects rounding ties."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide

from wellwarden.functions.numbers import clamp, or_zero

MINUTES_PER_DAY = 1440


def availability_pct(downtime_minutes: Column) -> Column:
    """Return uptime as a percentage of the day, clamped to [0, 100]."""
    return clamp(1 - downtime_minutes / MINUTES_PER_DAY, 0.0, 1.0) * 100


def mttr_minutes(downtime_minutes: Column, repair_count: Column) -> Column:
    """Return mean time to repair (downtime per repair), or 0 if there are no repairs."""
    return or_zero(try_divide(downtime_minutes, repair_count))


def mtbf_minutes(
    downtime_minutes: Column, failure_count: Column, days: Column | int = 1
) -> Column:
    """Return mean uptime between failures: 0 if there are no failures, negative if downtime exceeds the period."""
    return or_zero(try_divide(MINUTES_PER_DAY * days - downtime_minutes, failure_count))


def production_loss_bbl(downtime_minutes: Column, hourly_rate: Column) -> Column:
    """Return the production lost to downtime, in barrels."""
    return (downtime_minutes / 60) * hourly_rate
