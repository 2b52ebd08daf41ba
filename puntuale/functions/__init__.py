"""Column expressions shared by the operators."""

from puntuale.functions.expressions import (
    epoch_to_timestamp,
    local_wall_clock,
    month_key,
    otp_caption,
    pct_half_even,
    pct_half_up,
    prefer_alias,
    route_label,
    to_coordinate,
    utc_day,
    utc_day_of_epoch,
    utc_wall_clock,
)

__all__ = [
    "epoch_to_timestamp", "local_wall_clock", "month_key", "otp_caption", "pct_half_even",
    "pct_half_up", "prefer_alias", "route_label", "to_coordinate", "utc_day",
    "utc_day_of_epoch", "utc_wall_clock",
]
