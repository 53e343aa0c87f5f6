"""Column expressions shared by the operators; all are Spark built-ins."""

from dealcast.functions.columns import (
    days_between,
    derive_status,
    margin_dollars,
    mean_half_up,
    resolution_date,
    to_money,
)

__all__ = [
    "days_between",
    "derive_status",
    "margin_dollars",
    "mean_half_up",
    "resolution_date",
    "to_money",
]
