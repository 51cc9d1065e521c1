"""Structured Streaming jobs that keep usage and payment totals current."""

from cyclebook.streaming.totals import (
    allowance_alert_stream,
    payment_paid_totals_stream,
    run_to_completion,
    usage_cycle_totals_stream,
    usage_daily_totals_stream,
)

__all__ = ["allowance_alert_stream", "payment_paid_totals_stream", "run_to_completion", "usage_cycle_totals_stream",
           "usage_daily_totals_stream"]
