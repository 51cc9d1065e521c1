"""Reusable DataFrame operators behind the billing jobs."""

from cyclebook.operators.asof import asof_carry_forward
from cyclebook.operators.schedule import month_schedule
from cyclebook.operators.report_dates import ReportCalendar
from cyclebook.operators.tasks import in_bounded_tasks

__all__ = ["asof_carry_forward", "month_schedule", "ReportCalendar", "in_bounded_tasks"]
