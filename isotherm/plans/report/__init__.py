"""The state-month report: the count-weighted mean temperature per state and calendar month."""
