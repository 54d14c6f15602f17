"""Reusable DataFrame transformations: cleaning, joins, period KPIs, cohorts, sessions."""
