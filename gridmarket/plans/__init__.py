"""Hourly market clearing of capacity plans and plan evaluation."""
