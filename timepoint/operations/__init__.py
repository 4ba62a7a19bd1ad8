"""Observed operations: performed trips, stop visits, schedule adherence, wait times and passenger loads."""
