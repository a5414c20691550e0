"""Transformations from a fleet's raw tables to datasets, and from datasets to reports.

The data can be skewed: one server or statement may account for a third of all rows, so no window or
collected list is keyed by either alone. Windows are partitioned by series, snapshot, text or plan,
none of which grows with the fleet. Larger groups are aggregated or limited before the shuffle.
"""
