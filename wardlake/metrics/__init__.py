"""Occupancy, staffing, readmission and compliance metrics.

Every function takes and returns DataFrames. Inputs must use the short column names and represent missing
values as null, not NaN; both ``read_dataset`` and ``with_short_names`` return data in this form.
"""
