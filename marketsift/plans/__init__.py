"""Named queries. Each takes a session and an input folder, and returns a DataFrame.

Those that depend on lookbacks or thresholds also take ``settings``. Those that store something do
so in a new lake in scratch space, so they never change their input. ``sql`` states most of them a
second time in plain SQL.
"""
