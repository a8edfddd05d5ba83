"""DataFrame-to-DataFrame building blocks and reports.

Nothing here reads, writes or collects: every function takes DataFrames and
returns a lazy DataFrame, so Catalyst plans each report end to end.
"""
