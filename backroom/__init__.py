"""backroom: Spark jobs for a shop's back-office data.

Subpackages: `sources` (reading and writing tables and files), `functions`
(column expressions), `operators` (reusable DataFrame operators), `plans` (the
catalog, account, sales, support, quality and load jobs) and `streaming`
(Structured Streaming jobs). Table schemas and constraints are in `schemas`.
"""
