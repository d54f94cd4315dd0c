"""Batch and streaming jobs over text corpora, on-time flight logs and page
views, written as Spark DataFrame plans.

Sub-packages:

- ``functions``: column expressions (tokenising, field parsing, row keys).
- ``operators``: DataFrame-to-DataFrame transformations (counts, totals,
  means, keyed upserts, cell layouts).
- ``sources``: table schemas and readers, report and keyed-table writers.
- ``plans``: end-to-end jobs over a folder of tables, returning DataFrames.
- ``streaming``: Structured Streaming versions of the jobs.

``python -m tallyframe <job> <tables_dir>`` runs any job from the command
line.
"""
