"""Batch jobs that write data: loads, updates, deletes, key changes and materialized reports.

Each job publishes one new snapshot to ``output_dir`` and returns its verdicts or the changes made.
Rejected feed rows are written to the snapshot's ``rejected`` table with their reasons. With
``strict``, any rejection raises an error instead and nothing is published.
"""
