"""Distant-water fishing analysis on Spark.

catchflow answers *in whose waters was traded seafood caught, and by whose
fleet?*  It reads catch records (a fleet, a species and a free-text zone label
per year) and trade records (a species caught by a fleet, shipped from an
exporter to an importer), resolves each zone label to a sovereign country,
tags catch as domestic or foreign, and splits every marine capture trade flow
across the zones its fleet fished, in proportion to the catch.  Rankings,
time series, flow networks, fishmeal reports and data-quality audits are built
on top of that allocation.

Everything is a function from DataFrames to DataFrames; the heavy lifting is
left to Catalyst (pushdown, pruning, join selection) and adaptive execution.

Modules
-------
schemas      declared input and output schemas
session      session defaults and the shared output folder
sources      Parquet, CSV and JDBC readers with the ingest rules
functions    column expressions: strict and lenient sums, code repairs, tags
operators    country matching and standardisation, allocation, flows
plans        reports, audits, sinks and the runnable jobs
streaming    incremental ingestion of newly arriving extracts
"""

__all__ = ["schemas", "session"]
