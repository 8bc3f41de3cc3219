"""tallyline: a Spark-native payment-event engine.

Three differently shaped product feeds (cards, transfers, bill payments) are normalised into one canonical
payment event, checked against a versioned data contract, loaded into a warehouse table and published as
Parquet. Reports, dashboard panels and ad-hoc SQL then run over the warehouse table. Everything is expressed
as DataFrame, Spark SQL and Structured Streaming plans so that it runs unchanged on a cluster.

Sub-packages:

- ``functions``: column expressions (parsing, rule checks, ids, exact rounding).
- ``sources``: table and landing-file readers, and the declarative feed specifications.
- ``operators``: DataFrame-to-DataFrame transforms (normalise, contracts, filters, reports, audits,
  de-duplication, graphs, sketches, models).
- ``sinks``: writers for the warehouse table, exports, dead letters and run reports.
- ``plans``: end-to-end jobs built from the operators, one function per job taking a table folder.
- ``streaming``: Structured Streaming versions of the ingest and its stateful follow-ups.
"""

__version__ = "0.1.0"
