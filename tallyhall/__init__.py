"""tallyhall: a retail-sales lakehouse pipeline on Apache Spark.

Raw sales files land in a storage folder. The pipeline ingests each file path
exactly once into a bronze table, gates rows through named quality rules into
silver, aggregates daily and per-customer gold tables, builds a star schema
with stable surrogate keys, and audits every layer for reconciliation,
completeness and referential integrity.

Everything is plain DataFrame / Structured Streaming code: the optimizer plans
joins, aggregations and pruning; no step collects a table to the driver.
"""

__all__ = ["schema"]
