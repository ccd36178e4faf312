"""slotmart: clinic and marketplace data jobs on Apache Spark.

The package matches booking calls to free slots, admits orders against stock,
bills patients, pays vendor commissions, accepts reviews from verified buyers,
keeps derived totals current in batch or with Structured Streaming, checks
tables against their declared rules and produces the business reports.

Layout:

* ``schemas``    declared table specs (types, keys, rules)
* ``sources``    reading tables and the call log, writing and publishing outputs
* ``functions``  column expressions (text folding, money, enums)
* ``operators``  DataFrame to DataFrame building blocks (keys, allocation, checks)
* ``plans``      the jobs: each reads a folder of tables and returns a DataFrame
* ``streaming``  Structured Streaming versions of the jobs that follow changes
"""

__all__ = ["schemas", "sources", "functions", "operators", "plans", "streaming"]
