"""patronage: customer analytics for retail and loyalty data on Apache Spark.

The package is a library of DataFrame operators (``patronage.operators``),
column functions (``patronage.functions``), table readers and writers
(``patronage.sources``), ready-made reports over a warehouse folder
(``patronage.plans``) and Structured Streaming jobs (``patronage.streaming``).
Every operator takes DataFrames and returns a lazy DataFrame; dates, codes and
thresholds are arguments, with the house presets in ``patronage.presets``.
"""

__all__ = ["functions", "operators", "plans", "presets", "sources", "streaming"]
