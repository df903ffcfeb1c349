"""sylva: tree-based classification on Spark DataFrames.

The package bins and encodes features, measures impurity and split quality,
grows decision trees and random forests one distributed aggregation per tree
level, scores whole tables with stored node-table models, evaluates
predictions and runs the MLlib baseline beside the project's own trainer.

Layout:

- ``sylva.functions``  column expressions (labels, hashing, impurity formulas)
- ``sylva.sources``    table readers with declared schemas, CSV staging
- ``sylva.operators``  DataFrame -> DataFrame building blocks
- ``sylva.plans``      named jobs that read a data folder and return a result
- ``sylva.streaming``  Structured Streaming jobs with restartable sinks
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
