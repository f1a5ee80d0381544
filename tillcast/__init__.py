"""tillcast: retail sales forecasting and store segmentation on Apache Spark.

The package turns a retail star schema (receipt lines, stock counts, stores,
products, calendar) into daily sales series, many-series forecasts with
prediction intervals, holdout scores, store features, k-means segments with a
silhouette-chosen k, principal-component projections and cluster reports.
Every operator takes and returns Spark DataFrames.
"""

__all__ = ["session", "sources", "operators", "functions", "plans", "streaming"]
