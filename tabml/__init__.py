"""tabml: classical machine learning on large tables, expressed as Spark DataFrame jobs.

Loading (CSV lines, spreadsheet cells, stored models), type inference and encoding,
imputation, scaling and reproducible splits, least squares, logistic regression, exact
nearest neighbours, k-means and PCA, plus regression, classification and clustering
metrics. Every operator takes and returns DataFrames; only model-sized values (a d x d
matrix, k centroids, a bounded vocabulary) ever reach the Spark driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
