"""tidemark: the life cycle of a tabular classifier as Spark jobs.

Reading and validating records, filling missing values, building features,
tuning and evaluating logistic regression, scoring tables and streams,
measuring distribution drift with the Jensen-Shannon distance, and retraining
a versioned model when drift appears.

Every operator takes DataFrames and column names and returns DataFrames, so the
same code runs on a laptop session or on a cluster.
"""

__version__ = "0.1.0"
