"""latentspark: text analytics, latent semantic indexing and feed flattening on Spark.

Every public job is a function from a SparkSession (plus a data folder or
DataFrames) to a DataFrame, so Catalyst plans the whole job and nothing
that grows with the data passes through the Spark driver.
"""

__version__ = "0.1.0"
