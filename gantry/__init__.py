"""gantry: warehouse, audit and stream jobs expressed as Spark DataFrame plans.

Every operator is a plain function from DataFrames (or a SparkSession and paths)
to a DataFrame.  The caller owns the session; nothing here collects table data
to the driver except small metadata such as schemas, file listings and bounds.
"""

__version__ = "0.1.0"
