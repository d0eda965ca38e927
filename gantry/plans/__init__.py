"""Jobs over the warehouse's input tables.

Each job takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write
(sinks, catalog tables, streams) place their files under the session's
shared checkpoint folder (see :mod:`gantry.session`) and return what they
wrote, read back.
"""
