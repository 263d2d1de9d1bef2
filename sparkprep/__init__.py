"""sparkprep: data cleaning, profiling and supervised modelling on Spark.

Every operator takes and returns DataFrames.  Statistics that drive a
transformation (medians, quartiles, means, dummy levels) are computed by one
distributed aggregate, brought back as a handful of scalars, and applied as a
narrow column expression, so a whole table never passes through the driver.
"""

__version__ = "0.1.0"
