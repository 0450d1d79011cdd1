"""ledgerlens: sales analytics for a pharmaceutical wholesaler, written as Spark DataFrame jobs.

Every report is a plain function from DataFrames to a DataFrame.  The heavy lifting (scans,
joins, aggregations, windows) is declared with the DataFrame API so Catalyst and Tungsten pick the
physical plan; no report collects rows on the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
