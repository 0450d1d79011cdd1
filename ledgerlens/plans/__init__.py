"""Report runners and jobs.

``reports`` binds each report to a source folder of Parquet tables and the extract's reporting
settings; ``jobs`` are multi-output refreshes that write their side outputs.
"""
