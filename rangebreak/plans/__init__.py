"""Jobs: each takes a SparkSession and a folder of landed tables and returns a DataFrame.

They compose the operators of ``rangebreak.operators`` into the load, quality,
universe, backtest, search, walk-forward and report jobs.
"""
