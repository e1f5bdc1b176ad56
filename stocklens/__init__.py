"""Spark-native inventory, purchasing and sales analytics.

Every public function takes DataFrames (or a SparkSession and a folder of ERP
tables) and returns a lazy DataFrame, so Catalyst plans each report end to end.
"""

__version__ = "0.1.0"
