"""Text operators for preparing training corpora: one module per operator.

Every operator takes DataFrames and column names and returns a DataFrame.
``queries`` applies them to a folder of Parquet tables.
"""
