"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator that takes DataFrames and returns DataFrames;
`queries` applies them to a folder of tables.
"""
