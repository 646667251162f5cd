"""tabulae: clean, link and summarise administrative record tables with Spark.

The library is a set of functions from DataFrames to DataFrames, grouped by
what they do:

* ``tabulae.sources``   - reading raw tables and CSV lines, versioned Parquet tables
* ``tabulae.functions`` - column expressions: text folding, id cleaning, ages
* ``tabulae.operators`` - reusable table operators: summaries, linkage, changes, checks
* ``tabulae.plans``     - the admission and scholarship jobs built from them
* ``tabulae.streaming`` - the same jobs kept current over streaming inputs
* ``tabulae.sql``       - the raw tables as views and the column rules as SQL functions
"""
