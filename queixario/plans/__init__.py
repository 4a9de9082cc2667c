"""Table and report definitions.

DataFrame transformations define the rows and run on any input with the required columns. Jobs are
functions of `(spark, data_dir)` that apply them in a `Workspace`.
"""
