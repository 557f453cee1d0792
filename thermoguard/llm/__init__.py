"""Preparing text corpora for language-model training, as Spark jobs.

Every job reads whole tables and whole texts. The operators take DataFrames and
return DataFrames; the functions of ``(spark, data_dir)`` at the end of each
module apply them to the tables of a data folder.
"""
