"""Preparation of text corpora for training language models, as Spark jobs over tables of documents.

Each module holds one operator (``DataFrame -> DataFrame``) and the job that applies it to the tables of a
data folder.  Operators carry every column of their input; where one adds a column whose name the input
already has, the new column replaces the old.
"""
