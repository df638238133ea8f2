"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to a folder of tables. Work inside tasks is done on
Arrow batches cut to a bounded number of text bytes, so memory per task does
not depend on how many rows a partition holds.
"""
