"""Operators that prepare text corpora for language-model training.

Every module holds one operator with a general interface over DataFrames, and
a thin function ``(spark, tables_root) -> DataFrame`` that applies it to a
folder of tables. Nothing else in the package depends on this subpackage.
"""
