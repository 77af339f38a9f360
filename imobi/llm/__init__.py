"""Preparation of text corpora for language-model training.

Ten operators clean, compare, mix and pack documents as Spark jobs.  Each
module holds one operator with its own general interface; ``runners`` reads
the stored tables and runs an operator over a whole table.
"""
