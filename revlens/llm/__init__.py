"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator and a query function ``(spark, folder)`` that
applies it to a whole table of the folder: documents, pages or embeddings.
"""
