"""Training-data preparation over a table of documents (doc_id, text, lang, source).

Each module holds one operator: a function from DataFrame to DataFrame, and a
job ``job(spark, folder)`` that applies it to the tables in a folder.
"""
