"""Operators that prepare text corpora, chat logs and embeddings for model training.

Every operator takes and returns DataFrames; :mod:`caremart.llm.jobs` applies each one to the
tables of a data folder. Operators that need several passes keep their intermediate tables in
the cluster's shared checkpoint folder (:mod:`caremart.llm.scratch`).
"""
