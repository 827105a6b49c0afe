"""Jobs that prepare text corpora for training language models.

Each module holds one operator with its own general interface; :mod:`tidemark.llm.jobs`
applies the operators to the tables of a data folder.
"""
