"""Operators for preparing large text corpora for language-model training.

They work on a table of documents (``doc_id``, ``text``, ``lang``,
``source``) or of web pages.  :mod:`shoplens.llm.jobs` applies each operator
to the tables of a data folder with production parameters.
"""
