"""Training-data operators: cleaning, scoring and encoding large text corpora.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
other columns) and works on whole texts.  Nothing else in the library imports
this subpackage.
"""
