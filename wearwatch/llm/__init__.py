"""Operators that turn a text corpus into training data for language models.

A corpus is a table with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD;
- every row is a document, even if its ID is null or duplicated, and duplicate rows produce duplicate results;
- documents are processed whole, so task memory scales with the longest document rather than the table size;
- other columns are ignored or passed through unchanged, regardless of their names; and
- empty input produces empty output.
"""
