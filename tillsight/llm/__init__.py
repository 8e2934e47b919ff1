"""Preparing text corpora for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator says
otherwise, odd input is treated alike everywhere:

- A null text is an empty text. Texts are processed whole, however long.
- Every input row gives one output row, so repeated rows repeat and a null id stays null.
- An empty corpus gives an empty result with the usual columns.
- Other columns are never read, whatever they are called. Operators that measure leave them out;
  operators that filter or rewrite hand them on unchanged.

Nothing else in the library depends on this package.
"""
