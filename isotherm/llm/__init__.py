"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text``. They follow
these conventions:

* Null text is treated as empty, and invalid UTF-8 is replaced. Input text is never truncated.
* Empty input produces an empty result with the usual schema.
* Extra columns are allowed. Operators that add columns preserve the existing ones, except that
  an added column overwrites any existing column with the same name.

Nothing outside this package depends on it.
"""
