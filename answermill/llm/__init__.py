"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator says otherwise:

- Null text is treated as empty, and text is never truncated.
- A document is identified by its id and text together. Rows equal in both are duplicates and get the same result.
  A null id is valid, but sorts last when selecting the smallest id.
- Other columns pass through, whatever their names, unless the operator adds a column of the same name to replace one.
- An empty input produces an empty result with the usual schema.
"""
