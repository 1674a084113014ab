"""Text corpus preprocessing for language model training.

Unless an operator documents otherwise, a documents table has an integer ``doc_id`` and a ``text`` column, and:

- null text is treated as an empty string, and text is never truncated;
- each row is a document, even if its ``doc_id`` is null or duplicated;
- empty input produces an empty result with the usual schema;
- extra columns never affect a result, regardless of their names. An operator that passes them through
  overwrites any whose names collide with its output columns.

The rest of the library does not depend on this package.
"""
