"""Prepare language model training data from crawled pages and documents.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Unless documented
otherwise:

- Null text is treated as empty, and texts of any length are processed without truncation.
- Every input row gets its own result, including duplicate rows and rows with a null id.
- Other columns pass through unchanged. An output column overwrites an input of the same name.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
