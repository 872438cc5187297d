"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and ``html``.
Unless an operator documents otherwise:

* null text is treated as an empty string, and text is never truncated;
* each row is a separate document, so rows with null or duplicate ids are each counted and each get a result;
* extra columns are never read, regardless of their names, and filters pass them through unchanged;
* empty input produces empty output.
"""
