"""Operators that turn web pages and documents into training data for language models.

Documents have an integer ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and ``html``.
Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- rows with a null or duplicate id are treated like any other row;
- other columns pass through, unless overwritten by an output column of the same name;
- empty input produces an empty result with the usual schema.
"""
