"""Operators that prepare a text corpus for training language models.

Inputs are DataFrames of *documents* (`doc_id`, `text`) or web *pages* (`page_id`, `url`, `html`).
Unless documented otherwise:

- null text is treated as an empty string, and long text is never truncated;
- ids may be null or duplicated, and each input row produces one output row;
- an empty input returns an empty result with the usual schema;
- extra columns never affect the result, regardless of their names. Reports drop them, and filters
  pass them through unchanged.
"""
