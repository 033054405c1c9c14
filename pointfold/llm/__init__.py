"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer `doc_id` and a string `text`, and return all input rows
and columns with result columns added. They follow these conventions:

- Null text is treated as an empty string, and empty input yields empty output.
- Rows with the same `doc_id` and `text` count as one document and all get the same result.
- A null `doc_id` sorts last.
- Result columns overwrite input columns of the same name. Other columns are passed through.
- The input is scanned more than once, so it must be deterministic.
"""
