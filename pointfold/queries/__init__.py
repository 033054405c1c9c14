"""Ready-made jobs over a folder of the standard tables (see `pointfold.sources.tables`).

Each takes a session and that folder and returns a DataFrame. Those that also write tables take an
`output_dir`; without one they write to scratch space that lasts until the application ends. Rows
with broken vectors are skipped unless a job says otherwise.

The `*_sql` modules state the same results independently in DuckDB's SQL, for the tests.
"""
