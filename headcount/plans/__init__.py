"""Report and roster plans: DataFrame-in, DataFrame-out functions, lazy until written.

- `reports`: the eleven workforce reports, their variants and the added analyses.
- `roster`: current roster, as-of views, change lists, version history, headcounts.
- `reconcile`: key reconciliation between employees and the cost and grid sheets.
- `suite`: running every report and writing each to its own folder.
- `sql`: DuckDB statements that state independently what the queries return.
"""
