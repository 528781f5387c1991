"""The analyses, grouped by subject.  Each takes DataFrames, returns a lazy DataFrame.

Next to each analysis sits a DuckDB query (``*_SQL``) that states the same
result over the raw tables; the tests compare the two.
"""
