"""Jobs over a folder of raw feeds: each takes (spark, folder) and returns a DataFrame.

Oracle SQL constants beside a job state the same result in DuckDB SQL over
views named after the feeds; the tests compare both.
"""
