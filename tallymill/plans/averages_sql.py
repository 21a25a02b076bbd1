"""DuckDB reference query for the mean amount per state."""

STATE_AVERAGES = """
SELECT state_name, sum(amount)::DECIMAL(38, 0) AS total, count(amount) AS n, avg(amount) AS mean
FROM state_values GROUP BY state_name"""
