"""End-to-end batch jobs, each with a plain-SQL statement of its result."""
