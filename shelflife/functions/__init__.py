"""Column expressions shared by rules, reports and jobs. All use only built-in Spark functions."""
