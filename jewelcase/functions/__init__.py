"""Column expressions shared by the jobs: keys, money and text."""
