"""Column expressions shared by the jobs: lenient times, geodesy, place text."""
