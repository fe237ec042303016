"""Reading the shop and retail tables, loading them with checks, and storing results."""
