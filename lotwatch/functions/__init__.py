"""Column expressions: parsing of raw text (P1-P7) and calendar fields."""
