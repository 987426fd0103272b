"""Column expressions: parsing of raw text, load dates, calendar parts, exact sums."""
