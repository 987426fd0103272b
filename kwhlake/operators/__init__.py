"""Reusable DataFrame operators: cleaning, relational helpers, latest-per-key,
change history, connected components and skew-safe lookups."""
