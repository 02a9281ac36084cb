"""Row-level operators: ordinals, size-checked lookups, profiles, limits, quality reports."""
