"""Table operators: profiling, quality scoring, text typing, cleaning,
feature building and distribution summaries. Each takes a DataFrame and
returns a DataFrame (and, for cleaning steps, a details dict)."""
