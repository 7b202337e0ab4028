"""Column expressions shared by the operators: clipping, safe ratios, sigma level,
ISO weeks, UTC calendar helpers and the lenient parsers used on import."""
