"""Column-level building blocks: lexicon matching, text, time and ratios."""
