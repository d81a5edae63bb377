"""Column-level helpers: text splitting, ASCII tests, number formatting, ranking."""
