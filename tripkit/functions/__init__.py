"""Column-expression helpers: typing, wall-clock time and exact sums."""
