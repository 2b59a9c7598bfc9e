"""Column functions: IEEE division, exact sums, text, labels and colours."""
