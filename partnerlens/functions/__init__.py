"""Column builders shared by the operators: calendar, predicates, measures,
size-checked joins and per-group top-k."""
