"""Query plan helpers shared by the operators: materialization, skew-resistant joins and distributed ranking."""
